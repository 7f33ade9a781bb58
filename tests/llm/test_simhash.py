"""Fingerprints and groups of near copies against plain loops."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from relaywatch.llm import simhash
from relaywatch.llm.components import components


def groups_by_loop(codes: dict[int, int], radius: int = 3) -> dict[int, int]:
    group = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for i in codes:
            for j in codes:
                if (codes[i] ^ codes[j]).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def fingerprint_by_loop(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@settings(max_examples=100, deadline=None)
@given(st.text(st.sampled_from("aBcÉ \n\x1c "), max_size=60))
def test_fingerprint(text):
    assert simhash.fingerprint(text) == fingerprint_by_loop(text)


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 150), st.integers(0, 5), st.integers(0, 999))
def test_close_pairs(n, radius, seed):
    pick = random.Random(seed)
    base = pick.getrandbits(64)
    codes = [base ^ sum(1 << pick.randrange(64) for _ in range(pick.randrange(5))) & (2**64 - 1) for _ in range(n)]
    i, j = simhash.close_pairs(np.array(codes, np.uint64), radius)
    expected = {(a, b) for a in range(n) for b in range(a + 1, n) if (codes[a] ^ codes[b]).bit_count() <= radius}
    assert set(zip(i.tolist(), j.tolist())) == expected


def test_groups(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "One", "one", "two words", "a b c"]
    for _ in range(25):
        text = [pick.choice(words) for _ in range(120)]
        texts += [" ".join(text), " ".join(text)]
        for _ in range(6):
            text[pick.randrange(120)] = "changed"
            texts.append(" ".join(text).title())
    docs = spark.createDataFrame([(i + 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, code string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    codes = {i + 3: fingerprint_by_loop(t or "") for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == codes
    expected = groups_by_loop(codes)
    assert {i: r.component_id for i, r in rows.items()} == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_one_row_of_each_group_is_kept(spark):
    """Also where rows are repeated, have no doc_id, or share one with another text."""
    a, b, c = ("one two three four", "five six seven eight", "nine ten eleven twelve")
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (2, c), (2, c), (5, c)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(b, None), (c, 2), (a, 1)]


def test_large_bucket_is_split(spark, monkeypatch):
    """Codes of one large bucket meet though they lie in different chunks."""
    monkeypatch.setattr(simhash, "CHUNK", 16)
    pick = random.Random(7)
    codes = {i: 1 << pick.randrange(40) | 1 << pick.randrange(40) | 1 << 63 for i in range(150)}
    codes = {i: code for code, i in {code: i for i, code in codes.items()}.items()}
    signed = [(int(np.uint64(code).view(np.int64)), i) for i, code in codes.items()]
    classes = spark.createDataFrame(signed, "code long, first_id long")
    found = {r.node: r.component for r in components(simhash.close_links(classes, 1)).collect()}
    expected = groups_by_loop(codes, 1)
    assert {i: found.get(i, i) for i in codes} == expected


def test_components(spark):
    chain = [(i, i + 1) for i in range(10, 60)] + [(100, 101), (101, 100), (7, 7), (5, None), (200, 110), (110, 300)]
    rows = components(spark.createDataFrame(chain, "a long, b long")).collect()
    expected = {i: 10 for i in range(10, 61)} | {100: 100, 101: 100, 110: 110, 200: 110, 300: 110}
    assert {r.node: r.component for r in rows} == expected and len(rows) == len(expected)


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
