"""Benchmark hits against a plain loop over all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from relaywatch.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def report_by_loop(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(10, len(item))
        for i in range(len(item) - n + 1) if n else ():
            for j in range(len(own) - n + 1):
                if own[j : j + n] == item[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit)


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(3)

    def say(n: int) -> list[str]:
        return pick.choices(["Été", "ÉTÉ", "on", "the", "a1", "x", "why"], k=n)

    items = [(i, " ".join(say(pick.randrange(10, 30)))) for i in range(30)]
    items += [(40, "Solo"), (41, "two, words"), (42, "one of nine words that are in this item"), (43, None), (44, " .,"), (7, items[3][1])]
    texts = [None, "", "...", "solo", "two words solo two  WORDS", "nothing here", items[2][1], items[2][1]]
    for _ in range(60):
        text = say(pick.randrange(40))
        for _ in range(pick.randrange(3)):
            item = (pick.choice(items)[1] or "").split()
            cut = pick.randrange(len(item) + 1)
            text += item[cut:] + say(pick.randrange(6)) + item[:cut]
        texts.append("; ".join(text))
    docs = [(i, text, "clash") for i, text in enumerate(texts)]
    return (
        docs,
        items,
        spark.createDataFrame(docs, "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


@pytest.mark.parametrize("chars", [contamination.BROADCAST_CHARS, 5000])
def test_report(tables, monkeypatch, chars):
    monkeypatch.setattr(contamination, "BROADCAST_CHARS", chars)
    docs, items, docs_df, items_df = tables
    rows = {r[0]: tuple(r[1:]) for r in contamination.contamination_report(docs_df, items_df).collect()}
    assert rows == {i: report_by_loop(text, items) for i, text, _ in docs}


def test_removal(tables):
    docs, items, docs_df, items_df = tables
    kept = contamination.drop_contaminated(docs_df, items_df)
    assert kept.columns == docs_df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, text, _ in docs if not report_by_loop(text, items)[4]]
    for row in contamination.cut_passages(docs_df, items_df).collect():
        text = docs[row.doc_id][1]
        n_words, n_hit, *_ = report_by_loop(text, items)
        assert len(words(row.text)) == n_words - n_hit
        assert n_hit or row.text == text


def test_nothing_to_compare(tables, spark):
    _, _, docs_df, items_df = tables
    assert not contamination.contamination_report(docs_df, items_df.limit(0)).where("contaminated or n_items > 0").count()
    assert contamination.contamination_report(docs_df.limit(0), items_df).count() == 0


def test_rows_without_id_and_repeated_rows(spark, tables):
    _, items, _, items_df = tables
    texts = [(None, items[2][1]), (None, items[2][1]), (None, "clean"), (None, None), (1, items[3][1]), (1, items[3][1]), (2, "clean " * 400_000)]
    docs = spark.createDataFrame([(*row, "clash") for row in texts], "doc_id long, text string, document string")
    report = contamination.contamination_report(docs, items_df).collect()
    expected = [(doc_id, *report_by_loop(text, items)) for doc_id, text in texts]
    assert sorted(map(tuple, report), key=repr) == sorted(expected, key=repr)
    kept = contamination.drop_contaminated(docs, items_df).collect()
    assert sorted((row.doc_id or 0, row.text or "") for row in kept) == [(0, ""), (0, "clean"), (2, "clean " * 400_000)]
