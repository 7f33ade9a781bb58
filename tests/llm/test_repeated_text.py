"""Repeated strings and suffix orders against plain loops."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from relaywatch.llm import repeated_text

LENGTH = repeated_text.LENGTH


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffix_order(letters):
    letters = [*letters, 0]

    def suffix(at):
        end = letters.index(0, at)
        return letters[at:end], end

    assert repeated_text.suffix_order(letters, 4) == sorted((i for i, letter in enumerate(letters) if letter), key=suffix)


def kept_by_loop(texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    texts = [(text or "").encode() for text in texts]
    places = Counter(text[i : i + LENGTH] for text in texts for i in range(len(text) - LENGTH + 1))
    rows = []
    for text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - LENGTH + 1):
            if places[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        edges = np.flatnonzero(np.diff(np.r_[False, gone])).reshape(-1, 2)
        rows.append((len(text), [tuple(edge) for edge in edges.tolist()], bytes(b for b, out in zip(text, gone) if not out)))
    return rows


def made_up_texts() -> list[str | None]:
    pick = random.Random(11)
    words = ["tree", "stone", "Ähre", "日本", "río", "and", "the", "\x00", "of\n"] + [f"w{i}" for i in range(40)]

    def text(n: int) -> str:
        return " ".join(pick.choices(words, k=n))

    passage, long_text = text(150), text(500)
    exact = ("0123456789" * LENGTH)[:LENGTH]
    texts = [None, "", "short", "short", long_text, long_text, text(300), "a" * 1000, "b" * LENGTH, "b" * (LENGTH - 1), " " * 399]
    texts += [text(pick.randrange(90)) + passage + text(pick.randrange(90)) for _ in range(12)]
    texts += [f"x{exact}y", f"z{exact}w", f"x{exact[:-1]}v", text(40) + passage[: LENGTH - 3] + "!", "abcdefg" * 300]
    for _ in range(6):
        at = pick.randrange(len(long_text))
        texts.append(long_text[:at] + pick.choice(["", "changed", "é"]) + long_text[at + 3 :])
    own = text(120)
    return [*texts, own + text(20) + own]


@pytest.mark.parametrize("most, chunk", [(8192, 1 << 18), (3, 1500)])
def test_documents(spark, monkeypatch, most, chunk):
    monkeypatch.setattr(repeated_text, "MOST_STRETCHES", most)
    monkeypatch.setattr(repeated_text, "CHUNK", chunk)
    texts = made_up_texts()
    docs = [(i if i % 9 else None, text, "x", 1) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, doc string, start int").repartition(4)
    found = repeated_text.remove_repeats(frame).collect()
    expected = [(doc[0], *row) for doc, row in zip(docs, kept_by_loop(texts))]
    found = [(row.doc_id, row.n_bytes, [tuple(run) for run in row.removed], bytes(row.kept)) for row in found]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_no_documents(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_rows(spark):
    text = "".join(map(str, range(400)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x")], "doc_id long, text string")
    assert [(row.doc_id, bytes(row.kept)) for row in repeated_text.remove_repeats(docs).orderBy("doc_id").collect()] == [
        (None, b"x"), (1, b""), (1, b"")
    ]


def test_long_texts_are_cut_with_overlap(monkeypatch):
    monkeypatch.setattr(repeated_text, "CHUNK", 1500)
    texts = [(text or "").encode() for text in made_up_texts()]
    batch = pa.RecordBatch.from_pydict({"doc": [str(i).encode() for i in range(len(texts))], "text": texts})
    rows = [row for cut in repeated_text._cut(iter([batch])) for row in cut.to_pylist()]
    starts = Counter((int(row["doc"]), row["start"] + i) for row in rows for i in range(row["n"]))
    assert starts == Counter((i, at) for i, text in enumerate(texts) for at in range(len(text) - LENGTH + 1))
