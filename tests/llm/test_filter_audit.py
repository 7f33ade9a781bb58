"""The filter audit against a plain loop over documents, orders and steps."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from relaywatch.llm import filter_audit

DOCS = "doc_id long, text string, lang string, label string, subset int"


def failures(doc_id, text, docs) -> set[str]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and any(other[0] is not None and other[0] < doc_id and (other[1] or "") == text for other in docs),
    }
    return {letter for letter, fail in fails.items() if fail}


def audit_by_loop(docs, labels) -> dict[tuple, tuple]:
    rows, shapley = {}, Counter()
    good = {doc_id for doc_id, quality, _ in labels if quality == 1}
    toxic = {doc_id for doc_id, _, rated in labels if rated == 1}
    parts = {}
    for doc in docs:
        parts.setdefault(doc[2] or "", []).append((doc[0], failures(doc[0], doc[1], docs)))
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [doc for doc in left if letter in doc[1]]
                left = [doc for doc in left if letter not in doc[1]]
                shapley[part, letter] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left),
                    len(gone),
                    sum(letter in fails for _, fails in members) - len(gone),
                    sum(fails == {letter} for _, fails in members),
                    sum(doc_id in good for doc_id, _ in gone),
                    sum(doc_id in toxic for doc_id, _ in gone),
                )
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_positional_counts(words):
    expected = [sum(word >> bit & 1 for word in words) for bit in range(32)]
    assert filter_audit.positional_counts(np.array(words, np.uint32)).tolist() == expected


def test_audit(spark):
    long_text = " ".join(f"word{i}" for i in range(120))
    repeated = "one two three four five " * 30
    docs = [
        (1, long_text, "en"), (2, long_text, "en"), (3, long_text, None), (3, long_text, ""), (None, long_text, "en"),
        (4, None, "en"), (5, "", "de"), (6, "ALL CAPITALS", "de"), (7, repeated, "de"), (8, long_text + " 100%", "en"),
        (9, " É 𝒳" * 4, "en"), (10, repeated.upper() + "|", "en"), (11, long_text + "\x1cx\x0bX", "de"),
        (0, repeated, "en"), (12, "many words " * 40_000, "en"),
    ]
    labels = [(1, 1, 0), (2, 1, 0), (2, 0, 1), (5, 0, 1), (8, 1, 1), (99, 1, 1), (None, 1, 1), (7, None, None)]
    frame = spark.createDataFrame([(*doc, "x", 7) for doc in docs], DOCS)
    found = filter_audit.audit(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in found} == audit_by_loop(docs, labels)
    assert len(found) == 3 * 120 * 5


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark.createDataFrame([], DOCS), labels).count() == 0
