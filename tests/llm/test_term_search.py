"""Ranked search against a plain loop over all documents and items."""

from __future__ import annotations

import math
import random
import re

import pytest

from relaywatch.llm import term_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string, score double"


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def search_by_loop(docs, items, best=10):
    terms = [(doc_id, terms_of(text)) for doc_id, text in docs]
    n_docs = sum(1 for _, found in terms if found)
    n_all = sum(len(found) for _, found in terms)
    rows = []
    for item_id in dict.fromkeys(item_id for item_id, _ in items):
        wanted = {term for other, text in items if other == item_id for term in terms_of(text)}
        scores = []
        for doc_id, found in terms:
            score = 0
            for term in wanted & set(found):
                holding = sum(term in other for _, other in terms)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
                tf, m = found.count(term), 100 - 90 + 90 * len(found) * n_docs // n_all
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        ranked = sorted(scores, key=lambda row: (row[0], row[1], row[2] or 0))[:best]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(ranked, 1)]
    return rows


def search(spark, docs, items, **options):
    docs = spark.createDataFrame([(*doc, "x", 0.5) for doc in docs], DOCS).repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, term_search.rank_documents(docs, items, **options).collect()), key=repr)


@pytest.mark.parametrize("block_bytes", [8_000_000, 40])
def test_ranking(spark, block_bytes, monkeypatch):
    monkeypatch.setattr(term_search, "GATHERED", 50)
    pick = random.Random(3)
    words = ["tree", "Tree's", "ÄHRE", "ähre", "x1", "_", "stone", "\x1c", "río", "A", "a", "tree"] + [f"w{i}" for i in range(20)]
    docs = [(i, " ".join(pick.choices(words, k=pick.randrange(1, 40)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "tree"), (102, "tree"), (None, "tree"), (None, "stone w3"), (103, "--- "), (5, "w3 stone")]
    docs += [(200 + i, "tree stone") for i in range(30)] + [(300, "tree w1 " * 50_000)]
    items = [(1, "Tree, tree stone"), (2, None), (3, "absent"), (4, "ähre-RÍO w3"), (4, "x1"), (5, ""), (6, "a s w3\nw4"), (None, "w7 w8")]
    assert search(spark, docs, items, block_bytes=block_bytes) == sorted(search_by_loop(docs, items), key=repr)


def test_nothing_to_search(spark):
    assert search(spark, [], [(1, "tree")]) == []
    assert search(spark, [(1, "tree")], []) == []
    assert search(spark, [(1, None)], [(1, "tree")]) == []
