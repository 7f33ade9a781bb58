"""Links and groups against all pairs of a small table."""

from __future__ import annotations

import numpy as np
import pytest

from relaywatch.llm import near_vectors


def by_loop(rows, min_cosine=0.93):
    def cosine(a, b):
        a, b = np.array(a, float), np.array(b, float)
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    usable = {i: (v, label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, *_ in rows}
    for i, (v, label) in usable.items():
        for j, (w, other) in usable.items():
            if i < j and label == other and len(v) == len(w) and cosine(v, w) >= min_cosine:
                links[i].add(j)
                links[j].add(i)
    group = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for i in links:
            low = min([group[i], *(group[j] for j in links[i])])
            if low < group[i]:
                group[i], changed = low, True
    return {i: (len(links[i]), group[i], group[i] == i) for i in links}


@pytest.mark.parametrize("block", [near_vectors.BLOCK, 40])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    monkeypatch.setattr(near_vectors, "PART", 8)
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(12, 10))
    rows = []
    for i in range(260):
        vector = centres[i % 12] + pick.normal(size=10) * pick.choice([0.1, 0.3, 0.8])
        rows.append((i * 3, [float(np.float32(x)) for x in vector], i % 3))
    rows += [(1000 + k, rows[5][1], rows[5][2]) for k in range(30)]
    nan, inf = float("nan"), float("inf")
    rows += [(2000, None, 1), (2001, [0.0] * 10, 1), (2002, [nan] * 10, 1), (2003, [inf] + [1.0] * 9, 1), (2004, [None] + [1.0] * 9, 1)]
    rows += [(2005, rows[0][1], None), (2006, [], 1), (2007, [1.0, 2.0], 1), (2008, [2.0, 4.0], 1), (2009, [1e-30] * 2, 1)]
    df = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<float>, label int, size int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(df).collect()}
    assert found == by_loop(rows)


def test_no_vectors(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_one_id_on_two_vectors(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (7, [1.0, 0.01]), (6, [0.01, 1.0]), (8, [0.0, 1.0]), (9, [1.0, 1.0])]
    df = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<float>, label int")
    found = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(df).collect())
    assert found == [(5, 1, 5, True), (5, 2, 5, True), (6, 2, 5, False), (7, 1, 5, False), (8, 2, 5, False), (9, 0, 9, True)]
