"""Grades of held-out texts, and the ordinal fit on made-up features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from relaywatch.llm import quality


def test_fit_orders_grades():
    """One feature lowers the grade, one raises it, and one says nothing."""
    pick = np.random.default_rng(0)
    found, grades = [], []
    for _ in range(600):
        has = pick.random(3) < 0.5
        found.append(np.flatnonzero(np.append(has, True)).astype(np.int32))
        grades.append(int(np.clip(1 - has[0] + has[1] + pick.normal(0, 0.3), 0, 2)))
    model = quality.fit(found, np.array(grades))
    assert model.weights[0] < -1 < 1 < model.weights[1] and abs(model.weights[2]) < 1
    assert model.thresholds[0] < model.thresholds[1]
    tails = model.tails(found)
    assert (tails[:, 0] >= tails[:, 1]).all()


def test_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.pmod(F.hash("doc_id"), F.lit(3)) == 0
    model = quality.train(docs, labels.where(~held_out))
    rows = quality.grade(docs, model).join(quality.graded(labels.where(held_out)), "doc_id").collect()
    assert np.mean([r.selected for r in rows if r.grade == 2]) > 0.9
    assert np.mean([r.selected for r in rows if r.grade < 2]) < 0.5


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 0.5), (2, "", 0.5), (3, "fine text", 0.5), (3, "fine text", 0.5), (None, "word " * 50_000, 0.5)],
        "doc_id long, text string, p_good double",
    )
    ratings = spark.createDataFrame(
        [(1, None, None), (2, 0, None), (3, 1, 0), (4, 1, 1), (None, 1, 0)], "doc_id long, quality int, toxic int"
    )
    assert {(r.doc_id, r.grade) for r in quality.graded(ratings).collect()} == {(2, 1), (3, 2), (4, 0)}
    for labels in (ratings, ratings.limit(0)):
        model = quality.train(docs, labels)
        rows = quality.grade(docs, model).collect()
        assert len(rows) == 5 and all(0 <= r.p_good <= 1 and 0 <= r.expected_grade <= 2 for r in rows)
        assert quality.drop_poor(docs, model).columns == docs.columns
    assert quality.grade(docs.limit(0), model).count() == 0
