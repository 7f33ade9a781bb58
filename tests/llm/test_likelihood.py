"""Exact word-frequency scores, true gradients, and better than word frequencies on held-out texts."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np

from relaywatch.llm import likelihood


def test_gradient():
    counts = np.random.default_rng(1).integers(0, 50, 200).astype(float)
    model = likelihood.AttentionModel.start(counts)
    model.weights = {name: value.astype(float) for name, value in model.weights.items()}
    ids = np.random.default_rng(2).integers(0, 200, 70)
    inputs, targets, counted = likelihood.windows(model.classes[ids], np.array([30, 1, 39]))
    assert counted.sum() == len(ids)

    def loss() -> float:
        return -model.target_logs(inputs, targets, counted).sum() / counted.sum()

    for name, slope in model.slopes(inputs, targets, counted).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        model.weights[name][at] += 1e-4
        high = loss()
        model.weights[name][at] -= 2e-4
        assert math.isclose((high - loss()) / 2e-4, slope[at], rel_tol=1e-2)
        model.weights[name][at] += 1e-4


def test_probabilities_sum_to_one():
    model = likelihood.AttentionModel.start(np.random.default_rng(3).integers(0, 9, 300).astype(float))
    last = [model.id_logs(np.array([7, 8, k, 5]), np.array([4]))[2] for k in range(300)]
    assert math.isclose(np.exp(last).sum(), 1, rel_tol=1e-4)


def test_strong_weights_give_finite_scores():
    """All that a position may look at can fit badly; its looks still add up to one."""
    model = likelihood.AttentionModel.start(np.random.default_rng(5).integers(0, 9, 300).astype(float))
    for name in ("query", "key", "out"):
        model.weights[name] *= 100
    ids = np.random.default_rng(6).integers(0, 300, 500)
    assert np.isfinite(model.id_logs(ids, np.array([len(ids)]))).all()
    slopes = model.slopes(*likelihood.windows(model.classes[ids], np.array([len(ids)])))
    assert all(np.isfinite(slope).all() for slope in slopes.values())


def test_texts_do_not_see_each_other():
    model = likelihood.AttentionModel.start(np.random.default_rng(4).integers(0, 9, 300).astype(float))
    texts = [np.append(np.random.default_rng(n).integers(0, 299, n), 299) for n in (0, 3, 90, 24, 45)]
    together = model.id_logs(np.concatenate(texts), np.array([len(text) for text in texts]))
    alone = [model.id_logs(text, np.array([len(text)])) for text in texts]
    assert np.allclose(together, np.concatenate(alone), rtol=1e-4)


def test_follows_many_ids():
    """Each of 150 equally frequent ids has its own successor, which no frequency tells."""
    texts = [np.roll(np.arange(150), -n) for n in range(0, 150, 3)]
    model = likelihood.AttentionModel.start(np.full(150, 50.0))
    model.train(texts, passes=40)
    assert model.id_logs(np.concatenate(texts), np.full(50, 150)).mean() > -0.5


def test_score_is_of_attention(spark):
    """A made-up text that goes round 40 words is far likelier than its words' frequencies."""
    words = [a + b for a in "bcdfghkl" for b in "aeiou"]
    docs = spark.createDataFrame([(n, " ".join((words[n % 40 :] + words[: n % 40]) * 5)) for n in range(400)], "doc_id long, text string").coalesce(1)
    rows = likelihood.score_texts(docs, docs).collect()
    assert sum(row.score for row in rows) > 0.3 * sum(row.base_score for row in rows)


def test_trains_on_all_texts(spark):
    docs = spark.range(4000).selectExpr("if(id % 3 = 0, null, id) doc_id", "if(id % 3 = 0, 'one copy', concat('text ', id)) text").repartition(5)
    words = likelihood.word_counts(docs)
    frequent = likelihood.frequent_words(words)
    counts, _ = likelihood.id_counts(words, frequent)
    _, read = likelihood.train_model(docs, counts, frequent)
    assert read == counts.sum()


def test_reads_each_word_once(spark):
    """A word is one step of the model however long or rare it is, so its work grows with the words."""
    docs = spark.createDataFrame([(n, f"the incomprehensibilities{n} of {'x' * n}y") for n in range(50)], "doc_id long, text string")
    words = likelihood.word_counts(docs)
    frequent = likelihood.frequent_words(words)
    assert likelihood.train_model(docs, likelihood.id_counts(words, frequent)[0], frequent)[1] == 50 * 5


def test_documents(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT", 500)  # so that many words take the way of rare ones
    rows = likelihood.document_likelihoods(spark, sf_dir, passes=12).collect()  # few texts, read often
    texts = {r.doc_id: likelihood.words_of(r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    held_out = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(word for i, words in texts.items() if i not in held_out for word in words)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.train_tokens, row.held_out) == (len(words), total, row.doc_id in held_out)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    asked = [row for row in rows if row.held_out]
    assert sum(row.score for row in asked) > sum(row.base_score for row in asked)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 30_000), (3, "b"), (4, "x" * 5000)], "doc_id long, text string")
    rows = likelihood.score_texts(docs, docs.limit(0)).collect()
    assert sorted(row.n_tokens for row in rows) == [1, 1, 2, 2, 30_001] and all(row.score < 0 and row.n_known == 0 for row in rows)
    assert likelihood.score_texts(docs.limit(0), docs).collect() == []
