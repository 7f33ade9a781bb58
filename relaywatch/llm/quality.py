"""Text quality by ordinal regression on graded ratings.

Grades are ordered: 0 harmful, 1 poor, 2 good.  A cumulative-link model gives
every text one value, a sum of weights of its hashed features shared by all
grades, and places it on a scale cut by ordered thresholds:
P(grade >= k) = logistic(value - threshold k).  The expected grade ranks texts
and the probability of the top grade selects them.

Features are the distinct words of a text, their first letters, and coarse shares of signs,
capitals and repeated words.  The model is fitted to about ``MAX_RATED``
rated texts, picked by a hash of doc_id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS = 1 << 18
MAX_RATED = 8000
#: Features in fewer of the rated texts than this share carry no weight.
RARE_SHARE = 0.002
#: Longer words also count by their first bytes, which endings leave alone.
STEM_BYTES = 4
#: Texts are selected from this probability of the top grade on.
SELECTED_FROM = 0.5
#: Weight of the squared weights against the mean log-likelihood.
PENALTY = 1e-4
_SIGNS = re.compile(rb"[^\w\s\x80-\xff]+")


def _share(part: int, whole: int) -> int:
    """A share in steps of half: 0 for none, 1 for all, 2 for a half or more, and so on."""
    return 0 if not part else (whole // part).bit_length()


def features(text: str | None) -> np.ndarray:
    """Distinct hashed features of a text; an empty text has those of its shares only."""
    raw = (text or "").encode()
    spaced = _SIGNS.sub(b" ", raw)
    words = spaced.split()
    distinct = set(spaced.lower().split())
    total = max(1, len(words))
    signs = Counter(_SIGNS.findall(raw))
    found = [b"sign %b %d" % (sign[:8], _share(n, total)) for sign, n in signs.items()]
    found.append(b"signs %d" % _share(sum(signs.values()), total))
    found.append(b"capitals %d" % _share(sum(map(bytes.isupper, words)), total))
    found.append(b"distinct %d" % (8 * len(distinct) // total))
    found.append(b"length %d" % len(words).bit_length())
    stems = {word[:STEM_BYTES] + b"-" for word in distinct if len(word) > STEM_BYTES}
    return np.unique(np.fromiter(map(crc32, [*distinct, *stems, *found]), np.uint32) % DIMENSIONS).astype(np.int32)


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; the k-th parts grades below k + 1 from the rest

    def tails(self, found: list[np.ndarray]) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... of texts given by their features."""
        values = np.array([self.weights[each].sum() for each in found])
        return 1 / (1 + np.exp(np.clip(self.thresholds - values[:, None], -700, 700)))


def fit(found: list[np.ndarray], grades: np.ndarray, top: int = 2, steps: int = 400) -> OrdinalModel:
    """Weights and thresholds of largest penalised likelihood, by gradient steps with momentum."""
    texts = len(found)
    if not texts:
        return OrdinalModel(np.zeros(DIMENSIONS), np.arange(top) - float(top))
    places, rows = np.concatenate(found), np.repeat(np.arange(texts), [len(each) for each in found])
    common = np.bincount(places, minlength=DIMENSIONS) >= max(2, RARE_SHARE * texts)
    names, places = np.unique(places[common[places]], return_inverse=True)
    rows = rows[common[np.concatenate(found)]]
    # Thresholds start at the grades' shares; their gaps are kept positive as exponentials.
    above = np.clip([(grades > k).mean() for k in range(top)], 1e-3, 1 - 1e-3)
    start = np.maximum.accumulate(-np.log(above / (1 - above)) + np.arange(top) * 1e-2)
    first, gaps, weights = start[0], np.log(np.maximum(np.diff(start), 1e-2)), np.zeros(len(names))
    params = np.concatenate([[first], gaps, weights])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        thresholds = params[0] + np.concatenate([[0], np.cumsum(np.exp(params[1:top]))])
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        values = np.bincount(rows, params[top:][places], texts)
        with np.errstate(over="ignore"):
            lower = 1 / (1 + np.exp(edges[grades] - values))
            upper = 1 / (1 + np.exp(edges[grades + 1] - values))
        chance = np.maximum(lower - upper, 1e-9)
        low_slope, up_slope = lower * (1 - lower) / chance, upper * (1 - upper) / chance
        by_value = low_slope - up_slope
        by_cut = np.bincount(grades, -low_slope, top + 1)[1:] + np.bincount(grades, up_slope, top + 1)[:top]
        by_gap = [by_cut[k:].sum() * np.exp(params[k]) for k in range(1, top)]
        slope = np.concatenate([[by_cut.sum()], by_gap, np.bincount(places, by_value[rows], len(names))]) / texts
        slope[top:] -= PENALTY * params[top:]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    shared = np.zeros(DIMENSIONS)
    shared[names] = params[top:]
    return OrdinalModel(shared, params[0] + np.concatenate([[0], np.cumsum(np.exp(params[1:top]))]))


def graded(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from ratings ``quality`` and ``toxic`` (0 or 1); rows that tell no grade are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade")).where("grade is not null and doc_id is not null")


def _feature_lists(docs: DataFrame) -> DataFrame:
    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = [features(text.as_py()).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["features", "grade"])

    return docs.select("text", "grade").mapInArrow(batches, "features binary, grade int")


def train(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit the model to ``docs`` (doc_id, text) rated in ``labels`` (doc_id, quality, toxic)."""
    ratings = graded(labels)
    share = MAX_RATED / max(1, ratings.count())
    ratings = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rated = docs.select("doc_id", "text").join(F.broadcast(ratings), "doc_id")  # about MAX_RATED rows
    rows = _feature_lists(rated).collect()
    found = [np.frombuffer(row.features, np.int32) for row in rows]
    return fit(found, np.array([row.grade for row in rows], np.int64))


def grade(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, expected_grade, p_good, selected) of every row of ``docs``; a null text counts as empty."""

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            tails = model.tails([features(text.as_py()) for text in batch.column(1)]).reshape(-1, len(model.thresholds))
            made = [tails.sum(axis=1), tails[:, -1], tails[:, -1] >= SELECTED_FROM]
            names = ["doc_id", "expected_grade", "p_good", "selected"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, made)], names)

    schema = "doc_id long, expected_grade double, p_good double, selected boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, schema)


def drop_poor(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` without the rows whose text is not selected."""
    at = docs.columns.index("text")

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            tails = model.tails([features(text.as_py()) for text in batch.column(at)]).reshape(-1, len(model.thresholds))
            yield batch.filter(pa.array(tails[:, -1] >= SELECTED_FROM))

    return docs.mapInArrow(batches, docs.schema)


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade, probability of the top grade and selection of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return grade(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
