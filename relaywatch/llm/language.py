"""Language of a text by its nearest centroid.

A text is a vector of letter n-grams (one to three letters, word ends
included) hashed to ``DIMENSIONS`` places, weighted by TF-IDF and scaled to
length one.  Each language has ``CENTROIDS`` centroids, found by clustering
texts labelled with it, so that its different styles do not blur into one.
The language of the centroid with the largest cosine wins; a text further from
it than that language's own texts ever are is not accepted.

Document frequencies cover all labelled texts.  Clustering uses about
``SAMPLE`` labelled texts per language, picked by a hash of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

BITS = 12
DIMENSIONS = 1 << BITS
CENTROIDS = 3
SAMPLE = 256
#: A text is accepted from this share of the similarity that 99% of its language's texts reach.
ACCEPTED_SHARE = 0.5
UNKNOWN = "und"
#: Texts compared with the centroids at once.
PART = 256
_HASH = np.uint32(2654435761)


@cache
def _letters() -> np.ndarray:
    """Every code point as itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed letter n-gram occurs in ``text``; all zero without letters."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.concatenate([[0], _letters()[points], [0]]).astype(np.uint32)
    letters = letters[np.append(True, (letters[1:] | letters[:-1]) > 0)]  # one blank between words
    one = letters * _HASH
    two = (one[:-1] ^ letters[1:]) * _HASH
    three = (two[:-1] ^ letters[2:]) * _HASH
    grams = np.concatenate([one[letters > 0], two, three]) >> np.uint32(32 - BITS)
    return np.bincount(grams, minlength=DIMENSIONS) if letters.any() else np.zeros(DIMENSIONS, np.int64)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one; a text without letters is a row of zeros."""
    counts = np.array([gram_counts(text) for text in texts], np.float32).reshape(-1, DIMENSIONS)
    return _unit(np.log1p(counts) * idf)


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    floors: np.ndarray  # least cosine accepted, by centroid

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and acceptance of each text."""
        rows = vectors(texts, self.idf)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        cosines = rows @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines.max(axis=1), 0, 1).astype(float)
        known = rows.any(axis=1)
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, known)]
        return names, score, known & (score >= self.floors[best])


def _document_frequencies(labelled: DataFrame) -> tuple[int, np.ndarray]:
    """Texts in ``labelled``, and how many of them hold each n-gram."""

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in stream:
            for text in batch.column(0):
                holding[:-1] += gram_counts(text.as_py()) > 0
            holding[-1] += batch.num_rows
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(holding[found])], ["gram", "texts"])

    counted = labelled.select("text").mapInArrow(batches, "gram long, texts long").groupBy("gram").sum("texts")
    holding = np.zeros(DIMENSIONS + 1, np.int64)
    for gram, texts in counted.collect():  # at most DIMENSIONS + 1 rows
        holding[gram] = texts
    return int(holding[-1]), holding[:-1]


def _cluster(rows: np.ndarray) -> np.ndarray:
    """Up to ``CENTROIDS`` unit centroids of unit rows, by spherical k-means from far-apart rows."""
    centroids = _unit(rows.mean(axis=0, keepdims=True))
    picked = [int((rows @ centroids.T).argmax())]
    while len(picked) < min(CENTROIDS, len(rows)):
        picked.append(int((rows @ rows[picked].T).max(axis=1).argmin()))
    centroids = rows[picked]
    for _ in range(20):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)]))
    return centroids


def train(labelled: DataFrame) -> LanguageModel:
    """Learn languages from ``labelled`` (doc_id, text, lang); rows without text or lang are ignored."""
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    total, holding = _document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + holding)).astype(np.float32) + np.float32(1)

    def centroids_of(texts: pd.DataFrame) -> pd.DataFrame:
        rows = vectors(texts["text"].tolist(), idf)
        rows = rows[rows.any(axis=1)]
        if not len(rows):
            return pd.DataFrame({"lang": [], "centroid": [], "floor": []})
        found = _cluster(rows)
        floor = ACCEPTED_SHARE * np.quantile((rows @ found.T).max(axis=1), 0.01)
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(found), "floor": float(floor)})

    # One row per language comes to the driver, then its few centroids.
    shares = [F.when(F.col("lang") == lang, SAMPLE / n) for lang, n in labelled.groupBy("lang").count().collect()]
    if not shares:
        return LanguageModel(idf, [], np.zeros((0, DIMENSIONS)), np.zeros(0))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.coalesce(*shares) * 1_000_000
    sample = labelled.where(picked).select("lang", "text")
    rows = sample.groupBy("lang").applyInPandas(centroids_of, "lang string, centroid array<float>, floor double").collect()
    rows = sorted(rows, key=lambda row: row.lang)
    centroids = np.array([row.centroid for row in rows], np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(idf, [row.lang for row in rows], centroids, np.array([row.floor for row in rows]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted``.

    A null text or one without letters is ``und`` with score 0 and is not
    accepted.  Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    at = docs.columns.index("text")
    new = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for start in range(0, batch.num_rows, PART):
                part = batch.slice(start, PART)
                made = [pa.array(column) for column in model.predict(part.column(at).to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], [*part.schema.names, "lang_pred", "score", "accepted"])

    return docs.mapInArrow(batches, StructType([*docs.schema, *new]))


def _remainder(n: int):
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = _remainder(4) == 2
    model = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose text has no letters or resembles none of the model's languages."""
    at = docs.columns.index("text")

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for start in range(0, batch.num_rows, PART):
                part = batch.slice(start, PART)
                yield part.filter(pa.array(model.predict(part.column(at).to_pylist())[2]))

    return docs.mapInArrow(batches, docs.schema)
