"""What each corpus filter removes, in every order the filters could run in.

A document fails some of the filters.  Written as a truth table over all
subsets of filters, it is one word: bit ``s`` is set if the document survives
subset ``s``, that is, fails none of its filters (five filters: 32 subsets,
a 32-bit word).  Counting each bit over all words gives the number of
survivors of every subset at once, and any order of the filters is a walk
through subsets, so all orders follow from these few counts.

The bits are counted with carry-save adders: three words are added into a word
of sums and a word of carries, for all bit positions together, until at most
two words of each weight are left.

The filters, by letter:

* ``A``: under 100 words
* ``B``: fewer than 80 distinct words in 100
* ``C``: more than 10 capital letters A-Z in 100 characters
* ``D``: holds one of ``# $ % & * |``
* ``E``: the same text as a document with a smaller doc_id
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SUBSETS = 2 ** len(FILTERS)
#: Documents are counted by what their labels say: all, rated good, rated toxic.
LABELS = ("all", "good", "toxic")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def failed_text_filters(text: Column) -> Column:
    """Filters A to D that ``text`` fails, as bits 0 to 3.  A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    fails = [
        n_words < 100,
        100 * F.size(F.array_distinct(words)) < 80 * n_words,
        100 * capitals > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) per row of ``docs``: its filters failed, as bits in the order of FILTERS.

    ``part`` is the lang value, empty if null.  Rows that share a doc_id are
    not copies of one another, and a row without a doc_id is a copy of none.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
        failed_text_filters(F.col("text")).alias("failed"),
    )
    # The first of equal texts is found by its id, so that a very common text meets in no task.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    copy = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    failed = F.col("failed") + F.when(copy, 16).otherwise(0)
    return rows.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "part", failed.alias("failed"))


def survival_words(n_filters: int = len(FILTERS)) -> np.ndarray:
    """Per set of failed filters, the word whose bit ``s`` tells if subset ``s`` is survived."""
    subsets = np.arange(2**n_filters, dtype=np.uint64)
    survived = (subsets[:, None] & subsets) == 0
    return (survived << subsets).sum(axis=1, dtype=np.uint64).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first."""
    counts = np.zeros(32, np.int64)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c, rest = words[:third], words[third : 2 * third], words[2 * third : 3 * third], words[3 * third :]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, rest])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def survivors(documents: DataFrame) -> DataFrame:
    """(part, label, subset, n): documents left by each subset of filters, from (part, failed, good, toxic)."""
    words = survival_words()

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            parts = batch.column("part").dictionary_encode()
            part = parts.indices.to_numpy()
            word = words[batch.column("failed").to_numpy()]
            kinds = {"all": True, "good": batch.column("good"), "toxic": batch.column("toxic")}
            for at, name in enumerate(parts.dictionary.to_pylist()):
                for label, holds in kinds.items():
                    mine = part == at
                    if holds is not True:
                        mine &= holds.to_numpy(zero_copy_only=False)
                    counted = positional_counts(word[mine])
                    yield pa.RecordBatch.from_pydict(
                        {"part": [name] * SUBSETS, "label": [label] * SUBSETS, "subset": range(SUBSETS), "n": counted}
                    )

    counts = documents.select("part", "failed", "good", "toxic")
    counts = counts.mapInArrow(batches, "part string, label string, subset long, n long")
    return counts.groupBy("part", "label", "subset").agg(F.sum("n").alias("n"))


def walk_orders(n: dict[str, list[int]], filters: str = FILTERS) -> Iterator[tuple]:
    """Rows (filter_order, step, kept, ..., shapley) of all orders, from survivors by label and subset."""
    everything = (1 << len(filters)) - 1
    left, removed_by = n["all"], dict.fromkeys(filters, 0)
    rows = []
    for order in permutations(filters):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << filters.index(letter)
            after = before | bit
            removed = left[before] - left[after]
            removed_by[letter] += removed
            redundant = left[0] - left[bit] - removed
            unique = left[everything ^ bit] - left[everything]
            lost = [n[label][before] - n[label][after] for label in LABELS[1:]]
            rows.append((letter, "".join(order), step, left[after], removed, redundant, unique, *lost))
            before = after
    for letter, *row in rows:
        yield *row, removed_by[letter]


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part (lang), order of the five filters and step: what the step's filter keeps and removes.

    * ``kept`` documents are left after the step, ``removed`` ones leave at it;
    * ``redundant`` ones fail its filter but left earlier;
    * ``unique_fails`` fail this filter and no other;
    * ``good_lost`` and ``toxic_lost`` are the removed ones that ``labels``
      (doc_id, quality, toxic) rates good or toxic;
    * ``shapley`` sums what the filter removes over all orders.

    Each row of ``docs`` counts once, repeated ones too.  A document with
    several labels is good or toxic if one of them says so; one without labels
    is neither.  No documents give no rows.
    """
    holds = {"good": F.max(F.col("quality") == 1), "toxic": F.max(F.col("toxic") == 1)}
    rated = labels.where("doc_id is not null").groupBy("doc_id").agg(*(agg.alias(name) for name, agg in holds.items()))
    documents = failed_filters(docs).join(rated, "doc_id", "left").fillna(False, list(holds))
    counts = survivors(documents).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "label", "subset"), "n"))).alias("n")
    )
    columns = "filter_order string, step int, " + ", ".join(
        f"{name} long"
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    )

    @F.udf(f"array<struct<{columns}>>")
    def orders(n: dict[str, int]) -> list[tuple]:
        return list(walk_orders({label: [n[f"{label} {subset}"] for subset in range(SUBSETS)] for label in LABELS}))

    return counts.select("part", F.inline(orders("n")))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents with their labels."""
    return audit(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
