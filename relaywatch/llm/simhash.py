"""Near-duplicate texts by SimHash fingerprints, compared bit-sliced.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it; texts whose fingerprints differ in few bits are copies.

Finding the close fingerprints:

* Equal fingerprints are one class, so exact copies cost one row.
* With the 64 bits cut into ``radius + 2`` parts, two fingerprints at most
  ``radius`` bits apart agree on at least two whole parts.  Each fingerprint
  is dealt to a bucket for every pair of parts; every link meets in one.
* Buckets are compared in blocks.  A block is stored as 64 bit planes, one
  machine word holding one bit of 64 fingerprints; the distances of a
  fingerprint to all others are kept as vertical binary counters that
  carry-save additions update plane by plane.  Fingerprints whose distance to
  the whole block exceeds the radius are abandoned on the way.
* A bucket larger than a block is cut into chunks, and each pair of chunks is
  a block of its own, so a very common fingerprint pattern spreads over tasks.
* Of the links in a block only a spanning star per group is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.llm.components import components, smallest_linked
from relaywatch.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS_APART = 3
HASH_SEED = 42
#: Fingerprints in a chunk of a large bucket.
CHUNK = 1024
#: Small buckets are compared together until they hold this many fingerprints.
BLOCK = 512
_ALL = np.uint64(2**64 - 1)


def _bits(codes: np.ndarray) -> np.ndarray:
    """0/1 matrix, a row per code and a column per bit, lowest first."""
    return np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; A-Z count as a-z, no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(shingle), HASH_SEED) for shingle in shingles), np.uint64)
    votes = sum(_bits(part).sum(axis=0, dtype=np.int32) for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, code): the fingerprint of every text as a signed 64-bit integer."""

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            codes = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch.column(1)), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, code long")


def close_pairs(codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of all codes at most ``radius`` bits apart."""
    n = len(codes)
    bits = _bits(codes)
    lanes = np.zeros((64, -(-n // 64) * 64), np.uint8)
    lanes[:, :n] = bits.T
    planes = np.packbits(lanes, axis=1, bitorder="little").view(np.uint64)
    flips = np.where(bits.T, _ALL, np.uint64(0))
    rows = np.arange(n)
    # Lanes to leave out count as too far from the start: the padding, and each pair's second mention.
    far = np.packbits(np.arange(lanes.shape[1]) <= rows[:, None], axis=1, bitorder="little").view(np.uint64)
    far |= np.packbits(np.arange(lanes.shape[1]) >= n, bitorder="little").view(np.uint64)
    # Counters start so that they overflow just beyond the radius.
    digits = radius.bit_length()
    start = 2**digits - 1 - radius
    counters = [np.full(far.shape, _ALL if start >> k & 1 else 0, np.uint64) for k in range(digits)]
    for at in range(64):
        carry = planes[at] ^ flips[at, rows, None]
        for counter in counters:
            overflow = counter & carry
            counter ^= carry
            carry = overflow
        far |= carry
        if at % 8 == 7:
            near = (far != _ALL).any(axis=1)
            rows, far, counters = rows[near], far[near], [counter[near] for counter in counters]
            if not len(rows):
                break
    i, j = np.nonzero(np.unpackbits(~far.view(np.uint8), axis=1, bitorder="little"))
    return rows[i], j


def _buckets(classes: DataFrame, radius: int) -> DataFrame:
    """Each class (code, first_id) once per pair of parts, with its bucket and block."""
    parts = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(bit) for part in pair for bit in part) for pair in combinations(parts, 2)]
    keys = [
        F.struct(F.lit(i).alias("table"), F.col("code").bitwiseAND(F.lit(int(np.uint64(mask).view(np.int64)))).alias("key"))
        for i, mask in enumerate(masks)
    ]
    dealt = classes.select("code", "first_id", F.explode(F.array(*keys)).alias("bucket")).select("*", "bucket.*")
    large = dealt.groupBy("table", "key").count().where(F.col("count") > CHUNK)
    large = large.select("table", "key", F.ceil(F.col("count") / CHUNK).alias("chunks")).checkpoint()
    chunks = F.coalesce("chunks", F.lit(1))
    own = F.pmod(F.xxhash64("code"), chunks)
    return (
        dealt.join(large, ["table", "key"], "left")
        .select("code", "first_id", "table", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
        .select("code", "first_id", F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    )


def close_links(classes: DataFrame, radius: int = MAX_BITS_APART) -> DataFrame:
    """Links (a, b) between ``first_id`` of classes at most ``radius`` bits apart.

    They connect all classes that the full set of close pairs connects.
    """

    def linked(codes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        smallest = smallest_linked(len(codes), *close_pairs(codes, radius))
        moved = np.flatnonzero(smallest != np.arange(len(codes)))
        return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[smallest[moved]])], ["a", "b"])

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in stream:
            new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            rest = [np.concatenate(both) for both in zip(rest, [new[0].view(np.uint64), *new[1:]])]
            ends = np.flatnonzero(np.diff(rest[2])) + 1
            ends = ends[np.unique(ends // BLOCK, return_index=True)[1]]
            for start, end in zip([0, *ends], ends):
                yield linked(rest[0][start:end], rest[1][start:end])
            rest = [column[ends[-1] if len(ends) else 0 :] for column in rest]
        if len(rest[0]):
            yield linked(rest[0], rest[1])

    blocks = _buckets(classes, radius).repartition("block").sortWithinPartitions("block")
    return blocks.mapInArrow(batches, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS_APART) -> DataFrame:
    """Per document its fingerprint and the smallest doc_id of its group of near copies.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits, and groups follow links.  Null and empty texts have fingerprint zero
    and are linked like any other.  Rows without a doc_id are compared too but
    never name a group; a group of only such rows has a null component_id.
    """
    shared_dir(docs.sparkSession)
    codes = fingerprints(docs, shingle_words).checkpoint()
    classes = codes.groupBy("code").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = components(close_links(classes.where("first_id is not null"), radius))
    named = classes.join(groups, F.col("first_id") == F.col("node"), "left")
    named = named.select("code", F.coalesce("component", "first_id").alias("component_id")).checkpoint()
    return codes.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest doc_id.

    Of rows with the same doc_id one stays, and one without a doc_id only if its whole group has none.
    """
    shared_dir(docs.sparkSession)
    key = max(docs.columns, key=len) + "_row"  # a name that no column has
    rows = docs.withColumn(key, F.monotonically_increasing_id()).checkpoint()
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(key), "component_id").join(rows.select(key, "doc_id"), key)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(F.col("first")[key].alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
