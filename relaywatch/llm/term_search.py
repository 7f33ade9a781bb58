"""Rank documents for short query texts by the terms they share, without an index.

The terms of all queries form one Aho-Corasick automaton that every task gets.
A document is scanned once for all terms together: its text is cut into terms
by single spaces and each pattern has a space at both ends, so only whole
terms match.  A match leads to the queries that hold the term.

The documents are read twice: first to count in how many documents each term
stands, then to score.  A task keeps only the best documents of each query, so
neither the corpus nor an index of it is shuffled.

A term's weight is ``w = floor(1000 ln((2N+2) / (2 df+1)))`` for N documents with
terms, df of them with this one.  A document of n terms, where all have L, has
``m = 10 + 90 n N div L``, and scores the sum over the query's terms of
``w * (10^9 tf div (1000 tf + 8 m))``, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

BEST = 10
#: Bytes of query texts searched for together; more are searched for in blocks.
BLOCK_BYTES = 8_000_000
#: Candidates a task gathers before it keeps only the best of each query.
GATHERED = 200_000
#: Letters A-Z in lower case; all other ASCII signs that are no letters or digits part terms.
_TERM_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower()
)


def spaced_terms(text: bytes | None) -> str:
    """The terms of a UTF-8 text with spaces around each, one character per byte."""
    return f" {(text or b'').translate(_TERM_BYTES).decode('latin-1')} "


class Queries:
    """The terms of some queries, numbered, and the queries that hold each."""

    def __init__(self, items: list[tuple[object, str | None]]):
        terms: dict[str, set[int]] = {}
        self.ids = list(dict.fromkeys(item_id for item_id, _ in items))
        number = {item_id: i for i, item_id in enumerate(self.ids)}
        for item_id, text in items:
            for term in spaced_terms((text or "").encode()).split():
                terms.setdefault(term, set()).add(number[item_id])
        self.terms = list(terms)
        self.n_holders = np.array([len(holders) for holders in terms.values()], np.int64)
        self.holders = np.array([item for holders in terms.values() for item in sorted(holders)], np.int64)
        self.first_holder = np.cumsum(self.n_holders) - self.n_holders

    def scanner(self):
        """A function from a spaced text to its query terms (ascending numbers) and their counts."""
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()

        def scan(text: str) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(np.fromiter((number for _, number in automaton.iter(text)), np.int64), return_counts=True)

        return scan

    def scores(self, terms: np.ndarray, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The queries that hold any of ``terms``, with the sum of the terms' gains for each."""
        sizes = self.n_holders[terms]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first_holder[terms] - ends + sizes, sizes)
        total = np.zeros(len(self.ids), np.int64)
        np.add.at(total, self.holders[at], np.repeat(gains, sizes))
        found = np.flatnonzero(total)
        return found, total[found]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def corpus_counts(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the number of documents holding each query term."""
    n_terms = len(queries.terms)

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = queries.scanner()
        counts = np.zeros(n_terms + 2, np.int64)
        for batch in stream:
            for text in batch.column(1):
                spaced = spaced_terms(text.as_py())
                length = len(spaced.split())
                counts[-2:] += (length > 0, length)
                counts[scan(spaced)[0]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(n_terms + 2)), pa.array(counts)], ["what", "n"])

    rows = _texts(docs).mapInArrow(batches, "what long, n long").groupBy("what").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(n_terms + 2, np.int64)
    for what, n in rows:
        counts[what] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _best(found: list[np.ndarray], best: int) -> list[np.ndarray]:
    """Of rows (query, -score, no id, id), given by column, the first ``best`` per query in their order."""
    order = np.lexsort(found[::-1])
    found = [column[order] for column in found]
    starts = np.flatnonzero(np.r_[True, np.diff(found[0]) != 0][: len(order)])
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return [column[place < best] for column in found]


def _search(docs: DataFrame, queries: Queries, schema: StructType, best: int) -> DataFrame:
    """Per task and query its best documents."""
    n_docs, n_all, n_holding = corpus_counts(docs, queries)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * n_holding + 1))).astype(np.int64)
    id_type = to_arrow_type(schema["item_id"].dataType)

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = queries.scanner()
        # A document can only enter above or beside the last of a query's best.
        least = np.ones(len(queries.ids), np.int64)
        kept, gathered, size = [np.empty(0, np.int64)] * 4, [], 0

        def settle() -> list[np.ndarray]:
            rows = _best([np.concatenate(column) for column in zip(kept, *gathered)], best)
            full, count = np.unique(rows[0], return_counts=True)
            last = np.cumsum(count) - 1
            least[full[count == best]] = -rows[1][last[count == best]]
            return rows

        for batch in stream:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                spaced = spaced_terms(text.as_py())
                terms, tf = scan(spaced)
                if not len(terms):
                    continue
                m = 10 + 90 * len(spaced.split()) * n_docs // n_all
                items, scores = queries.scores(terms, weights[terms] * (10**9 * tf // (1000 * tf + 8 * m)))
                enters = scores >= least[items]
                items = items[enters]
                same = np.ones(len(items), np.int64)
                gathered.append([items, -scores[enters], same * (doc_id is None), same * (doc_id or 0)])
                size += len(items)
                if size > GATHERED:
                    kept, gathered, size = settle(), [], 0
        items, scores, unnamed, doc_ids = settle()
        columns = [
            pa.array([queries.ids[item] for item in items], id_type),
            pa.array(doc_ids, pa.int64(), mask=unnamed.astype(bool)),
            pa.array(-scores),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return _texts(docs).mapInArrow(batches, schema)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` highest-scoring documents of each item.

    Equal scores rank by doc_id, a missing one last, and only scores above 0
    count; every row of ``docs`` is a document of its own.  Rows of ``items``
    with the same item_id are one item with the terms of all.  Null and empty
    texts have no terms: such items get no rows, such documents stand in none.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // block_bytes
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    schema = StructType([items.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(n_blocks):
        queries = Queries(items.where(block == number).select("item_id", "text").collect())
        if queries.terms:
            found = found.union(_search(docs, queries, schema, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order).cast(IntegerType())).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return rank_documents(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
