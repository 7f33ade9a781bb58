"""Find and remove benchmark passages in training documents, with DataFrame functions only.

Texts are compared as words: runs of letters, digits and non-ASCII
characters, A-Z taken as a-z.  An item's windows are its runs of
``WINDOW_WORDS`` words; a shorter item is one window.  A document word inside
any occurrence of a window is hit.

A window of L words always covers one whole group of ceil(L / 2) words when a
document is cut into such groups from its start.  So a document is scanned
group by group, not word by word: each group is looked up in the broadcast
hash set of the windows' word n-grams of that length, and only around groups
that are found are the windows themselves compared.  The hash set is split
when it outgrows ``BROADCAST_CHARS``, with one scan for each part, so what is
broadcast is bounded whatever the size of the benchmark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Characters of n-grams in one broadcast hash set.
BROADCAST_CHARS = 32_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _spaced_words(text: str) -> Column:
    """The normalised words of a text, each followed by one space."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    spaced = F.regexp_replace(F.concat(lower, F.lit(" ")), _BETWEEN + "+", " ")
    return F.ltrim(spaced)


def _joined(words: Column, start: Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(window, n, items): every distinct window of n words with the items that hold it."""
    words = F.split(F.rtrim(_spaced_words("text")), " ")
    items = benchmark.select("item_id", words.alias("words")).where("words[0] != ''")
    size = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), size - WINDOW_WORDS + 1))
    windows = items.select(
        "item_id",
        F.least(size, F.lit(WINDOW_WORDS)).alias("n"),
        F.explode(F.transform(starts, lambda start: _joined(F.col("words"), start, WINDOW_WORDS))).alias("window"),
    )
    return windows.groupBy("window", "n").agg(F.collect_set("item_id").alias("items"))


def _document() -> Column:
    """What tells documents apart: their doc_id, and where it is missing their text."""
    by_id = F.concat(F.lit("id "), F.col("doc_id").cast("string"))
    return F.coalesce(by_id, F.concat(F.lit("text "), F.sha2("text", 256)))


def _hits(docs: DataFrame, windows: DataFrame, n: int, parts: int) -> DataFrame:
    """(document, start, n, items) of the windows of ``n`` words found in documents."""
    group = (n + 1) // 2
    windows = windows.where(F.col("n") == n)
    starts = F.sequence(F.lit(1), F.lit(n - group + 1))
    grams = windows.select(
        F.explode(F.transform(starts, lambda start: _joined(F.split("window", " "), start, group))).alias("gram")
    ).distinct()
    groups = F.regexp_extract_all(_spaced_words("text"), F.lit(f"(?:[^ ]+ ){{1,{group}}}"), F.lit(0))
    scanned = docs.select("document", groups.alias("groups")).select("document", "groups", F.posexplode("groups").alias("at", "gram"))
    scanned = scanned.withColumn("gram", F.rtrim("gram"))
    found = [
        scanned.join(F.broadcast(grams.where(F.pmod(F.xxhash64("gram"), F.lit(parts)) == part)), "gram", "left_semi")
        for part in range(parts)
    ]
    # The words of the group found and its neighbours, and where the first of them stands.
    first = F.greatest(F.col("at") - 1, F.lit(0))
    near = reduce(DataFrame.union, found).select(
        "document",
        (first * group).alias("before"),
        F.split(F.rtrim(F.array_join(F.slice("groups", first + 1, F.col("at") - first + 2), "")), " ").alias("words"),
    )
    offsets = F.sequence(F.lit(0), F.size("words") - n)
    candidates = near.where(F.size("words") >= n).select(
        "document",
        "before",
        F.posexplode(F.transform(offsets, lambda offset: _joined(F.col("words"), offset + 1, n))).alias("offset", "window"),
    )
    if parts == 1:
        windows = F.broadcast(windows)
    return candidates.join(windows, "window").select("document", (F.col("before") + F.col("offset")).alias("start"), "n", "items")


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(document, hit_words, items) of each document that holds a benchmark window.

    ``document`` is the value of ``_document()``: rows with the same doc_id
    count as one document, and so do equal texts of rows without a doc_id.
    ``hit_words`` are the positions, from 0, of the words inside windows, and
    ``items`` the item ids of those windows.  Documents without hits and null
    texts have no row.  Null item texts have no windows.
    """
    docs = docs.where("text is not null").select(_document().alias("document"), "text")
    windows = benchmark_windows(benchmark)
    sizes = windows.groupBy("n").agg(F.sum(F.length("window")).alias("chars")).collect()
    # The n-grams of one window hold at most n // 2 + 1 times half its characters, and the items' ids.
    found = [_hits(docs, windows, n, 1 + chars * (n // 2 + 1) // BROADCAST_CHARS) for n, chars in sizes]
    if not found:
        return docs.select("document", F.array().cast("array<int>").alias("hit_words"), F.array(F.lit("")).alias("items")).limit(0)
    inside = F.transform("spans", lambda span: F.sequence(span["start"], span["start"] + span["n"] - 1))
    return (
        reduce(DataFrame.union, found)
        .groupBy("document")
        .agg(F.collect_set(F.struct("start", "n")).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            "document",
            F.array_sort(F.array_distinct(F.flatten(inside))).alias("hit_words"),
            F.array_distinct(F.flatten("items")).alias("items"),
        )
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, the words and items hit, and whether any is.  A null text has no words."""
    hits = find_passages(docs, benchmark)
    ids = F.array_join(F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<string>")), lambda i: i.cast("string"))), ",")
    n_hit = F.coalesce(F.size("hit_words"), F.lit(0)).cast("long")
    return (
        docs.select("doc_id", _document().alias("document"), F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
        .join(hits, "document", "left")
        .select(
            "doc_id",
            "n_words",
            F.greatest(n_hit, F.lit(0)).alias("n_hit"),
            F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(ids, 256).alias("items_sha256"),
            F.col("hit_words").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    hits = find_passages(docs, benchmark)
    return docs.join(hits, _document() == hits["document"], "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words inside benchmark windows, and the signs after them, cut from the texts."""
    hits = find_passages(docs, benchmark).select(F.col("document").alias("_document"), F.col("hit_words").alias("_hit_words"))
    words = F.regexp_extract_all("text", F.lit(f"{_WORD}{_BETWEEN}*"), F.lit(0))
    kept = F.filter(words, lambda word, at: ~F.array_contains("_hit_words", at))
    lead = F.regexp_extract("text", f"^{_BETWEEN}*", 0)
    text = F.when(F.col("_hit_words").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    return docs.join(hits, _document() == F.col("_document"), "left").withColumn("text", text).select(docs.columns)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Contamination report of all documents against the whole benchmark."""
    return contamination_report(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
