"""Credential-file parsing: lines, ``[section]`` headers and ``key = value`` entries.

Files are INI-like.  A line whose first character is ``[`` is a header; its
name is the line with trailing white space removed, then the first character
and a final ``]``.  Any other line holding ``=`` is an entry, split at the
first ``=`` with both sides stripped of Unicode white space.  Entries before
any header belong to a NULL section.  A repeated header starts its section
afresh, a repeated key keeps its last value, and a section left without
entries yields one row with NULL key and value.  A bad file never fails the
job: every case above becomes rows.

Plan shape: documents are deduplicated on ``doc_id`` (the only shuffle);
lines are exploded inside each partition and every later window and
aggregate is keyed by ``doc_id`` first, so Spark reuses that partitioning
instead of shuffling again.  Each group is one file, bounded by file size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaywatch.functions.text import (
    after_first,
    before_first,
    drop_one_trailing_cr,
    is_blank,
    rstrip_ws,
    strip_ws,
)


def _header_name(line: Column) -> Column:
    stripped = rstrip_ws(line)
    return F.regexp_replace(F.substr(stripped, F.lit(2)), r"\]\z", "")


def split_lines(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line of ``text``: ``doc_id``, ``line_no`` (from 1), ``line``.

    Lines split at LF with one trailing CR dropped.  A final empty piece after
    a trailing newline is not a line, so empty text has no lines.  NULL text
    gives no rows.
    """
    keep = [c for c in (keep or []) if c not in ("doc_id",)]
    pieces = docs.select(
        "doc_id",
        *keep,
        F.split(F.col("text"), "\n", -1).alias("_pieces"),
    )
    exploded = pieces.select(
        "doc_id",
        *keep,
        F.size("_pieces").alias("_n"),
        F.posexplode("_pieces").alias("_pos", "_raw"),
    )
    lines = exploded.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("_raw") == "")))
    return lines.select(
        "doc_id",
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        drop_one_trailing_cr(F.col("_raw")).alias("line"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('header', 'entry', 'blank', 'other'), ``name``, ``key``, ``value``."""
    line = F.col("line")
    is_header = F.substr(line, F.lit(1), F.lit(1)) == "["
    is_entry = ~is_header & (F.instr(line, "=") > 0)
    kind = (
        F.when(is_header, "header")
        .when(is_entry, "entry")
        .when(is_blank(line), "blank")
        .otherwise("other")
    )
    return lines.select(
        "*",
        kind.alias("kind"),
        F.when(is_header, _header_name(line)).alias("name"),
        F.when(is_entry, strip_ws(before_first(line, "="))).alias("key"),
        F.when(is_entry, strip_ws(after_first(line, "="))).alias("value"),
    )


def parse_sections(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Profile rows ``(doc_id, *keep, section, key, value)`` of each document.

    ``docs`` must hold ``doc_id`` and ``text`` with one row per ``doc_id``;
    ``keep`` names further per-document columns carried to the output.
    """
    keep = [c for c in (keep or []) if c != "doc_id"]
    lines = classify_lines(split_lines(docs.where(F.col("text") != ""), keep))
    lines = lines.where(F.col("kind").isin("header", "entry"))

    by_pos = (
        Window.partitionBy("doc_id")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_header = F.col("kind") == "header"
    placed = lines.select(
        "doc_id",
        *keep,
        "line_no",
        "key",
        "value",
        F.last(F.when(is_header, F.col("name")), ignorenulls=True).over(by_pos).alias("section"),
        F.last(F.when(is_header, F.col("line_no")), ignorenulls=True)
        .over(by_pos)
        .alias("header_no"),
    )
    # Only the last header of each name counts; earlier blocks are discarded.
    by_section = Window.partitionBy("doc_id", "section")
    current = placed.withColumn("_last_header", F.max("header_no").over(by_section)).where(
        F.col("header_no").eqNullSafe(F.col("_last_header"))
    )
    entries = current.groupBy("doc_id", *keep, "section", "key").agg(
        F.max_by("value", "line_no").alias("value")
    )
    # The header row itself has a NULL key; keep it only for an empty section.
    with_counts = entries.withColumn("_n_keys", F.count("key").over(by_section))
    return with_counts.where(F.col("key").isNotNull() | (F.col("_n_keys") == 0)).select(
        "doc_id", *keep, "section", "key", "value"
    )
