"""Aggregates over each row's recent past, without sorting a key in one task.

A window over ``partitionBy(key)`` with a time range sorts all rows of a key
together.  Here time is cut into buckets, and a row also goes to the later
buckets in which it can still be recent.  Each bucket then holds all that its
own rows look back on, so buckets are windows of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def over_recent(
    rows: DataFrame,
    keys: list[str],
    time: str,
    span_seconds: int,
    aggregates: dict[str, Column],
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """``rows`` with ``aggregates`` over the rows of the same keys in the last ``span_seconds``.

    Both ends of the span count, so a row is part of its own past, as are
    others at the same moment.  Rows with NULL keys form a group; rows without
    a time are left out.  The size of buckets changes only how work is split:
    it should be well above the span, or rows are copied often.
    """
    at, size = F.unix_micros(time), bucket_seconds * 1_000_000
    own = F.floor(at / F.lit(size))
    last = F.floor((at + F.lit(span_seconds * 1_000_000)) / F.lit(size))
    spread = rows.where(F.col(time).isNotNull()).select("*", own.alias("_own"), F.explode(F.sequence(own, last)).alias("_bucket"))
    window = Window.partitionBy(*keys, "_bucket").orderBy(at).rangeBetween(-span_seconds * 1_000_000, 0)
    found = spread.select("*", *(aggregate.over(window).alias(name) for name, aggregate in aggregates.items()))
    return found.where(F.col("_own") == F.col("_bucket")).drop("_own", "_bucket")
