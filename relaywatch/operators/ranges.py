"""Sums of a key's events between two moments, from running totals.

"How much happened in this session while that statement ran?" as a join on the
key with a time filter compares every interval of a key with every event of
it.  A sum between two moments is the running total at the end less the one
before the start, so each interval needs two readings, however long it is and
however many events it covers.

Running totals are kept per time bucket: totals of earlier buckets are carried
in as one row, and events are sorted within their own bucket only, so a busy
key spreads over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CARRIED, _BEFORE, _EVENT, _AFTER = range(4)


def sums_between(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time: str,
    start: str,
    end: str,
    interval_id: str,
    values: list[str],
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """(interval_id, *values): per interval, the sums over events of its key with start <= time <= end.

    Sums are whole numbers, 0 where no event lies in the interval or its end
    precedes its start, and NULL where one of them is NULL.  Events without
    key or time and NULL values don't count; ids of intervals must be unique.
    """
    size = F.lit(bucket_seconds * 1_000_000)
    bucket = F.floor(F.col("_t") / size).alias("_b")
    none = [F.lit(0).cast("long").alias(value) for value in values]
    totals = [F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(value) for value in values]
    moments = (
        events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(F.col(key).alias("_k"), F.unix_micros(time).alias("_t"))
        .agg(*totals)
        .select("_k", bucket, "_t", F.lit(_EVENT).alias("_side"), *values)
    )

    from_, to = F.unix_micros(start), F.unix_micros(end)
    counts = F.when(from_ <= to, 1).when(from_ > to, 0)  # NULL where a time is missing

    def reading(at: Column, side: int, sign: int) -> Column:
        return F.struct(F.coalesce(at, F.lit(0)).alias("_t"), F.lit(side).alias("_side"), (counts * sign).alias("_sign"))

    readings = intervals.select(
        F.col(key).alias("_k"),
        F.col(interval_id).alias("_id"),
        F.inline(F.array(reading(from_, _BEFORE, -1), reading(to, _AFTER, 1))),
    ).select("*", bucket)

    # Totals of all earlier buckets, for the buckets that are read.
    earlier = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, 0)
    marks = readings.select("_k", "_b", F.lit(_CARRIED).alias("_side"), *none).distinct()
    carried = (
        moments.groupBy("_k", "_b").agg(*totals).withColumn("_side", F.lit(_EVENT)).unionByName(marks)
        .select("_k", "_b", "_side", *(F.sum(value).over(earlier).alias(value) for value in values))
        .where(F.col("_side") == _CARRIED)
        .select("_k", "_b", (F.col("_b") * size).alias("_t"), "_side", *values)
    )

    rows = carried.unionByName(moments).unionByName(readings.select("*", *none), allowMissingColumns=True)
    so_far = Window.partitionBy("_k", "_b").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    read = rows.select("_id", "_side", "_sign", *(F.sum(value).over(so_far).alias(value) for value in values))
    return (
        read.where(F.col("_side").isin(_BEFORE, _AFTER))
        .groupBy(F.col("_id").alias(interval_id))
        .agg(*(F.sum(F.col(value) * F.col("_sign")).alias(value) for value in values))
    )
