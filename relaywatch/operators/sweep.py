"""Running counts of open intervals, by sweeping sorted events.

"How many of this key's intervals are open at time t?" is usually written
as an equi-join on the key plus a time filter, which emits every
(probe, interval) pair of a key.  A sweep does it in one sort: each interval
contributes +1 at its start and -1 at its end, and a probe reads the
running sum of all deltas at or before it.

The running sum is split by time buckets so one hot key cannot pin a whole
sort to one task: per (key, bucket) delta totals are summed over earlier
buckets (a small table), and the exact running sum is taken only within
each (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(us: Column, bucket_seconds: int) -> Column:
    return F.floor(us / F.lit(bucket_seconds * 1_000_000))


def count_open_at(
    intervals: DataFrame,
    probes: DataFrame,
    key: str,
    start: str,
    end: str,
    probe_time: str,
    probe_id: str,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """``(probe_id, n_open)``: intervals of the probe's key with start <= t < end.

    ``end`` NULL means still open.  Callers drop intervals that can never be
    open.  Every probe gets a row, 0 when nothing is open.
    """
    starts = intervals.select(
        F.col(key).alias("_k"), F.unix_micros(F.col(start)).alias("_t"), F.lit(1).alias("_d")
    )
    ends = intervals.where(F.col(end).isNotNull()).select(
        F.col(key).alias("_k"), F.unix_micros(F.col(end)).alias("_t"), F.lit(-1).alias("_d")
    )
    deltas = starts.unionByName(ends).withColumn("_b", _bucket(F.col("_t"), bucket_seconds))
    p = probes.select(
        F.col(probe_id).alias("_id"),
        F.col(key).alias("_k"),
        F.unix_micros(F.col(probe_time)).alias("_t"),
    ).withColumn("_b", _bucket(F.col("_t"), bucket_seconds))

    # Sum of deltas in buckets before each probed bucket.
    per_bucket = deltas.groupBy("_k", "_b").agg(F.sum("_d").alias("_sum"))
    marks = (
        p.select("_k", "_b").distinct().withColumn("_sum", F.lit(0).cast("long"))
        .withColumn("_side", F.lit(0))
        .unionByName(per_bucket.withColumn("_side", F.lit(1)))
    )
    before = (
        Window.partitionBy("_k")
        .orderBy("_b", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = (
        marks.withColumn("_carry", F.sum("_sum").over(before))
        .where(F.col("_side") == 0)
        .select("_k", "_b", "_carry")
    )

    # Within a bucket: events at time t sort before probes at t.
    events = deltas.select("_k", "_b", "_t", F.lit(0).alias("_side"), "_d", F.lit(None).cast(p.schema["_id"].dataType).alias("_id"))
    asks = p.select("_k", "_b", "_t", F.lit(1).alias("_side"), F.lit(0).alias("_d"), "_id")
    within = (
        Window.partitionBy("_k", "_b")
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = (
        events.unionByName(asks)
        .withColumn("_run", F.sum("_d").over(within))
        .where(F.col("_side") == 1)
    )
    return running.join(carried, ["_k", "_b"], "left").select(
        F.col("_id").alias(probe_id),
        (F.col("_run") + F.coalesce(F.col("_carry"), F.lit(0))).cast("long").alias("n_open"),
    )
