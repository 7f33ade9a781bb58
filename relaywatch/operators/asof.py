"""As-of join: for each left row, the latest right row of the same key at or before it.

Spark has no as-of join strategy, and the obvious ones do not scale: an
equi-join on the key followed by a filter emits every pair within a key,
and a single window over ``key`` sends a hot key (one owner with a third
of all requests) to one task.

This operator splits time into buckets of ``bucket_seconds``:

1. Per (key, bucket) the last right row inside the bucket -- a small table,
   one row per key and busy bucket.
2. For each (key, bucket) holding left rows, the last right row of any
   *earlier* bucket, found with a window over those small per-bucket rows
   only (its size is bounded by the number of buckets, not by rows).
3. Within each (key, bucket), left and right rows are unioned and ordered by
   time; the last right row seen wins, falling back to step 2.

Every window is partitioned by (key, bucket) or runs over per-bucket
summaries, so a hot key spreads over as many tasks as it has busy buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_id: str,
    right_cols: list[str] | None = None,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Left rows plus the columns of their latest right row at or before ``left_time``.

    Ties in ``right_time`` go to the larger ``right_id``.  A right row whose
    time equals the left time counts.  Left rows with no such right row get
    NULLs.  ``right_cols`` (default: ``right_time`` and ``right_id``) are the
    right columns added to the output; their names must not clash with left.
    """
    right_cols = right_cols or [right_time, right_id]
    carry = [right_time, right_id] + [c for c in right_cols if c not in (right_time, right_id)]
    # Right rows order by (time, id); the last one seen is the latest, ties to the larger id.
    order = F.struct(F.col(right_time).alias("t"), F.col(right_id).alias("i"))
    payload = F.struct(*[F.col(c) for c in carry])

    r = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"),
        _bucket(F.col(right_time), bucket_seconds).alias("_b"),
        F.col(right_time).alias("_t"),
        order.alias("_o"),
        payload.alias("_p"),
    )
    lcols = left.columns
    has_key = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    l = left.where(has_key).select(
        *[F.col(c) for c in lcols],
        F.col(key).alias("_k"),
        _bucket(F.col(left_time), bucket_seconds).alias("_b"),
        F.col(left_time).alias("_t"),
    )
    payload_type = r.schema["_p"].dataType

    # 1. last right row inside each (key, bucket)
    per_bucket = r.groupBy("_k", "_b").agg(F.max_by("_p", "_o").alias("_p"))

    # 2. for each (key, bucket) with left rows, the last right row of an
    #    earlier bucket.  The left mark of bucket b sorts before the right
    #    summary of bucket b, so the running "last" sees earlier buckets only.
    marks = (
        l.select("_k", "_b")
        .distinct()
        .select("_k", "_b", F.lit(0).alias("_side"), F.lit(None).cast(payload_type).alias("_p"))
        .unionByName(per_bucket.select("_k", "_b", F.lit(1).alias("_side"), "_p"))
    )
    before = (
        Window.partitionBy("_k")
        .orderBy("_b", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = (
        marks.withColumn("_carry", F.last("_p", ignorenulls=True).over(before))
        .where(F.col("_side") == 0)
        .select("_k", "_b", "_carry")
    )

    # 3. within each (key, bucket): the last right row at or before each left
    #    row; right rows sort before left rows of the same time.
    row_type = F.struct(*[F.col(c) for c in lcols])
    l_in = l.select(
        "_k",
        "_b",
        "_t",
        F.lit(1).alias("_side"),
        F.lit(None).cast(r.schema["_o"].dataType).alias("_o"),
        F.lit(None).cast(payload_type).alias("_p"),
        row_type.alias("_row"),
    )
    r_in = r.select(
        "_k",
        "_b",
        "_t",
        F.lit(0).alias("_side"),
        "_o",
        "_p",
        F.lit(None).cast(l_in.schema["_row"].dataType).alias("_row"),
    )
    within = (
        Window.partitionBy("_k", "_b")
        .orderBy("_t", "_side", "_o")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        r_in.unionByName(l_in)
        .withColumn("_hit", F.last("_p", ignorenulls=True).over(within))
        .where(F.col("_side") == 1)
        .select("_k", "_b", "_row", "_hit")
    )
    found = F.coalesce(F.col("_hit"), F.col("_carry"))
    out = matched.join(carried, ["_k", "_b"], "left").select(
        "_row.*", *[found[c].alias(c) for c in right_cols]
    )
    unkeyed = left.where(~has_key).select(
        *[F.col(c) for c in lcols],
        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols],
    )
    return out.unionByName(unkeyed)
