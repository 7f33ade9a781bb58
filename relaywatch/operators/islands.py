"""Groups of a key's events that follow each other at most a gap apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_close(parts: DataFrame, keys: list[str], gap_seconds: int, aggregates: dict[str, Column]) -> DataFrame:
    """Parts (*keys, start, end, ...) at most the gap apart joined into one, with ``aggregates`` over them.

    ``start`` and ``end`` are in microseconds; an event is a part that ends where it starts.
    """
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") - reached > gap_seconds * 1_000_000, F.lit(True)).cast("int")
    island = F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = parts.withColumn("_opens", opens).withColumn("_island", island)
    aggregated = [column.alias(name) for name, column in aggregates.items()]
    grouped = numbered.groupBy(*keys, "_island").agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregated)
    return grouped.drop("_island")


def islands(
    events: DataFrame, keys: list[str], gap_seconds: int, aggregates: dict[str, Column], bucket_seconds: int = 86_400
) -> DataFrame:
    """As ``join_close``, for keys with any number of events.

    Islands are found within time buckets first.  Only those that come within
    the gap of a bucket's edge can go on in the next one and are joined by
    key, so a busy key is not sorted in one task.  ``aggregates`` must be such
    that they can be applied to their own results (sums, minima, maxima).
    """
    size, gap = bucket_seconds * 1_000_000, gap_seconds * 1_000_000
    bucketed = events.withColumn("_bucket", F.floor(F.col("start") / F.lit(size)))
    found = join_close(bucketed, [*keys, "_bucket"], gap_seconds, aggregates)
    from_edge = F.col("start") - F.col("_bucket") * size
    to_edge = (F.col("_bucket") + 1) * size - F.col("end")
    at_edge = (from_edge <= gap) | (to_edge <= gap)
    inside = found.where(~at_edge).drop("_bucket")
    return inside.unionByName(join_close(found.where(at_edge).drop("_bucket"), keys, gap_seconds, aggregates))
