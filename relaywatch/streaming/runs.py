"""Runs of a key's events that follow each other closely, kept while events stream in.

A run ends when ``gap`` passes without an event.  Events come in any order and
any number of batches, so each batch only adds the runs among its own events
to a table, under its number; a batch that is delivered again replaces them.
Reading the table merges the parts of runs that several batches saw.  Nothing
is dropped as late, and no state outlives a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.operators.islands import join_close

_RUNS = "key bigint, start bigint, end bigint, n bigint, m1 bigint, m2 bigint"


def merge_runs(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Join each key's parts (key, start, end, n, m1, m2) that lie at most the gap apart; times in microseconds."""
    return join_close(parts, ["key"], gap_seconds, {name: F.sum(name) for name in ("n", "m1", "m2")})


def collect_runs(events: DataFrame, gap_seconds: int, folder: str) -> None:
    """Add the runs of all events (key, ts, m1, m2) that a stream has available to the table in ``folder``."""

    def write(batch: DataFrame, number: int) -> None:
        at = F.unix_micros("ts")
        sums = [F.sum(name).cast("long").alias(name) for name in ("m1", "m2")]
        moments = batch.groupBy("key", at.alias("start")).agg(F.count(F.lit(1)).alias("n"), *sums)
        parts = moments.select("key", "start", F.col("start").alias("end"), "n", "m1", "m2")
        merge_runs(parts, gap_seconds).write.mode("overwrite").parquet(f"{folder}/runs/batch={number}")

    query = (
        events.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_runs(spark: SparkSession, folder: str, gap_seconds: int) -> DataFrame:
    """All runs so far, from the parts that the batches left in ``folder``."""
    return merge_runs(spark.read.schema(_RUNS).parquet(f"{folder}/runs"), gap_seconds)
