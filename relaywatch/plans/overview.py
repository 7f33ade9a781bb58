"""Overview tables for people operating the service.

Quick profiles of the logs built from Spark's statistics helpers: a
contingency table of statement kinds and outcomes, a numeric summary of
statement measures, the frequently used request tags, a stratified sample
of tunnels for manual review, and how each connection starts and ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaywatch.plans.frames import frames_by_connection
from relaywatch.sources.tables import load, load_unique

STATUSES = ["cancelled", "error", "ok"]

OUTCOME_CROSSTAB_DUCKDB_SQL = "SELECT kind AS kind_status, " + ", ".join(
    f"count(*) FILTER (WHERE status = '{s}') AS {s}" for s in STATUSES
) + f", count(*) FILTER (WHERE status IS NULL OR status NOT IN {tuple(STATUSES)}) AS other" + " FROM (SELECT DISTINCT * FROM statements) GROUP BY kind"


def outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements counted by kind (rows) and status (columns); ``other`` has all further statuses and none."""
    status = F.when(F.col("status").isin(STATUSES), F.col("status")).otherwise("other")
    table = load_unique(spark, data_dir, "statements").withColumn("status", status).stat.crosstab("kind", "status")
    present = [c for c in table.columns if c != "kind_status"]
    return table.select(
        "kind_status",
        *[(F.col(s) if s in present else F.lit(0)).cast("long").alias(s) for s in [*STATUSES, "other"]],
    )


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, approximate quartiles and max of statement measures."""
    stmts = load_unique(spark, data_dir, "statements").select("duration_ms", "rows_out")
    return stmts.summary("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")


def frequent_tags(spark: SparkSession, data_dir: str, support: float = 0.05) -> DataFrame:
    """Tags that make up at least ``support`` of all tag uses.

    A one-pass sketch names the few that may; only those are counted exactly.
    """
    tags = load_unique(spark, data_dir, "session_requests").select(F.explode("tags").alias("tag"))
    candidates = tags.stat.freqItems(["tag"], support).select(F.explode("tag_freqItems").alias("candidate"))
    least = F.lit(support * tags.count())
    counts = tags.join(F.broadcast(candidates), F.col("tag").eqNullSafe(F.col("candidate"))).groupBy("tag").count()
    return counts.where(F.col("count") >= least).select("tag")


REVIEW_FRACTIONS = {"python_bridge": 0.05, "jvm_plugin": 0.2}


def tunnel_review_sample(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """A stratified random sample of tunnels for review, sampled per bridge mode."""
    return load(spark, data_dir, "tunnels").sampleBy("mode", REVIEW_FRACTIONS, seed).select(
        "conn_id", "request_id", "mode", "opened_at", "closed_at", "close_reason"
    )


CONNECTION_BOOKENDS_DUCKDB_SQL = """
WITH f AS (SELECT DISTINCT * FROM tunnel_frames)
SELECT DISTINCT conn_id,
       first_value(direction) OVER w AS first_direction,
       last_value(direction) OVER w AS last_direction,
       nth_value(n_bytes, 2) OVER w AS second_frame_bytes,
       count(*) OVER w AS n_frames
FROM f WINDOW w AS (PARTITION BY conn_id ORDER BY seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""


def connection_bookends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each connection starts and ends: first and last direction by seq,
    the size of its second frame (usually the handshake reply) and its frames."""
    w = Window.partitionBy("conn_id").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ends = frames_by_connection(spark, data_dir, ["direction", "n_bytes"]).select(
        "conn_id",
        F.first("direction").over(w).alias("first_direction"),
        F.last("direction").over(w).alias("last_direction"),
        F.nth_value("n_bytes", 2).over(w).alias("second_frame_bytes"),
        F.count(F.lit(1)).over(w).alias("n_frames"),
    )
    return ends.dropDuplicates(["conn_id"])
