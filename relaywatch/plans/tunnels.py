"""Jobs over bridge tunnels and the traffic they carried.

``tunnels`` has one row per connection (``conn_id`` is unique).  Frame
traffic is reduced per connection inside the ``conn_id`` partitioning of
the frame log before it meets tunnels, so the join moves one row per
connection, never one per frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaywatch.functions.timecols import seconds_between
from relaywatch.plans.frames import frames_by_connection
from relaywatch.sources.tables import load


def _tunnels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "tunnels")


OUTCOMES_DUCKDB_SQL = """
SELECT conn_id,
       CASE WHEN closed_at IS NOT NULL AND closed_at >= opened_at
            THEN (epoch_us(closed_at) - epoch_us(opened_at)) / 1000000.0 END AS duration_s,
       CASE WHEN closed_at IS NULL THEN 'open' WHEN closed_at < opened_at THEN 'skewed'
            WHEN close_reason = 'error' THEN 'failed' WHEN close_reason IS NULL THEN 'unknown'
            ELSE 'ok' END AS outcome,
       coalesce(ping_interval > 0, false) AS ping_on
FROM tunnels
"""


def tunnel_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tunnel's outcome and duration, with missing and skewed close times explicit."""
    opened, closed = F.col("opened_at"), F.col("closed_at")
    valid_close = closed.isNotNull() & (closed >= opened)
    outcome = (
        F.when(closed.isNull(), "open")
        .when(closed < opened, "skewed")
        .when(F.col("close_reason") == "error", "failed")
        .when(F.col("close_reason").isNull(), "unknown")
        .otherwise("ok")
    )
    return _tunnels(spark, data_dir).select(
        "conn_id",
        F.when(valid_close, seconds_between(closed, opened)).alias("duration_s"),
        outcome.alias("outcome"),
        F.coalesce(F.col("ping_interval") > 0, F.lit(False)).alias("ping_on"),
    )


def random_split(spark: SparkSession, data_dir: str, seed: int = 7, share_a: float = 0.8) -> DataFrame:
    """Each tunnel assigned at random to part 'a' (probability ``share_a``) or 'b'.

    One seeded uniform draw per row, in a single pass; the same seed, input
    and partitioning give the same assignment.
    """
    return _tunnels(spark, data_dir).select(
        "conn_id", F.when(F.rand(seed) < share_a, "a").otherwise("b").alias("part")
    )


def random_values(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Each tunnel with a uniform random double ``r`` in [0, 1)."""
    r = F.rand(seed) if seed is not None else F.rand()
    return _tunnels(spark, data_dir).select("conn_id", r.alias("r"))


def random_smoke(spark: SparkSession) -> DataFrame:
    """A query with no table: one row with one uniform value in [0, 1)."""
    return spark.sql("SELECT random() AS r")


def lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile tunnel lifetimes per bridge mode."""
    opened, closed = F.col("opened_at"), F.col("closed_at")
    lifetimes = _tunnels(spark, data_dir).where(closed.isNotNull() & (closed >= opened)).select(
        "mode", seconds_between(closed, opened).alias("d")
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], 10_000)
    return lifetimes.groupBy("mode").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "mode",
        "n",
        F.col("_q")[0].alias("p50_s"),
        F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"),
    )


def _traffic_per_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    d = F.col("direction")
    return (
        frames_by_connection(spark, data_dir, ["direction", "n_bytes", "ts"])
        .groupBy("conn_id")
        .agg(
            F.sum(F.when(d == "up", F.col("n_bytes"))).alias("up"),
            F.sum(F.when(d == "down", F.col("n_bytes"))).alias("down"),
            F.count(F.when(d == "ping", 1)).alias("pings"),
            F.max("ts").alias("last_ts"),
        )
    )


SESSION_USAGE_DUCKDB_SQL = """
WITH f AS (SELECT DISTINCT * FROM tunnel_frames),
pc AS (SELECT conn_id, sum(n_bytes) FILTER (WHERE direction = 'up') AS up,
              sum(n_bytes) FILTER (WHERE direction = 'down') AS down,
              count(*) FILTER (WHERE direction = 'ping') AS pings, max(ts) AS last_ts
       FROM f GROUP BY conn_id)
SELECT t.request_id, count(*) AS n_conns, count(*) FILTER (WHERE t.closed_at IS NULL) AS n_open,
       count(*) FILTER (WHERE t.close_reason = 'error') AS n_errors,
       min(t.opened_at) AS first_opened_at, coalesce(sum(pc.up), 0)::BIGINT AS bytes_up,
       coalesce(sum(pc.down), 0)::BIGINT AS bytes_down, coalesce(sum(pc.pings), 0)::BIGINT AS n_pings,
       max(pc.last_ts) AS last_frame_at
FROM tunnels t LEFT JOIN pc USING (conn_id) GROUP BY t.request_id
"""


def session_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: its tunnel connections and the traffic relayed over them."""
    per_conn = _traffic_per_connection(spark, data_dir)
    tunnels = _tunnels(spark, data_dir).select("conn_id", "request_id", "opened_at", "closed_at", "close_reason")
    return (
        tunnels.join(per_conn, "conn_id", "left")
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("n_conns"),
            F.count(F.when(F.col("closed_at").isNull(), 1)).alias("n_open"),
            F.count(F.when(F.col("close_reason") == "error", 1)).alias("n_errors"),
            F.min("opened_at").alias("first_opened_at"),
            F.coalesce(F.sum("up"), F.lit(0)).cast("long").alias("bytes_up"),
            F.coalesce(F.sum("down"), F.lit(0)).cast("long").alias("bytes_down"),
            F.coalesce(F.sum("pings"), F.lit(0)).cast("long").alias("n_pings"),
            F.max("last_ts").alias("last_frame_at"),
        )
    )


KEEPALIVE_DUCKDB_SQL = """
WITH t AS (SELECT conn_id, opened_at, closed_at, ping_interval FROM tunnels WHERE ping_interval > 0),
p AS (SELECT DISTINCT f.conn_id, f.seq, f.ts FROM tunnel_frames f JOIN t USING (conn_id)
      WHERE f.direction = 'ping'),
ev AS (SELECT conn_id, opened_at AS t_at FROM t
       UNION ALL SELECT conn_id, ts FROM p
       UNION ALL SELECT conn_id, closed_at FROM t WHERE closed_at IS NOT NULL AND closed_at >= opened_at),
g AS (SELECT conn_id, (epoch_us(t_at) - epoch_us(lag(t_at) OVER (PARTITION BY conn_id ORDER BY t_at)))
             / 1000000.0 AS gap FROM ev),
m AS (SELECT conn_id, max(gap) AS max_gap_s FROM g GROUP BY conn_id),
n AS (SELECT conn_id, count(*) AS n_pings FROM p GROUP BY conn_id)
SELECT t.conn_id, t.ping_interval, coalesce(n.n_pings, 0) AS n_pings, m.max_gap_s,
       m.max_gap_s > 2 * t.ping_interval AS late
FROM t JOIN m USING (conn_id) LEFT JOIN n USING (conn_id)
"""


def keepalive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tunnels with pings on: the longest silence between open, pings and close.

    Open, ping and close instants are unioned per connection and the gap to
    the previous instant is taken with ``lag`` -- a sort within each
    connection, never a join of pings to pings.
    """
    tunnels = _tunnels(spark, data_dir).where(F.col("ping_interval") > 0).select(
        "conn_id", "opened_at", "closed_at", "ping_interval"
    )
    pings = (
        frames_by_connection(spark, data_dir, ["direction", "ts"])
        .where(F.col("direction") == "ping")
        .select("conn_id", "ts")
        .join(tunnels.select("conn_id"), "conn_id", "left_semi")
    )
    valid_close = F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("opened_at"))
    instants = (
        tunnels.select("conn_id", F.col("opened_at").alias("at"), F.lit(0).alias("is_ping"))
        .unionByName(pings.select("conn_id", F.col("ts").alias("at"), F.lit(1).alias("is_ping")))
        .unionByName(tunnels.where(valid_close).select("conn_id", F.col("closed_at").alias("at"), F.lit(0).alias("is_ping")))
    )
    w = Window.partitionBy("conn_id").orderBy("at")
    gaps = instants.select(
        "conn_id", "is_ping", seconds_between(F.col("at"), F.lag("at").over(w)).alias("gap")
    )
    per_conn = gaps.groupBy("conn_id").agg(
        F.sum("is_ping").cast("long").alias("n_pings"), F.max("gap").alias("max_gap_s")
    )
    return tunnels.join(per_conn, "conn_id").select(
        "conn_id",
        "ping_interval",
        "n_pings",
        "max_gap_s",
        (F.col("max_gap_s") > 2 * F.col("ping_interval")).alias("late"),
    )
