"""Jobs over the relayed-frame log, the largest table.

Two ways in:

* ``unique_frames`` drops logged copies on ``(conn_id, seq)``; jobs that
  aggregate by cluster or direction follow it with partial aggregation,
  so the hot cluster is combined map-side before any shuffle.
* ``frames_by_connection`` hash-partitions on ``conn_id`` first.  The copy
  removal, per-connection windows, per-connection aggregates and joins to
  ``tunnels`` then all reuse that one partitioning.  A connection is
  bounded by its lifetime, so no group grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaywatch.functions.timecols import (
    MICROS_PER_HOUR,
    seconds_between,
    utc_date,
    utc_hour_start,
    utc_micros,
)
from relaywatch.operators.broadcast import bounded_broadcast
from relaywatch.sources.tables import load, load_unique

DIRECTIONS = ["up", "down", "ping", "pong"]

#: Frames that one task drops copies from and sorts, about; they take some 300 bytes each there.
TASK_FRAMES = 500_000


def unique_frames(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Frames with logged copies removed; with ``columns``, only those (and the key)."""
    return load_unique(spark, data_dir, "tunnel_frames", columns)


def frames_by_connection(
    spark: SparkSession,
    data_dir: str,
    columns: list[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Unique frames, hash-partitioned by ``conn_id``; with ``columns``, only those and the key.

    ``partitions`` is the least partition count (adaptive execution then keeps
    it): Python stages that follow need the parallelism even when the
    shuffled data is small.  A log of more than ``TASK_FRAMES`` frames gets a
    count that grows with it, so that the memory of a task does not.
    """
    frames = load(spark, data_dir, "tunnel_frames")
    partitions = connection_partitions(frames, partitions)
    if columns is not None:
        frames = frames.select(*(["conn_id", "seq"] + [c for c in columns if c not in ("conn_id", "seq")]))
    spread = frames.repartition(partitions, "conn_id") if partitions else frames.repartition("conn_id")
    return spread.dropDuplicates(["conn_id", "seq"]) if columns is None else spread.distinct()


def connection_partitions(frames: DataFrame, least: int | None = None) -> int | None:
    """Partitions of about ``TASK_FRAMES`` frames at most; ``least``, or none in particular, for a small log."""
    needed = -(-frames.count() // TASK_FRAMES)
    if needed <= 1:
        return least
    return max(needed, least or frames.sparkSession.sparkContext.defaultParallelism)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


DISTINCT_FRAMES_DUCKDB_SQL = "SELECT DISTINCT * FROM tunnel_frames"


def distinct_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame log with each logged frame once."""
    return unique_frames(spark, data_dir)


# ------------------------------------------------------------ aggregation

TRAFFIC_ROLLUP_DUCKDB_SQL = """
SELECT CAST(grouping(cluster_id) + grouping(direction) AS INTEGER) AS level,
       cluster_id, direction, count(*) AS n_frames, sum(n_bytes)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM tunnel_frames)
GROUP BY ROLLUP (cluster_id, direction)
"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and bytes by (cluster, direction), cluster subtotals and a grand total."""
    return (
        unique_frames(spark, data_dir, ["cluster_id", "direction", "n_bytes"])
        .rollup("cluster_id", "direction")
        .agg(
            (F.grouping("cluster_id") + F.grouping("direction")).cast("int").alias("level"),
            F.count(F.lit(1)).alias("n_frames"),
            F.sum("n_bytes").alias("bytes"),
        )
        .select("level", "cluster_id", "direction", "n_frames", "bytes")
    )


def approx_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: estimated distinct connections and approximate p50/p95 frame size.

    Both sketches (HyperLogLog++ and the quantile summary) merge map-side,
    so the hot cluster never gathers its rows in one task.
    """
    frames = load(spark, data_dir, "tunnel_frames").where(F.col("cluster_id").isNotNull())
    q = F.percentile_approx("n_bytes", [0.5, 0.95], 10_000)
    return (
        frames.groupBy("cluster_id")
        .agg(F.approx_count_distinct("conn_id", 0.01).alias("conns_est"), q.alias("_q"))
        .select(
            "cluster_id",
            F.col("conns_est").cast("long"),
            F.col("_q")[0].cast("int").alias("p50_bytes"),
            F.col("_q")[1].cast("int").alias("p95_bytes"),
        )
    )


SIZE_HISTOGRAM_DUCKDB_SQL = """
WITH f AS (SELECT DISTINCT * FROM tunnel_frames),
b AS (SELECT CASE WHEN n_bytes = 0 THEN -1 ELSE bit_length(n_bytes::BIGINT::BIT) - 1
             - (bit_length(n_bytes::BIGINT::BIT) - length(ltrim(n_bytes::BIGINT::BIT::VARCHAR, '0'))) END
          AS bucket FROM f)
SELECT CAST(bucket AS INTEGER) AS bucket,
       CAST(CASE WHEN bucket < 0 THEN 0 ELSE 1::BIGINT << bucket END AS BIGINT) AS lo,
       count(*) AS n_frames, count(*) / sum(count(*)) OVER () AS share
FROM b GROUP BY bucket
"""


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames in power-of-two size buckets with each bucket's share of all frames.

    ``floor(log2(n))`` is taken exactly as the bit length of ``n`` minus one.
    The share divides by a total over the (at most 18) bucket rows.
    """
    n = F.col("n_bytes")
    bucket = F.when(n == 0, F.lit(-1)).otherwise(F.length(F.bin(n.cast("long"))) - 1)
    counts = (
        unique_frames(spark, data_dir, ["n_bytes"])
        .groupBy(bucket.cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_frames"))
    )
    return counts.select(
        "bucket",
        F.when(F.col("bucket") < 0, F.lit(0).cast("long"))
        .otherwise(F.expr("shiftleft(1L, bucket)"))
        .alias("lo"),
        "n_frames",
        (F.col("n_frames") / F.sum("n_frames").over(Window.partitionBy())).alias("share"),
    )


LATE_ARRIVALS_DUCKDB_SQL = """
SELECT cluster_id, count(*) AS n_frames,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(ts) > 3600000000) AS n_late,
       (count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(ts) > 3600000000)) / count(*)
         AS late_share,
       max((epoch_us(arrived_at) - epoch_us(ts)) / 1000000.0)::DOUBLE AS max_delay_s
FROM (SELECT DISTINCT * FROM tunnel_frames) GROUP BY cluster_id
"""


def late_arrivals(spark: SparkSession, data_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Per cluster: how late frames reach the log and the share over ``late_seconds``."""
    delay = seconds_between(F.col("arrived_at"), F.col("ts"))
    late = F.when(delay > late_seconds, 1).otherwise(0)
    return (
        unique_frames(spark, data_dir, ["cluster_id", "ts", "arrived_at"])
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("n_frames"),
            F.sum(late).cast("long").alias("n_late"),
            F.max(delay).alias("max_delay_s"),
        )
        .select(
            "cluster_id",
            "n_frames",
            "n_late",
            (F.col("n_late") / F.col("n_frames")).alias("late_share"),
            "max_delay_s",
        )
    )


# ----------------------------------------------------------------- joins

TRAFFIC_BY_MODE_DUCKDB_SQL = """
SELECT t.mode, f.direction, count(*) AS n_frames, sum(f.n_bytes)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM tunnel_frames) f JOIN tunnels t USING (conn_id)
GROUP BY t.mode, f.direction
"""


def traffic_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames joined to their tunnel, totalled by bridge mode and direction.

    Frames are first reduced to one row per (connection, direction) inside
    the conn_id partitioning, so the join to tunnels moves only those rows.
    """
    per_conn = (
        frames_by_connection(spark, data_dir, ["direction", "n_bytes"])
        .groupBy("conn_id", "direction")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("b"))
    )
    tunnels = load(spark, data_dir, "tunnels").select("conn_id", "mode")
    return (
        per_conn.join(tunnels, "conn_id")
        .groupBy("mode", "direction")
        .agg(F.sum("n").alias("n_frames"), F.sum("b").alias("bytes"))
    )


def _clusters(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return bounded_broadcast(load(spark, data_dir, "clusters").select("cluster_id", *cols))


TRAFFIC_BY_PLATFORM_DUCKDB_SQL = """
SELECT c.cloud_region, c.spark_version, count(*) AS n_frames, sum(f.n_bytes)::BIGINT AS bytes
FROM (SELECT DISTINCT * FROM tunnel_frames) f JOIN clusters c USING (cluster_id)
GROUP BY c.cloud_region, c.spark_version
"""


def traffic_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames enriched with their cluster's region and Spark version, totalled.

    The cluster table is a dimension; it is broadcast after its row count is
    checked, and frames are pre-aggregated per cluster before the join.
    """
    per_cluster = (
        unique_frames(spark, data_dir, ["cluster_id", "n_bytes"])
        .where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("b"))
    )
    return (
        per_cluster.join(_clusters(spark, data_dir, "cloud_region", "spark_version"), "cluster_id")
        .groupBy("cloud_region", "spark_version")
        .agg(F.sum("n").alias("n_frames"), F.sum("b").alias("bytes"))
    )


REGION_DIRECTION_GRID_DUCKDB_SQL = """
WITH grid AS (SELECT DISTINCT cloud_region, d.direction FROM clusters,
              (VALUES ('up'), ('down'), ('ping'), ('pong')) d(direction)),
f AS (SELECT DISTINCT * FROM tunnel_frames),
agg AS (SELECT c.cloud_region, f.direction, sum(f.n_bytes) AS bytes
        FROM f JOIN clusters c USING (cluster_id) GROUP BY ALL)
SELECT g.cloud_region, g.direction, coalesce(agg.bytes, 0)::BIGINT AS bytes
FROM grid g LEFT JOIN agg USING (cloud_region, direction)
"""


def region_direction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes for every (cloud region, direction) pair, 0 for empty pairs.

    The grid is built by exploding the four directions onto each distinct
    region (a generator, not a Cartesian join), then outer-joined to the
    pre-aggregated traffic.
    """
    clusters = _clusters(spark, data_dir, "cloud_region")
    grid = (
        clusters.select("cloud_region")
        .distinct()
        .select("cloud_region", F.explode(F.array(*[F.lit(d) for d in DIRECTIONS])).alias("direction"))
    )
    per_cluster = (
        unique_frames(spark, data_dir, ["cluster_id", "direction", "n_bytes"])
        .where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id", "direction")
        .agg(F.sum("n_bytes").alias("b"))
    )
    traffic = (
        per_cluster.join(clusters, "cluster_id")
        .groupBy("cloud_region", "direction")
        .agg(F.sum("b").alias("bytes"))
    )
    return grid.join(traffic, ["cloud_region", "direction"], "left").select(
        "cloud_region", "direction", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")
    )


# ------------------------------------------------------------- generated

HOURLY_CALENDAR_DUCKDB_SQL = """
WITH hours AS (SELECT h AS hour FROM generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00',
               TIMESTAMPTZ '2026-05-01 23:00:00+00', INTERVAL 1 HOUR) g(h)),
agg AS (SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour, count(*) AS n, sum(n_bytes) AS b
        FROM tunnel_frames GROUP BY 1)
SELECT hours.hour, coalesce(n, 0)::BIGINT AS n_frames, coalesce(b, 0)::BIGINT AS bytes
FROM hours LEFT JOIN agg USING (hour)
"""


def hourly_calendar(
    spark: SparkSession,
    data_dir: str,
    first_hour: str = "2026-03-02 00:00:00",
    last_hour: str = "2026-05-01 23:00:00",
) -> DataFrame:
    """Every UTC hour of the window with its frame count and bytes, 0 when idle.

    The calendar comes from ``spark.range``; its size is set by the window,
    not the data.  Frames are aggregated per hour before the outer join.
    """
    lo, hi = (utc_micros(first_hour), utc_micros(last_hour))
    hours = spark.range(lo, hi + 1, MICROS_PER_HOUR).select(F.timestamp_micros("id").alias("hour"))
    frames = load(spark, data_dir, "tunnel_frames").select("ts", "n_bytes")
    per_hour = frames.groupBy(utc_hour_start(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_bytes").alias("b")
    )
    return hours.join(per_hour, "hour", "left").select(
        "hour",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_frames"),
        F.coalesce("b", F.lit(0)).cast("long").alias("bytes"),
    )


# ------------------------------------------------------------- projection

FRAME_COLUMNS_DUCKDB_SQL = """
SELECT conn_id, seq, n_bytes / 1024.0 AS kib,
       (epoch_us(arrived_at) - epoch_us(ts)) / 1000000.0 AS delay_s,
       CAST(timezone('UTC', ts) AS DATE) AS day
FROM tunnel_frames
"""


def frame_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame as stored: size in KiB, log delay in seconds and UTC day."""
    return load(spark, data_dir, "tunnel_frames").select(
        "conn_id",
        "seq",
        (F.col("n_bytes") / F.lit(1024.0)).alias("kib"),
        seconds_between(F.col("arrived_at"), F.col("ts")).alias("delay_s"),
        utc_date(F.col("ts")).alias("day"),
    )


# --------------------------------------------------------------- windows

NEIGHBOURS_DUCKDB_SQL = """
SELECT conn_id, seq,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1000000.0 AS gap_s,
       lead(direction) OVER w AS next_direction
FROM (SELECT DISTINCT * FROM tunnel_frames) WINDOW w AS (PARTITION BY conn_id ORDER BY seq)
"""


def frame_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame: seconds since the previous frame of its connection, next direction."""
    w = Window.partitionBy("conn_id").orderBy("seq")
    prev_ts = F.lag("ts").over(w)
    return frames_by_connection(spark, data_dir, ["ts", "direction"]).select(
        "conn_id",
        "seq",
        seconds_between(F.col("ts"), prev_ts).alias("gap_s"),
        F.lead("direction").over(w).alias("next_direction"),
    )


RUNNING_BYTES_DUCKDB_SQL = """
SELECT conn_id, seq,
       sum(n_bytes) OVER (PARTITION BY conn_id ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_bytes,
       avg(n_bytes) OVER (PARTITION BY conn_id ORDER BY seq
                          ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg5
FROM (SELECT DISTINCT * FROM tunnel_frames)
"""


def running_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running byte total per connection and the mean of the last five frames."""
    base = Window.partitionBy("conn_id").orderBy("seq")
    return frames_by_connection(spark, data_dir, ["n_bytes"]).select(
        "conn_id",
        "seq",
        F.sum("n_bytes").over(base.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running_bytes"),
        F.avg("n_bytes").over(base.rowsBetween(-4, 0)).alias("avg5"),
    )


CLUSTER_RANKS_DUCKDB_SQL = """
WITH b AS (
  SELECT c.cloud_region, c.cluster_id, sum(f.n_bytes)::BIGINT AS bytes
  FROM (SELECT DISTINCT * FROM tunnel_frames) f JOIN clusters c USING (cluster_id) GROUP BY ALL)
SELECT cloud_region, cluster_id, bytes,
       CAST(rank() OVER (PARTITION BY cloud_region ORDER BY bytes DESC) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY cloud_region ORDER BY bytes DESC) AS INTEGER) AS dense,
       CAST(row_number() OVER (PARTITION BY cloud_region ORDER BY bytes DESC, cluster_id) AS INTEGER)
         AS row_no,
       percent_rank() OVER (PARTITION BY cloud_region ORDER BY bytes DESC) AS pct
FROM b
"""


def cluster_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters ranked by relayed bytes within their cloud region."""
    per_cluster = (
        unique_frames(spark, data_dir, ["cluster_id", "n_bytes"])
        .where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(F.sum("n_bytes").alias("bytes"))
    )
    ranked = per_cluster.join(_clusters(spark, data_dir, "cloud_region"), "cluster_id")
    by_bytes = Window.partitionBy("cloud_region").orderBy(F.col("bytes").desc())
    by_bytes_id = Window.partitionBy("cloud_region").orderBy(F.col("bytes").desc(), "cluster_id")
    return ranked.select(
        "cloud_region",
        "cluster_id",
        F.col("bytes").cast("long"),
        F.rank().over(by_bytes).cast("int").alias("rnk"),
        F.dense_rank().over(by_bytes).cast("int").alias("dense"),
        F.row_number().over(by_bytes_id).cast("int").alias("row_no"),
        F.percent_rank().over(by_bytes).alias("pct"),
    )


SEQ_GAPS_DUCKDB_SQL = """
WITH s AS (SELECT DISTINCT conn_id, seq FROM tunnel_frames),
g AS (SELECT conn_id, coalesce(lag(seq) OVER (PARTITION BY conn_id ORDER BY seq), -1) AS prev, seq
      FROM s)
SELECT conn_id, prev + 1 AS gap_start, seq - 1 AS gap_end, seq - prev - 1 AS n_missing
FROM g WHERE seq - prev > 1
"""


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of sequence numbers missing from each connection's log (0 to its last seq)."""
    w = Window.partitionBy("conn_id").orderBy("seq")
    prev = F.coalesce(F.lag("seq").over(w), F.lit(-1).cast("long"))
    steps = frames_by_connection(spark, data_dir, []).select("conn_id", "seq", prev.alias("prev"))
    return steps.where(F.col("seq") - F.col("prev") > 1).select(
        "conn_id",
        (F.col("prev") + 1).alias("gap_start"),
        (F.col("seq") - 1).alias("gap_end"),
        (F.col("seq") - F.col("prev") - 1).alias("n_missing"),
    )


# ------------------------------------------------------------- set logic

SHARED_CLUSTER_IDS_DUCKDB_SQL = """
SELECT cluster_id FROM session_requests WHERE cluster_id IS NOT NULL
INTERSECT
SELECT cluster_id FROM tunnel_frames WHERE cluster_id IS NOT NULL
"""


def shared_cluster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids named both by session requests and by the frame log."""
    requested = load(spark, data_dir, "session_requests").select("cluster_id").where(F.col("cluster_id").isNotNull())
    relayed = load(spark, data_dir, "tunnel_frames").select("cluster_id").where(F.col("cluster_id").isNotNull())
    return requested.distinct().intersect(relayed.distinct())
