"""Streaming jobs over the frame log.

Every job reads the log as a stream of Parquet files with the declared
schema, keeps its progress in a checkpoint under the shared folder, and runs
until the available input is consumed (``availableNow``), after which the
result is read back as a table.

Frames arrive days late and files in any order.  Windows are therefore updated
in place through the changelog sink rather than emitted once in append mode,
and runs and repeats are settled among what the batches have written, so no
frame is dropped and none has to be remembered by the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.functions.timecols import utc_date
from relaywatch.operators.broadcast import bounded_broadcast
from relaywatch.session import run_dir
from relaywatch.sources.tables import SCHEMAS, load
from relaywatch.streaming.changelog import frame_stream, run_append, run_to_table
from relaywatch.streaming.runs import collect_runs, read_runs

FRAME_SCHEMA = SCHEMAS["tunnel_frames"]

# Reference SQL: the batch answers the streams must reach once input is consumed.
HOURLY_TRAFFIC_DUCKDB_SQL = """
SELECT cluster_id, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS window_start, count(*) AS n_frames,
       sum(n_bytes)::BIGINT AS bytes
FROM tunnel_frames WHERE cluster_id IS NOT NULL GROUP BY ALL
"""

SLIDING_TRAFFIC_DUCKDB_SQL = """
SELECT cluster_id, to_timestamp((floor(epoch_us(ts) / 900000000) - k) * 900) AS window_start,
       count(*) AS n_frames, sum(n_bytes)::BIGINT AS bytes
FROM tunnel_frames, generate_series(0, 3) g(k) WHERE cluster_id IS NOT NULL GROUP BY ALL
"""

REGIONAL_TRAFFIC_DUCKDB_SQL = """
SELECT c.cloud_region, to_timestamp(floor(epoch_us(f.ts) / 3600000000) * 3600) AS hour, count(*) AS n_frames,
       sum(f.n_bytes)::BIGINT AS bytes
FROM tunnel_frames f JOIN clusters c USING (cluster_id) GROUP BY ALL
"""

_RUNS_DUCKDB = """
WITH g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                            OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > {gap} THEN 1 ELSE 0 END AS nw
           FROM tunnel_frames WINDOW w AS (PARTITION BY conn_id ORDER BY ts)),
r AS (SELECT *, sum(nw) OVER (PARTITION BY conn_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS rid FROM g)
"""

SESSIONS_DUCKDB_SQL = _RUNS_DUCKDB.format(gap=300_000_000) + """
SELECT conn_id, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS n_frames, sum(n_bytes)::BIGINT AS bytes
FROM r GROUP BY conn_id, rid
"""

IDLE_RUNS_DUCKDB_SQL = _RUNS_DUCKDB.format(gap=1_800_000_000) + """
SELECT conn_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_frames,
       coalesce(sum(n_bytes) FILTER (WHERE direction = 'up'), 0)::BIGINT AS bytes_up,
       coalesce(sum(n_bytes) FILTER (WHERE direction = 'down'), 0)::BIGINT AS bytes_down
FROM r GROUP BY conn_id, rid
"""


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_stream(spark, data_dir, FRAME_SCHEMA)


# ------------------------------------------------------------- file sink


def ingest_one_batch(frames: DataFrame, sink: str, checkpoint: str) -> None:
    """Append the next micro-batch of ``frames`` to a Parquet sink, then stop with the rest unread."""
    query = (
        frames.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="1 day")  # the first batch starts at once, the next one a day later
        .start()
    )
    while query.lastProgress is None and query.isActive:
        query.awaitTermination(0.2)
    query.stop()


def ingest_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames appended to a checkpointed Parquet sink, stopped and restarted.

    The first run stops after one file; the restart resumes from the
    checkpoint and consumes the rest.  The file sink's commit log makes each
    batch's files visible exactly once, so the restart writes no row twice.
    """
    folder = run_dir(spark, "frames-ingest")
    sink, checkpoint = f"{folder}/sink", f"{folder}/checkpoint"
    ingest_one_batch(frame_stream(spark, data_dir, FRAME_SCHEMA, files_per_trigger=1), sink, checkpoint)
    run_append(_frames(spark, data_dir), sink, checkpoint)
    return spark.read.schema(FRAME_SCHEMA).parquet(sink)


# ---------------------------------------------------------------- windows

WINDOW_RESULT = ["cluster_id", "window_start", "n_frames", "bytes"]


def _windowed(spark: SparkSession, data_dir: str, job: str, size: str, slide: str | None) -> DataFrame:
    """Traffic per window without a watermark: no frame is late, and the state is as large as the result."""
    frames = _frames(spark, data_dir).where(F.col("cluster_id").isNotNull())
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    agg = frames.groupBy("cluster_id", w.alias("w")).agg(
        F.count(F.lit(1)).alias("n_frames"), F.sum("n_bytes").cast("long").alias("bytes")
    ).select("cluster_id", F.col("w.start").alias("window_start"), "n_frames", "bytes")
    return run_to_table(spark, agg, job, ["cluster_id", "window_start"]).select(*WINDOW_RESULT)


def hourly_cluster_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and UTC hour: frames and bytes, from the log read as a stream."""
    return _windowed(spark, data_dir, "stream-hourly", "1 hour", None)


def sliding_cluster_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: frames and bytes in one-hour windows advancing every 15 minutes."""
    return _windowed(spark, data_dir, "stream-sliding", "1 hour", "15 minutes")


def regional_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream joined to the static cluster table: frames and bytes per region and hour.

    The cluster dimension is read once and broadcast after a size check, so
    each micro-batch joins map-side.
    """
    clusters = bounded_broadcast(load(spark, data_dir, "clusters").select("cluster_id", "cloud_region"))
    frames = _frames(spark, data_dir).join(clusters, "cluster_id")
    agg = frames.groupBy("cloud_region", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_frames"), F.sum("n_bytes").cast("long").alias("bytes")
    ).select("cloud_region", F.col("w.start").alias("hour"), "n_frames", "bytes")
    return run_to_table(spark, agg, "stream-regional", ["cloud_region", "hour"]).select(
        "cloud_region", "hour", "n_frames", "bytes"
    )


def late_dropping_hourly_counts(spark: SparkSession, data_dir: str, delay: str = "1 hour") -> DataFrame:
    """Frames per hourly window, emitted once a window closes; frames behind the
    watermark (``delay`` behind the latest event seen) are dropped as late."""
    folder = run_dir(spark, "stream-late")
    counts = (
        _frames(spark, data_dir)
        .withWatermark("ts", delay)
        .groupBy(F.window("ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_frames"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_frames")
    )
    run_append(counts, f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.schema(counts.schema).parquet(f"{folder}/sink")


# ------------------------------------------------------------------ dedup


def append_new_frames(frames: DataFrame, batch: int, folder: str) -> None:
    """Add the frames of one micro-batch that earlier ones did not have to the table in ``folder``.

    A repeat carries its original's ``arrived_at``, so a batch is compared
    only with the arrival days it touches.  What a batch writes lies under its
    number and is replaced if the batch is delivered again.
    """
    spark = frames.sparkSession
    fresh = frames.withColumn("arrival_day", utc_date(F.col("arrived_at"))).distinct()
    if batch:
        days = [row.arrival_day for row in fresh.select("arrival_day").distinct().collect()]
        stored = spark.read.schema("conn_id bigint, seq bigint, batch bigint, arrival_day date").parquet(f"{folder}/frames")
        stored = stored.where((F.col("batch") < batch) & F.col("arrival_day").isin(days))
        fresh = fresh.join(stored, ["conn_id", "seq", "arrival_day"], "left_anti")
    fresh.write.mode("overwrite").partitionBy("arrival_day").parquet(f"{folder}/frames/batch={batch}")


def deduplicate(frames: DataFrame, folder: str) -> DataFrame:
    """All frames that a stream has available, each once, as stored in ``folder`` by this and earlier calls."""
    query = (
        frames.writeStream.foreachBatch(lambda batch, number: append_new_frames(batch, number, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return frames.sparkSession.read.schema(FRAME_SCHEMA).parquet(f"{folder}/frames").select(FRAME_SCHEMA.names)


def deduplicated_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame log read as a stream, with repeated frames dropped."""
    return deduplicate(_frames(spark, data_dir), run_dir(spark, "stream-dedup"))


# ------------------------------------------------------------------- runs


def _runs(spark: SparkSession, data_dir: str, job: str, gap_seconds: int, m1, m2) -> DataFrame:
    folder = run_dir(spark, job)
    events = _frames(spark, data_dir).select(F.col("conn_id").alias("key"), "ts", m1.alias("m1"), m2.alias("m2"))
    collect_runs(events, gap_seconds, folder)
    return read_runs(spark, folder, gap_seconds)


def activity_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Each connection's frames split into sessions by more than ``gap_seconds`` of silence."""
    runs = _runs(spark, data_dir, "stream-sessions", gap_seconds, F.col("n_bytes"), F.lit(0))
    return runs.select(
        F.col("key").alias("conn_id"),
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros(F.col("end") + F.lit(gap_seconds * 1_000_000)).alias("session_end"),
        F.col("n").alias("n_frames"),
        F.col("m1").alias("bytes"),
    )


def idle_run_summaries(spark: SparkSession, data_dir: str, idle_seconds: int = 1800) -> DataFrame:
    """Per connection, runs of frames ended by ``idle_seconds`` of silence, with traffic."""
    d = F.col("direction")
    up = F.when(d == "up", F.col("n_bytes")).otherwise(0)
    down = F.when(d == "down", F.col("n_bytes")).otherwise(0)
    runs = _runs(spark, data_dir, "stream-runs", idle_seconds, up, down)
    return runs.select(
        F.col("key").alias("conn_id"),
        F.timestamp_micros("start").alias("run_start"),
        F.timestamp_micros("end").alias("run_end"),
        F.col("n").alias("n_frames"),
        F.col("m1").alias("bytes_up"),
        F.col("m2").alias("bytes_down"),
    )
