"""Hours of the frame log counted and closed, with the frames that came too late kept apart.

A frame is late if it arrived more than ``grace`` after the end of its hour.
Only its own two times decide, not a watermark, so the order and the batches
in which frames are read make no difference.

One stream feeds two outputs: counts per hour and the late frames.  Every
micro-batch writes both to folders named after its number, replacing what is
there.  A batch that is delivered again, after a failure between the two or
before its number was noted, changes neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.functions.timecols import MICROS_PER_HOUR, utc_hour_start
from relaywatch.session import run_dir
from relaywatch.sources.tables import SCHEMAS
from relaywatch.streaming.changelog import frame_stream

GRACE_SECONDS = 3600
_COUNTS = "hour timestamp, n_frames bigint, bytes bigint, n_late bigint"

HOURLY_CLOSE_DUCKDB_SQL = """
WITH f AS (SELECT *, epoch_us(ts) // 3600000000 AS h FROM tunnel_frames),
m AS (SELECT *, epoch_us(arrived_at) > (h + 2) * 3600000000 AS late FROM f)
SELECT to_timestamp(h * 3600) AS hour, count(*) FILTER (WHERE NOT late) AS n_frames,
       coalesce(sum(n_bytes) FILTER (WHERE NOT late), 0)::BIGINT AS bytes, count(*) FILTER (WHERE late) AS n_late
FROM m GROUP BY h
"""


def is_late(ts: Column, arrived_at: Column, grace_seconds: int = GRACE_SECONDS) -> Column:
    """Whether a frame arrived more than the grace after the end of its UTC hour."""
    closes = F.unix_micros(utc_hour_start(ts)) + MICROS_PER_HOUR + grace_seconds * 1_000_000
    return F.unix_micros(arrived_at) > closes


def write_batch(frames: DataFrame, batch: int, folder: str, grace_seconds: int = GRACE_SECONDS) -> None:
    """Write one micro-batch's hourly counts and late frames, in place of what its number has written before."""
    late = is_late(F.col("ts"), F.col("arrived_at"), grace_seconds)
    frames.where(late).write.mode("overwrite").parquet(f"{folder}/late/batch={batch}")
    counts = frames.groupBy(utc_hour_start(F.col("ts")).alias("hour")).agg(
        F.count_if(~late).alias("n_frames"),
        F.sum(F.when(late, 0).otherwise(F.col("n_bytes"))).alias("bytes"),
        F.count_if(late).alias("n_late"),
    )
    counts.write.mode("overwrite").parquet(f"{folder}/hours/batch={batch}")


def close_hours(frames: DataFrame, folder: str, grace_seconds: int = GRACE_SECONDS) -> None:
    """Read all frames that a stream has available into the two outputs below ``folder``.

    Called again with the same folder, it goes on after the last batch.
    """
    query = (
        frames.writeStream.foreachBatch(lambda batch, number: write_batch(batch, number, folder, grace_seconds))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Frames on time, their bytes, and late frames of every hour so far."""
    parts = spark.read.schema(_COUNTS).parquet(f"{folder}/hours")
    return parts.groupBy("hour").agg(*(F.sum(name).alias(name) for name in ("n_frames", "bytes", "n_late")))


def read_late(spark: SparkSession, folder: str) -> DataFrame:
    """The late frames so far, unchanged."""
    return spark.read.schema(SCHEMAS["tunnel_frames"]).parquet(f"{folder}/late")


def hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames per hour counted from the log as a stream, each hour closed an hour after its end."""
    folder = run_dir(spark, "hourly-close")
    close_hours(frame_stream(spark, data_dir, SCHEMAS["tunnel_frames"]), folder)
    return read_hours(spark, folder)
