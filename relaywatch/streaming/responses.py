"""How long new connections wait for the server's first answer, from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.functions.timecols import seconds_between
from relaywatch.session import run_dir
from relaywatch.sources.tables import SCHEMAS
from relaywatch.streaming.changelog import frame_stream, run_append

FIRST_RESPONSES_DUCKDB_SQL = """
SELECT conn_id, opened_at, min(ts) AS first_down_at, (epoch_us(min(ts)) - epoch_us(opened_at)) / 1e6 AS wait_s
FROM tunnels JOIN tunnel_frames USING (conn_id)
WHERE direction = 'down' AND ts BETWEEN opened_at AND opened_at + INTERVAL 5 MINUTE
GROUP BY conn_id, opened_at
"""


def collect_answers(
    spark: SparkSession, data_dir: str, folder: str, within: str = "5 minutes",
    delay: str | None = None, files_per_trigger: int | None = None,
) -> None:
    """Join tunnel openings to the server's frames ``within`` that time, appending to ``folder``.

    A later call with the same folder takes up only files that came since.
    By default rows wait for their match without end, so files may come in any
    order; what is kept of a frame is its connection and time.  Where both logs
    are known to be at most ``delay`` behind, naming it lets old rows go.
    """
    openings = frame_stream(spark, data_dir, SCHEMAS["tunnels"], "tunnels.parquet*", files_per_trigger)
    frames = frame_stream(spark, data_dir, SCHEMAS["tunnel_frames"], files_per_trigger=files_per_trigger)
    openings = openings.select("conn_id", "opened_at")
    answers = frames.where("direction = 'down'").select(F.col("conn_id").alias("answered"), "ts")
    if delay:
        openings, answers = openings.withWatermark("opened_at", delay), answers.withWatermark("ts", delay)
    in_time = F.expr(f"conn_id = answered AND ts >= opened_at AND ts <= opened_at + INTERVAL {within}")
    run_append(openings.join(answers, in_time).drop("answered"), f"{folder}/answers", f"{folder}/checkpoint")


def read_first_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Per connection answered in time, its first answer and the wait for it in seconds."""
    answers = spark.read.schema("conn_id bigint, opened_at timestamp, ts timestamp").parquet(f"{folder}/answers")
    first = answers.groupBy("conn_id", "opened_at").agg(F.min("ts").alias("first_down_at"))
    return first.withColumn("wait_s", seconds_between(F.col("first_down_at"), F.col("opened_at")))


def first_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each new connection waited for the server's first answer, at most five minutes."""
    folder = run_dir(spark, "first-responses")
    collect_answers(spark, data_dir, folder)
    return read_first_responses(spark, folder)
