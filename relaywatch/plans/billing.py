"""Daily usage issued to customers: once for each day, then as corrections when late frames arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaywatch.functions.timecols import utc_date
from relaywatch.operators import versioned
from relaywatch.session import run_dir
from relaywatch.sources.tables import load_unique

STORED_SCHEMA = "issued_on date, cluster_id string, day date, n_frames bigint, bytes_added bigint"

USAGE_ISSUES_DUCKDB_SQL = """
WITH f AS (SELECT DISTINCT * REPLACE (CAST(timezone('UTC', ts) AS DATE) AS ts, CAST(timezone('UTC', arrived_at) AS DATE) AS arrived_at)
           FROM (SELECT DISTINCT * FROM tunnel_frames) WHERE cluster_id IS NOT NULL),
i AS (SELECT cluster_id, ts AS day, greatest(ts, arrived_at) AS issued_on, count(*) AS n_frames, sum(n_bytes)::BIGINT AS bytes_added
      FROM f GROUP BY ALL)
SELECT cluster_id, day, issued_on, CAST(row_number() OVER w AS INTEGER) AS issue_no, n_frames, bytes_added,
       CAST(sum(bytes_added) OVER w AS BIGINT) AS bytes_total
FROM i WINDOW w AS (PARTITION BY cluster_id, day ORDER BY issued_on)
"""


def usage_by_issue_date(frames: DataFrame) -> DataFrame:
    """(issued_on, cluster_id, day, n_frames, bytes_added) of distinct ``frames``.

    A frame is issued on the UTC date it arrived, or on that of ``ts`` if this is later.
    """
    day = utc_date(F.col("ts"))
    issued_on = F.greatest(day, utc_date(F.col("arrived_at")))
    return (
        frames.where("cluster_id IS NOT NULL")
        .groupBy(issued_on.alias("issued_on"), "cluster_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n_frames"), F.sum("n_bytes").alias("bytes_added"))
    )


def read_issues(spark: SparkSession, ledger: str) -> DataFrame:
    """All rows issued so far.

    Only what a date adds is stored.  A row's number and total follow from the
    rows issued before it, and these never change.
    """
    last, _ = versioned.current_version(spark, ledger, STORED_SCHEMA)
    if last == 0:
        rows = spark.createDataFrame([], STORED_SCHEMA)
    else:
        rows = spark.read.schema(f"{STORED_SCHEMA}, version int").parquet(f"{ledger}/data").where(F.col("version") <= last)
    in_order = Window.partitionBy("cluster_id", "day").orderBy("issued_on")
    return rows.select(
        "cluster_id",
        "day",
        "issued_on",
        F.row_number().over(in_order).alias("issue_no"),
        "n_frames",
        "bytes_added",
        F.sum("bytes_added").over(in_order).alias("bytes_total"),
    )


def issue_usage(spark: SparkSession, ledger: str, usage: DataFrame, date: dt.date) -> bool:
    """Issue the ``usage`` of one date; whether anything was issued.

    Dates are issued in order: one at or before the last date in ``ledger``
    issues nothing, so no row changes once it is out.  A date that stopped
    midway was never committed and is issued afresh.
    """
    number = (date - dt.date(1970, 1, 1)).days
    if number <= versioned.current_version(spark, ledger, STORED_SCHEMA)[0]:
        return False
    versioned.commit_version(spark, ledger, number, usage.where(F.col("issued_on") == F.lit(date)))
    return True


def usage_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's daily usage as issued date by date, late frames as corrections of their day.

    The frame log is read once and summed per issue date; each issue then reads only sums.
    """
    folder = run_dir(spark, "usage-issues")
    frames = load_unique(spark, data_dir, "tunnel_frames", ["cluster_id", "ts", "arrived_at", "n_bytes"])
    usage_by_issue_date(frames).write.parquet(f"{folder}/usage")
    usage = spark.read.parquet(f"{folder}/usage")
    for (date,) in usage.select("issued_on").distinct().orderBy("issued_on").collect():
        issue_usage(spark, f"{folder}/ledger", usage, date)
    return read_issues(spark, f"{folder}/ledger")
