"""Frame traffic kept in forms that answer later questions cheaply.

* Daily sketches of the connections of each cluster, merged for any span of days.
* The log in folders by day, of which a question about some days reads only those.
* The log in files that each hold a narrow range of both times and clusters.

Also: days on which a cluster's traffic was unlike that of the weeks before.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaywatch.functions.timecols import utc_date
from relaywatch.operators.broadcast import bounded_broadcast
from relaywatch.operators.running import running_totals
from relaywatch.session import run_dir, shared_dir
from relaywatch.sources.tables import SCHEMAS, load, load_unique

# ------------------------------------------------------ sketches per day

#: Sketches of 2^13 registers are off by about 0.9%, so 5% is beyond five standard errors.
SKETCH_BITS = 13


def store_daily_connections(frames: DataFrame, folder: str) -> None:
    """Keep a sketch of each cluster's connections per UTC day of ``frames`` in ``folder``.

    Days that ``frames`` holds replace those in the folder, so a day can be
    stored again once it is complete; other days stay.
    """
    daily = (
        frames.where("cluster_id IS NOT NULL")
        .groupBy(utc_date(F.col("ts")).alias("day"), "cluster_id")
        .agg(F.hll_sketch_agg("conn_id", SKETCH_BITS).alias("connections"))
    )
    writer = daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(folder)


def connections_between(spark: SparkSession, folder: str, first_day: str, last_day: str) -> DataFrame:
    """Per cluster, its days with frames and its estimated distinct connections from ``first_day`` to ``last_day``.

    Reads the stored sketches of those days only.  A connection seen on several days counts once.
    """
    daily = spark.read.schema("cluster_id string, connections binary, day date").parquet(folder)
    span = F.col("day").between(F.lit(dt.date.fromisoformat(first_day)), F.lit(dt.date.fromisoformat(last_day)))
    return daily.where(span).groupBy("cluster_id").agg(
        F.count("day").alias("n_days"),
        F.hll_sketch_estimate(F.hll_union_agg("connections")).alias("conns_est"),
    )


def distinct_connections(
    spark: SparkSession, data_dir: str, first_day: str = "2026-03-16", last_day: str = "2026-04-12"
) -> DataFrame:
    """Estimated distinct connections of each cluster over a span of days, by way of daily sketches."""
    folder = run_dir(spark, "daily-connections")
    store_daily_connections(load(spark, data_dir, "tunnel_frames"), folder)
    return connections_between(spark, folder, first_day, last_day)


# ------------------------------------------------------ folders by day

ERROR_DAYS_DUCKDB_SQL = """
WITH e AS (SELECT cluster_id, CAST(submitted_at AS DATE) AS day, count(*) AS n_errors, min(submitted_at) AS first_error_at
           FROM (SELECT DISTINCT stmt_id, request_id, submitted_at FROM statements WHERE status = 'error')
           JOIN (SELECT DISTINCT request_id, cluster_id FROM session_requests) USING (request_id)
           WHERE cluster_id IS NOT NULL GROUP BY ALL)
SELECT e.*, coalesce(sum(n_bytes) FILTER (WHERE ts < first_error_at), 0)::BIGINT AS bytes_before,
       coalesce(sum(n_bytes) FILTER (WHERE ts >= first_error_at), 0)::BIGINT AS bytes_after
FROM e LEFT JOIN (SELECT DISTINCT * FROM tunnel_frames) f ON f.cluster_id = e.cluster_id AND CAST(f.ts AS DATE) = e.day
GROUP BY ALL
"""


def write_frames_by_day(frames: DataFrame, folder: str) -> None:
    """The frame log in one folder per UTC day of ``ts``, in files of even size."""
    by_day = frames.withColumn("day", utc_date(F.col("ts")))
    by_day.hint("rebalance", "day").write.partitionBy("day").parquet(folder)


def failing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cluster_id, day, n_errors, first_error_at) of the days on which a cluster's statements failed."""
    errors = load_unique(spark, data_dir, "statements", ["request_id", "submitted_at", "status"]).where("status = 'error'")
    requests = load_unique(spark, data_dir, "session_requests", ["cluster_id"]).where("cluster_id IS NOT NULL")
    return (
        errors.join(requests, "request_id")
        .groupBy("cluster_id", utc_date(F.col("submitted_at")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_errors"), F.min("submitted_at").alias("first_error_at"))
    )


def traffic_around_errors(spark: SparkSession, frames_by_day: str, failing: DataFrame) -> DataFrame:
    """``failing`` days of clusters with the bytes relayed before and from their first error on.

    ``frames_by_day`` is the log in folders by day.  Which folders are read is
    decided while the job runs, from the days in ``failing``.
    """
    shared_dir(spark)
    failing = failing.checkpoint()
    # The filter holds for every row; it tells the optimizer that these days may leave folders out.
    days = bounded_broadcast(failing.where("n_errors > 0"))
    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS["tunnel_frames"])
    frames = spark.read.schema(f"{fields}, day date").parquet(frames_by_day)
    frames = frames.select("conn_id", "seq", "ts", "n_bytes", "cluster_id", "day")
    before = F.col("ts") < F.col("first_error_at")
    traffic = (
        frames.join(days, ["cluster_id", "day"])
        .select("cluster_id", "day", "conn_id", "seq", "n_bytes", before.alias("before"))
        .distinct()
        .groupBy("cluster_id", "day")
        .agg(
            F.sum(F.when(F.col("before"), F.col("n_bytes")).otherwise(0)).alias("bytes_before"),
            F.sum(F.when(F.col("before"), 0).otherwise(F.col("n_bytes"))).alias("bytes_after"),
        )
    )
    return failing.join(traffic, ["cluster_id", "day"], "left").fillna(0, ["bytes_before", "bytes_after"])


def error_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic before and after the first failed statement of each cluster and day that had one."""
    folder = run_dir(spark, "frames-by-day")
    write_frames_by_day(load(spark, data_dir, "tunnel_frames"), folder)
    return traffic_around_errors(spark, folder, failing_days(spark, data_dir))


# ------------------------------------------------------ files narrow in time and cluster

#: Each of the two columns is cut into 2^BAND_BITS bands of about as many rows.
BAND_BITS = 8


def _interleaved(first: Column, second: Column) -> Column:
    """One number with the bits of two bands in turn, so that near numbers are near in both."""
    bits = [
        F.shiftleft(F.shiftright(band.cast("int"), bit).bitwiseAND(F.lit(1)), 2 * bit + at)
        for at, band in enumerate((second, first))
        for bit in range(BAND_BITS)
    ]
    return reduce(Column.bitwiseOR, bits)


def _with_band(frames: DataFrame, column: Column, name: str) -> DataFrame:
    """``frames`` with the band that ``column`` falls in, 0 for NULL."""
    frames = frames.withColumn("_value", column)
    counts = frames.where("_value IS NOT NULL").groupBy("_value").count()
    places = running_totals(counts, "_value", "count")
    middle = (F.col("before") + F.col("count") / 2) / F.col("total")
    bands = places.select("_value", F.floor(middle * 2**BAND_BITS).cast("int").alias(name))
    return frames.join(bounded_broadcast(bands), "_value", "left").drop("_value").fillna(0, [name])


def write_clustered(frames: DataFrame, folder: str, n_files: int = 64) -> None:
    """Write ``frames`` to ``n_files`` files that each cover few hours and few clusters.

    Both columns are cut into bands that hold about as many rows each, so a
    busy hour or cluster takes up more of the order than a quiet one.  Filters
    on ``ts`` or on ``cluster_id`` then skip most files by the smallest and
    largest value that Parquet keeps for each.
    """
    banded = _with_band(frames, F.date_trunc("hour", "ts"), "_time")
    banded = _with_band(banded, F.col("cluster_id"), "_cluster")
    placed = banded.withColumn("_place", _interleaved(F.col("_time"), F.col("_cluster")))
    # Rows of one place are spread by connection where they are too many for a file.
    ranged = placed.repartitionByRange(n_files, "_place", "conn_id").sortWithinPartitions("cluster_id", "ts")
    ranged.select(frames.columns).write.parquet(folder)


def clustered_frame_log(spark: SparkSession, data_dir: str, n_files: int = 64) -> DataFrame:
    """The frame log rewritten for filters on time and on cluster, read back."""
    folder = run_dir(spark, "frames-clustered")
    write_clustered(load(spark, data_dir, "tunnel_frames"), folder, n_files)
    return spark.read.schema(SCHEMAS["tunnel_frames"]).parquet(folder)


# ------------------------------------------------------ unusual days

#: A day is compared with this many days before it.
USUAL_DAYS = 28

UNUSUAL_DAYS_DUCKDB_SQL = f"""
WITH b AS (SELECT cluster_id, CAST(timezone('UTC', ts) AS DATE) AS day, sum(n_bytes)::BIGINT AS bytes
           FROM (SELECT DISTINCT * FROM tunnel_frames) GROUP BY ALL),
r AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM b),
g AS (SELECT c.cluster_id, r.day, coalesce(bytes, 0) AS bytes FROM clusters c CROSS JOIN r LEFT JOIN b USING (cluster_id, day)),
u AS (SELECT g.cluster_id, g.day, g.bytes, median(p.bytes) AS usual, list(p.bytes) AS earlier
      FROM g JOIN g p ON p.cluster_id = g.cluster_id AND p.day BETWEEN g.day - {USUAL_DAYS} AND g.day - 1
      GROUP BY ALL HAVING count(*) = {USUAL_DAYS}),
s AS (SELECT cluster_id, day, bytes, usual, list_median(list_transform(earlier, lambda x: abs(x - usual))) AS spread FROM u)
SELECT * FROM s WHERE spread > 0 AND abs(bytes - usual) > 5 * spread
"""


def _median(values: Column) -> Column:
    """Exact median of an array, the mean of the middle two if their number is even."""
    in_order, size = F.array_sort(values), F.size(values)
    low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
    return (F.get(in_order, low) + F.get(in_order, high)) / 2


def unusual_days(daily: DataFrame, n_days: int = USUAL_DAYS, times: float = 5.0) -> DataFrame:
    """Rows of ``daily`` (cluster_id, day, bytes; no day left out) unlike the ``n_days`` before them.

    ``usual`` is the median of those days and ``spread`` the median distance
    from it.  A row is unusual if it is more than ``times`` the spread away.
    Days with fewer days before them, or with a spread of 0, are not judged.
    """
    before = Window.partitionBy("cluster_id").orderBy("day").rowsBetween(-n_days, -1)
    return (
        daily.withColumn("earlier", F.collect_list("bytes").over(before))
        .where(F.size("earlier") == n_days)
        .withColumn("usual", _median(F.col("earlier")))
        .withColumn("spread", _median(F.transform("earlier", lambda value: F.abs(value - F.col("usual")))))
        .where((F.col("spread") > 0) & (F.abs(F.col("bytes") - F.col("usual")) > times * F.col("spread")))
        .select("cluster_id", "day", "bytes", "usual", "spread")
    )


def unusual_traffic_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a cluster relayed far more or far less than in the four weeks before."""
    frames = load_unique(spark, data_dir, "tunnel_frames", ["cluster_id", "ts", "n_bytes"])
    day = utc_date(F.col("ts"))
    first, last = load(spark, data_dir, "tunnel_frames").agg(F.min(day), F.max(day)).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    relayed = frames.groupBy("cluster_id", day.alias("day")).agg(F.sum("n_bytes").alias("bytes"))
    daily = load(spark, data_dir, "clusters").select("cluster_id", days.alias("day")).join(relayed, ["cluster_id", "day"], "left")
    return unusual_days(daily.fillna(0, ["bytes"]))
