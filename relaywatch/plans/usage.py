"""How long clusters were in use and by whom, from the times their connections were open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaywatch.functions.timecols import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date
from relaywatch.sources.tables import load, load_unique

NODE_HOURS_DUCKDB_SQL = """
WITH last AS (SELECT conn_id, max(ts) AS last_ts FROM tunnel_frames GROUP BY conn_id),
o AS (SELECT cluster_id, node_count, epoch_us(opened_at) AS a, epoch_us(coalesce(closed_at, last_ts)) AS b
      FROM tunnels JOIN (SELECT DISTINCT request_id, cluster_id FROM session_requests) USING (request_id)
      JOIN clusters USING (cluster_id) LEFT JOIN last USING (conn_id)),
d AS (SELECT *, unnest(range(a // 86400000000, (b - 1) // 86400000000 + 1)) AS n FROM o WHERE b > a),
s AS (SELECT cluster_id, node_count, n, greatest(a, n * 86400000000) AS a, least(b, (n + 1) * 86400000000) AS b FROM d),
m AS (SELECT *, max(b) OVER (PARTITION BY cluster_id, n ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen,
             (SELECT count(*) FROM s p WHERE p.cluster_id = s.cluster_id AND p.n = s.n AND p.a <= s.a AND p.b > s.a) AS n_open
      FROM s)
SELECT cluster_id, DATE '1970-01-01' + n::INTEGER AS day, sum(greatest(0, b - greatest(a, coalesce(seen, a)))) / 1e6 AS busy_s,
       busy_s / 3600 * any_value(node_count) AS node_hours, max(n_open) AS peak_tunnels
FROM m GROUP BY cluster_id, n
"""

COST_SHARE_DUCKDB_SQL = """
WITH last AS (SELECT conn_id, max(ts) AS last_ts FROM tunnel_frames GROUP BY conn_id),
o AS (SELECT cluster_id, node_count, owner_id, epoch_us(opened_at) AS a, epoch_us(coalesce(closed_at, last_ts)) AS b
      FROM tunnels JOIN (SELECT DISTINCT request_id, cluster_id, owner_id FROM session_requests) USING (request_id)
      JOIN clusters USING (cluster_id) LEFT JOIN last USING (conn_id)),
w AS (SELECT * FROM o WHERE b > a),
months AS (SELECT epoch_us(unnest(generate_series(date_trunc('month', make_timestamp(min(a))), make_timestamp(max(b)),
                                                  INTERVAL 1 MONTH))) AS t FROM w),
cuts AS (SELECT cluster_id, a AS t FROM w UNION SELECT cluster_id, b FROM w UNION SELECT cluster_id, t FROM w, months),
spans AS (SELECT cluster_id, t, lead(t) OVER (PARTITION BY cluster_id ORDER BY t) AS u FROM cuts),
used AS (SELECT DISTINCT s.cluster_id, node_count, owner_id, t, u FROM spans s
         JOIN w ON w.cluster_id = s.cluster_id AND a <= t AND b >= u),
shared AS (SELECT *, count(*) OVER (PARTITION BY cluster_id, t) AS n_owners FROM used)
SELECT CAST(date_trunc('month', make_timestamp(t)) AS DATE) AS month, cluster_id, owner_id, sum(u - t) / 1e6 AS connected_s,
       sum((u - t) / n_owners) / 3.6e9 * any_value(node_count) AS node_hours
FROM shared GROUP BY ALL
"""


def _utc_day(hour: str) -> Column:
    """UTC date of an hour counted from the epoch."""
    return utc_date(F.timestamp_micros(F.col(hour) * F.lit(MICROS_PER_HOUR)))


def _open_hours(spark: SparkSession, data_dir: str, of_request: list[str]) -> DataFrame:
    """Open times of tunnels cut at full hours, as changes of the number of open tunnels.

    Two rows (``of_request``, hour, change.at, change.by) for every hour in
    which a tunnel was open: +1 where it starts and -1 where it ends.
    """
    last_frames = load(spark, data_dir, "tunnel_frames").groupBy("conn_id").agg(F.max("ts").alias("last_frame_at"))
    opened = F.unix_micros("opened_at")
    closed = F.unix_micros(F.coalesce("closed_at", "last_frame_at"))
    tunnels = (
        load(spark, data_dir, "tunnels")
        .join(last_frames, "conn_id", "left")
        .join(load_unique(spark, data_dir, "session_requests", of_request), "request_id")
        .select(*of_request, opened.alias("opened"), closed.alias("closed"))
        .where("closed > opened")
    )
    hour = F.lit(MICROS_PER_HOUR)
    hours = F.sequence(F.floor(F.col("opened") / hour), F.floor((F.col("closed") - 1) / hour))
    start, end = F.greatest("opened", F.col("hour") * hour), F.least("closed", (F.col("hour") + 1) * hour)
    change = F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("by")), F.struct(end.alias("at"), F.lit(-1).alias("by"))))
    return tunnels.select("*", F.explode(hours).alias("hour")).select(*of_request, "hour", change.alias("change"))


def cluster_node_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster and UTC day: seconds in use, node-hours to charge and most tunnels open at once.

    Changes at the same moment are summed before they are moved, so the hours
    that a tunnel fills cost next to nothing, and a busy cluster is sorted
    hour by hour in separate groups.
    """
    changes = (
        _open_hours(spark, data_dir, ["cluster_id"])
        .groupBy("cluster_id", "hour", "change.at")
        .agg(F.sum("change.by").alias("by"))
    )
    in_order = Window.partitionBy("cluster_id", "hour").orderBy("at")
    levels = changes.select(
        "cluster_id",
        _utc_day("hour").alias("day"),
        F.sum("by").over(in_order).alias("n_open"),
        (F.lead("at").over(in_order) - F.col("at")).alias("lasted"),
    )
    days = levels.where("n_open > 0").groupBy("cluster_id", "day")
    days = days.agg((F.sum("lasted") / MICROS_PER_SECOND).alias("busy_s"), F.max("n_open").alias("peak_tunnels"))
    node_hours = F.col("busy_s") / 3600 * F.col("node_count")
    return days.join(load(spark, data_dir, "clusters"), "cluster_id").select(
        "cluster_id", "day", "busy_s", node_hours.alias("node_hours"), "peak_tunnels"
    )


def owner_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, cluster and user: seconds connected and the user's share of the cluster's node-hours.

    At each moment the users connected to a cluster share its cost equally,
    however many tunnels each has.  Within an hour, a running total gives what
    one user has paid since the hour began, had they been connected all along;
    a user's share is that total where their time ends less where it starts.
    """
    changes = (
        _open_hours(spark, data_dir, ["cluster_id", "owner_id"])
        .groupBy("cluster_id", "hour", "owner_id", "change.at")
        .agg(F.sum("change.by").alias("by"))
        .where("by != 0")
        .repartition("cluster_id", "hour")
    )
    own = Window.partitionBy("cluster_id", "hour", "owner_id").orderBy("at")
    connected = (
        changes.withColumn("n_open", F.sum("by").over(own))
        .withColumn("by", (F.col("n_open") > 0).cast("int") - (F.col("n_open") - F.col("by") > 0).cast("int"))
        .where("by != 0")
    )
    in_order = Window.partitionBy("cluster_id", "hour").orderBy("at", "owner_id")
    lasted = F.lead("at").over(in_order) - F.col("at")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    paid = (
        connected.withColumn("lasted", lasted)
        .withColumn("n_owners", F.sum("by").over(in_order))
        .withColumn("cost", F.when(F.col("n_owners") > 0, F.col("lasted") / F.col("n_owners")).otherwise(0.0))
        .withColumn("paid", F.coalesce(F.sum("cost").over(earlier), F.lit(0.0)))
    )
    since_hour = F.col("at") - F.col("hour") * MICROS_PER_HOUR
    shares = paid.groupBy(F.trunc(_utc_day("hour"), "month").alias("month"), "cluster_id", "owner_id").agg(
        (-F.sum(F.col("by") * since_hour) / MICROS_PER_SECOND).alias("connected_s"),
        (-F.sum(F.col("by") * F.col("paid")) / MICROS_PER_HOUR).alias("hours"),
    )
    return shares.join(load(spark, data_dir, "clusters"), "cluster_id").select(
        "month", "cluster_id", "owner_id", "connected_s", (F.col("hours") * F.col("node_count")).alias("node_hours")
    )
