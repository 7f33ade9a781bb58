"""Reviews of the service: stale connections, changed options, failures and repeated work.

Counts are taken before rows are moved: hot clusters, requests and query
texts are combined map-side, and no job pairs the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.functions.sqltext import normalise_sql
from relaywatch.functions.text import strip_ws
from relaywatch.functions.timecols import seconds_between, utc_date
from relaywatch.plans.audits import token_leaks
from relaywatch.plans.credentials import resolved_requests
from relaywatch.plans.requests import (
    DEFAULT_BIND_ADDRESS,
    DEFAULT_PING_INTERVAL,
    DEFAULT_PORT,
    DEFAULT_SCHEME,
    DEFAULT_USE_JAVA,
)
from relaywatch.session import shared_dir
from relaywatch.sources.tables import load, load_unique, register_views

CUSTOM_OPTIONS_DUCKDB_SQL = """
WITH o AS (SELECT DISTINCT request_id, nullif(scheme, 'wss') AS scheme, host, nullif(port, -1) AS port,
                  nullif(bind_address, '0.0.0.0') AS bind_address, nullif(ping_interval, -1.0) AS ping_interval,
                  nullif(use_java, false) AS use_java FROM session_requests)
SELECT * FROM o WHERE NOT (scheme IS NULL AND host IS NULL AND port IS NULL AND bind_address IS NULL
                           AND ping_interval IS NULL AND use_java IS NULL)
"""


def custom_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Options that users changed: builder defaults blanked out, requests without any other value dropped.

    ``dropna`` would take NaN, which a user can have set, for a missing value.
    """
    defaults = {
        "scheme": DEFAULT_SCHEME,
        "port": DEFAULT_PORT,
        "bind_address": DEFAULT_BIND_ADDRESS,
        "ping_interval": DEFAULT_PING_INTERVAL,
        "use_java": DEFAULT_USE_JAVA,
    }
    options = ["scheme", "host", "port", "bind_address", "ping_interval", "use_java"]
    requests = load_unique(spark, data_dir, "session_requests", options)
    changed = [F.nullif(F.col(name), F.lit(defaults[name])).alias(name) if name in defaults else F.col(name) for name in options]
    any_set = F.exists(F.array(*[F.col(name).isNotNull() for name in options]), lambda is_set: is_set)
    return requests.select("request_id", *changed).where(any_set)


STALE_TUNNELS_DUCKDB_SQL = """
WITH f AS (SELECT conn_id, max(ts) AS last_frame_at FROM tunnel_frames GROUP BY conn_id),
s AS (SELECT t.conn_id, r.cluster_id, f.last_frame_at,
             (epoch_us((SELECT max(ts) FROM tunnel_frames)) - epoch_us(coalesce(f.last_frame_at, t.opened_at))) / 1e6 AS silent_s
      FROM tunnels t LEFT JOIN f USING (conn_id)
      LEFT JOIN (SELECT DISTINCT request_id, cluster_id FROM session_requests) r USING (request_id)
      WHERE t.closed_at IS NULL)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS n_in_cluster FROM s WHERE silent_s > 86400
"""


def stale_tunnels(spark: SparkSession, data_dir: str, silent_for: float = 86_400.0) -> DataFrame:
    """Tunnels never closed whose frames stopped more than ``silent_for`` seconds before the log's end."""
    frames = load(spark, data_dir, "tunnel_frames").select("conn_id", "ts")
    last = frames.groupBy("conn_id").agg(F.max("ts").alias("last_frame_at"))
    log_end = frames.agg(F.max("ts")).scalar()
    stale = (
        load(spark, data_dir, "tunnels")
        .where(F.col("closed_at").isNull())
        .join(last, "conn_id", "left")
        .withColumn("silent_s", seconds_between(log_end, F.coalesce("last_frame_at", "opened_at")))
        .where(F.col("silent_s") > silent_for)
        .join(load_unique(spark, data_dir, "session_requests", ["cluster_id"]), "request_id", "left")
        .select("conn_id", "cluster_id", "last_frame_at", "silent_s")
    )
    sizes = stale.groupBy(F.col("cluster_id").alias("of_cluster")).agg(F.count(F.lit(1)).alias("n_in_cluster"))
    return stale.join(sizes, F.col("cluster_id").eqNullSafe(F.col("of_cluster"))).drop("of_cluster")


PING_MISMATCH_DUCKDB_SQL = """
WITH q AS (SELECT DISTINCT request_id, CASE WHEN ping_interval > 0 AND NOT isnan(ping_interval) THEN ping_interval ELSE -1.0 END AS requested_s
           FROM session_requests),
i AS (SELECT conn_id, ping_interval AS p FROM tunnels UNION ALL SELECT conn_id, ping_interval FROM ping_reports),
r AS (SELECT DISTINCT conn_id, CASE WHEN p > 0 AND NOT isnan(p) THEN p ELSE -1.0 END AS ran_s FROM i)
SELECT request_id, requested_s, list_sort(list(DISTINCT ran_s) FILTER (WHERE ran_s <> requested_s)) AS tunnel_s,
       count(DISTINCT conn_id) AS n_tunnels, count(DISTINCT conn_id) FILTER (WHERE ran_s <> requested_s) AS n_mismatched
FROM tunnels JOIN q USING (request_id) JOIN r USING (conn_id)
GROUP BY request_id, requested_s HAVING count(*) FILTER (WHERE ran_s <> requested_s) > 0
"""


def _seconds_or_off(interval: Column) -> Column:
    return F.when((interval > 0) & ~F.isnan(interval), interval).otherwise(-1.0)


def ping_interval_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose tunnels ran keep-alive pings at another interval than requested; -1.0 means off."""
    tunnels = load(spark, data_dir, "tunnels").select("conn_id", "request_id", "ping_interval")
    asked = load_unique(spark, data_dir, "session_requests", ["ping_interval"]).select(
        "request_id", _seconds_or_off(F.col("ping_interval")).alias("requested_s")
    )
    reports = load(spark, data_dir, "ping_reports").select("conn_id", "ping_interval")
    ran = (
        tunnels.select("conn_id", "ping_interval")
        .unionByName(reports)
        .select("conn_id", _seconds_or_off(F.col("ping_interval")).alias("ran_s"))
        .groupBy("conn_id")
        .agg(F.collect_set("ran_s").alias("ran"))
    )
    differing = F.filter("ran", lambda interval: interval != F.col("requested_s"))
    per_tunnel = tunnels.join(asked, "request_id").join(ran, "conn_id").select("request_id", "requested_s", differing.alias("other"))
    return (
        per_tunnel.groupBy("request_id", "requested_s")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("other")))).alias("tunnel_s"),
            F.count(F.lit(1)).alias("n_tunnels"),
            F.count_if(F.size("other") > 0).alias("n_mismatched"),
        )
        .where(F.col("n_mismatched") > 0)
    )


FAILURE_RATES_DUCKDB_SQL = """
SELECT cloud_region, spark_version, kind, account_id, count(*) AS n_statements,
       count(*) FILTER (WHERE status = 'error') AS n_errors,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate
FROM (SELECT DISTINCT stmt_id, request_id, kind, status FROM statements)
JOIN (SELECT DISTINCT request_id, cluster_id FROM session_requests) USING (request_id)
JOIN clusters USING (cluster_id)
GROUP BY GROUPING SETS ((cloud_region, spark_version, kind), (cloud_region, spark_version), (cloud_region, kind),
                        (spark_version, kind), (cloud_region), (spark_version), (kind), (), (account_id))
"""


def failure_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement failure rates by region, Spark version and kind with all subtotals, and by account."""
    region, version, kind, account = columns = ["cloud_region", "spark_version", "kind", "account_id"]
    cells = (
        load_unique(spark, data_dir, "statements", ["request_id", "kind", "status"])
        .join(load_unique(spark, data_dir, "session_requests", ["cluster_id"]), "request_id")
        .join(load(spark, data_dir, "clusters"), "cluster_id")
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "error").alias("failed"))
    )
    sets = [[region, version, kind], [region, version], [region, kind], [version, kind], [region], [version], [kind], [], [account]]
    return (
        cells.groupingSets([[F.col(name) for name in names] for names in sets], *columns)
        .agg(F.sum("n").alias("n_statements"), F.sum("failed").alias("n_errors"))
        .select(*columns, "n_statements", "n_errors", (F.col("n_errors") / F.col("n_statements")).alias("error_rate"))
    )


def weekly_workload_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each week's SQL repeats the week before, texts compared by shape and as often as they occur.

    Each week's counts are also carried to the next week, so one grouping
    compares the two without a join.
    """
    statements = load_unique(spark, data_dir, "statements", ["submitted_at", "sql_text"]).where(F.col("sql_text").isNotNull())
    monday = F.date_sub(F.next_day(utc_date(F.col("submitted_at")), "Mon"), 7)
    counts = statements.groupBy(monday.alias("week_start"), normalise_sql(F.col("sql_text")).alias("norm")).count()
    side = F.explode(
        F.array(
            F.struct(F.col("week_start"), F.col("count").alias("now"), F.lit(0).cast("long").alias("before")),
            F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(0).cast("long").alias("now"), F.col("count").alias("before")),
        )
    )
    both = counts.select("norm", side.alias("side")).groupBy("side.week_start", "norm")
    both = both.agg(F.sum("side.now").alias("now"), F.sum("side.before").alias("before"))
    repeated = F.least("now", "before")
    return (
        both.groupBy("week_start")
        .agg(
            F.sum("now").alias("n_statements"),
            F.sum(repeated).alias("n_repeated"),
            F.sum(F.col("now") - repeated).alias("n_new"),
            F.sum(F.col("before") - repeated).alias("n_gone"),
        )
        .where(F.col("n_statements") > 0)
    )


def leaked_token_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token leaked in a statement, the sessions admitted with it after its first leak."""
    submitted = load_unique(spark, data_dir, "statements", ["submitted_at"])
    leaks = token_leaks(spark, data_dir).join(submitted, "stmt_id")
    # The few leaked tokens are used twice below; the search for them runs once.
    shared_dir(spark)
    leaks = leaks.groupBy("token_sha256").agg(F.min("submitted_at").alias("first_leak_at")).checkpoint()
    admitted = resolved_requests(spark, data_dir).where(F.col("status") == "ok")
    uses = admitted.select(
        F.sha2(strip_ws(F.col("token")), 256).alias("token_sha256"), "requested_at", "request_id", "owner_id", "cluster_id"
    )
    later = uses.join(leaks, "token_sha256").where(F.col("requested_at") > F.col("first_leak_at"))
    used = later.groupBy("token_sha256").agg(
        F.count(F.lit(1)).alias("n_uses"),
        F.count_distinct("owner_id").alias("n_owners"),
        F.count_distinct("cluster_id").alias("n_clusters"),
        F.max("requested_at").alias("last_used_at"),
    )
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_uses", "n_owners", "n_clusters")]
    return leaks.join(used, "token_sha256", "left").select("token_sha256", "first_leak_at", *counts, "last_used_at")


RECONNECT_GAPS_SQL = """
WITH opened AS (
  SELECT *, lead(struct(opened_at, conn_id)) OVER (PARTITION BY request_id ORDER BY opened_at, conn_id) AS next
  FROM tunnels WHERE request_id IN (SELECT request_id FROM statements)
), events AS (
  SELECT request_id, conn_id, opened_at AS at, 0 AS is_loss, struct(opened_at, conn_id, next) AS opening FROM opened
  UNION ALL
  SELECT request_id, conn_id, closed_at, 1, NULL FROM opened WHERE close_reason = 'error' AND closed_at IS NOT NULL
), followed AS (
  SELECT *, last_value(opening) IGNORE NULLS OVER (
    PARTITION BY request_id ORDER BY at DESC, is_loss DESC, conn_id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after
  FROM events
), matched AS (
  SELECT conn_id, request_id, at AS closed_at,
         CASE WHEN after.conn_id = conn_id THEN after.next ELSE struct(after.opened_at, after.conn_id) END AS successor
  FROM followed WHERE is_loss = 1
)
SELECT conn_id, request_id, closed_at, successor.conn_id AS next_conn_id,
       (unix_micros(successor.opened_at) - unix_micros(closed_at)) / 1e6D AS gap_s
FROM matched
"""

RECONNECT_GAPS_DUCKDB_SQL = """
SELECT l.conn_id, l.request_id, l.closed_at, arg_min(n.conn_id, (n.opened_at, n.conn_id)) AS next_conn_id,
       (epoch_us(min(n.opened_at)) - epoch_us(l.closed_at)) / 1e6 AS gap_s
FROM tunnels l LEFT JOIN tunnels n
  ON n.request_id = l.request_id AND n.conn_id <> l.conn_id AND n.opened_at > l.closed_at
WHERE l.close_reason = 'error' AND l.closed_at IS NOT NULL AND l.request_id IN (SELECT request_id FROM statements)
GROUP BY l.conn_id, l.request_id, l.closed_at
"""


def reconnect_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each session in use took to connect again after an error ended a connection.

    Openings and losses are read once backwards in time, so a session with
    many connections costs a sort and not a pairing of them all.
    """
    register_views(spark, data_dir, ["tunnels", "statements"])
    return spark.sql(RECONNECT_GAPS_SQL)
