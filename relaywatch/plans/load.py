"""What statements and sessions demand of the service: traffic, request rates, durations, failing connections."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.functions.timecols import seconds_between
from relaywatch.operators.ranges import sums_between
from relaywatch.operators.recent import over_recent
from relaywatch.operators.running import running_totals
from relaywatch.plans.credentials import RESOLVE_SETTINGS_DUCKDB_SQL, resolved_requests
from relaywatch.session import run_dir
from relaywatch.sources.roundtrip import bucket_count, save_in_buckets
from relaywatch.sources.tables import load, load_unique

STATEMENT_TRAFFIC_DUCKDB_SQL = """
WITH s AS (SELECT DISTINCT stmt_id, request_id, submitted_at, duration_ms FROM statements),
f AS (SELECT request_id, ts, direction, n_bytes
      FROM (SELECT DISTINCT * FROM tunnel_frames) JOIN tunnels USING (conn_id))
SELECT stmt_id, s.request_id,
       CASE WHEN duration_ms IS NOT NULL THEN coalesce(sum(n_bytes) FILTER (WHERE direction = 'up'), 0)::BIGINT END AS bytes_up,
       CASE WHEN duration_ms IS NOT NULL THEN coalesce(sum(n_bytes) FILTER (WHERE direction = 'down'), 0)::BIGINT END AS bytes_down,
       CASE WHEN duration_ms IS NOT NULL THEN count(f.ts) END AS n_frames
FROM s LEFT JOIN f ON f.request_id = s.request_id
  AND epoch_us(f.ts) BETWEEN epoch_us(submitted_at) AND epoch_us(submitted_at) + duration_ms * 1000
GROUP BY stmt_id, s.request_id, duration_ms
"""


def statement_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and frames that each statement's session relayed while the statement ran."""
    direction, size = F.col("direction"), F.col("n_bytes")
    frames = (
        load_unique(spark, data_dir, "tunnel_frames", ["ts", "direction", "n_bytes"])
        .join(load(spark, data_dir, "tunnels").select("conn_id", "request_id"), "conn_id")
        .select(
            "request_id",
            "ts",
            F.when(direction == "up", size).alias("bytes_up"),
            F.when(direction == "down", size).alias("bytes_down"),
            F.lit(1).alias("n_frames"),
        )
    )
    ends = F.timestamp_micros(F.unix_micros("submitted_at") + F.col("duration_ms") * 1000)
    ran = load_unique(spark, data_dir, "statements", ["request_id", "submitted_at", "duration_ms"])
    ran = ran.select("stmt_id", "request_id", "submitted_at", ends.alias("ended_at"))
    measures = ["bytes_up", "bytes_down", "n_frames"]
    sums = sums_between(frames, ran, "request_id", "ts", "submitted_at", "ended_at", "stmt_id", measures)
    return sums.join(ran, "stmt_id").select("stmt_id", "request_id", *measures)


REQUEST_RATE_BREACHES_DUCKDB_SQL = f"""
WITH resolved AS ({RESOLVE_SETTINGS_DUCKDB_SQL}),
r AS (SELECT account, requested_at FROM resolved
      JOIN (SELECT DISTINCT request_id, requested_at FROM session_requests) USING (request_id) WHERE status = 'ok'),
loads AS (SELECT account, requested_at, count(*) OVER (PARTITION BY account ORDER BY epoch_us(requested_at)
            RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS load FROM r)
SELECT account, count(*) AS n_requests, count(*) FILTER (WHERE load > 2) AS n_over, max(load) AS peak,
       arg_min(requested_at, (-load, requested_at)) AS peak_at
FROM loads GROUP BY account HAVING max(load) > 2
"""


def load_breaches(requests: DataFrame, permitted: int = 2, span_seconds: int = 600, bucket_seconds: int = 86_400) -> DataFrame:
    """Accounts with more than ``permitted`` of their ``requests`` within ``span_seconds``.

    Per account: all its requests, those at which the load is too high, the
    highest load and when it was first reached.
    """
    counted = {"load": F.count(F.lit(1))}
    loads = over_recent(requests, ["account"], "requested_at", span_seconds, counted, bucket_seconds)
    return (
        loads.groupBy("account")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(F.col("load") > permitted).alias("n_over"),
            F.max("load").alias("peak"),
            F.min_by("requested_at", F.struct(-F.col("load"), "requested_at")).alias("peak_at"),
        )
        .where(F.col("peak") > permitted)
    )


def request_rate_breaches(spark: SparkSession, data_dir: str, permitted: int = 2) -> DataFrame:
    """Accounts whose valid session requests came faster than permitted, how often and when."""
    valid = resolved_requests(spark, data_dir).where("status = 'ok'").select("account", "requested_at")
    return load_breaches(valid, permitted)


DURATION_PLACE_DUCKDB_SQL = """
SELECT stmt_id, duration_ms, rank() OVER (ORDER BY duration_ms DESC) AS place,
       100.0::DOUBLE * (rank() OVER (ORDER BY duration_ms) - 1) / count(*) OVER () AS percentile
FROM (SELECT DISTINCT stmt_id, duration_ms FROM statements) WHERE duration_ms IS NOT NULL
"""


def duration_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement's place among all, from the slowest, and the share of statements faster than it.

    Statements are counted per duration first; places follow from running
    totals over the durations.
    """
    statements = load_unique(spark, data_dir, "statements", ["duration_ms"]).where("duration_ms IS NOT NULL")
    durations = running_totals(statements.groupBy("duration_ms").count(), "duration_ms", "count", before="faster")
    return statements.join(durations, "duration_ms").select(
        "stmt_id",
        "duration_ms",
        (F.col("total") - F.col("faster") - F.col("count") + 1).alias("place"),
        (100.0 * F.col("faster") / F.col("total")).alias("percentile"),
    )


FLAPPING_SESSIONS_DUCKDB_SQL = """
WITH failed AS (SELECT * FROM tunnels WHERE close_reason = 'error' AND closed_at IS NOT NULL),
marked AS (SELECT b.*, EXISTS (SELECT 1 FROM failed a WHERE a.request_id = b.request_id AND a.conn_id <> b.conn_id
    AND a.closed_at <= b.opened_at AND b.opened_at <= b.closed_at
    AND b.closed_at <= a.closed_at + INTERVAL 600 SECOND) AS relapse FROM failed b)
SELECT request_id, count(*) AS n_failed, count(*) FILTER (WHERE relapse) AS n_relapses,
       min(closed_at) FILTER (WHERE relapse) AS first_relapse_at, max(closed_at) FILTER (WHERE relapse) AS last_relapse_at
FROM marked GROUP BY request_id HAVING n_relapses > 0
"""


def relapses(tunnels: DataFrame, span_seconds: int = 600) -> DataFrame:
    """Sessions with a connection that opened after another had failed and failed within ``span_seconds`` of it.

    Such a relapse has an earlier failure between ``span_seconds`` before its
    own end and its start, so counting failures in that time finds it, without
    pairing the connections of a session.
    """
    failed = tunnels.where("close_reason = 'error' AND closed_at IS NOT NULL").select(
        "request_id", "conn_id", "opened_at", "closed_at", F.lit(1).alias("n")
    )
    since = F.timestamp_micros(F.unix_micros("closed_at") - span_seconds * 1_000_000)
    tries = failed.where("opened_at <= closed_at").drop("n").withColumn("since", since)
    earlier = sums_between(failed, tries, "request_id", "closed_at", "since", "opened_at", "conn_id", ["n"])
    # A connection that failed the moment it opened finds itself too.
    itself = F.when(F.col("opened_at") == F.col("closed_at"), 1).otherwise(0)
    again = tries.join(earlier, "conn_id").where(F.col("n") > itself).select("conn_id", F.lit(True).alias("again"))
    relapsed_at = F.when(F.col("again"), F.col("closed_at"))
    return (
        failed.join(again, "conn_id", "left")
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("n_failed"),
            F.count("again").alias("n_relapses"),
            F.min(relapsed_at).alias("first_relapse_at"),
            F.max(relapsed_at).alias("last_relapse_at"),
        )
        .where("n_relapses > 0")
    )


def flapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose connections kept failing: an error, a new connection, and soon another error."""
    return relapses(load(spark, data_dir, "tunnels"))


SUSPECTS_DUCKDB_SQL = """
SELECT t.conn_id, t.request_id, t.closed_at, arg_max(s.stmt_id, (s.submitted_at, s.stmt_id)) AS stmt_id,
       arg_max(s.kind, (s.submitted_at, s.stmt_id)) AS kind, arg_max(s.status, (s.submitted_at, s.stmt_id)) AS status,
       (epoch_us(t.closed_at) - epoch_us(max(s.submitted_at))) / 1e6 AS before_s
FROM tunnels t LEFT JOIN (SELECT DISTINCT * FROM statements) s
  ON s.request_id = t.request_id AND s.submitted_at BETWEEN t.opened_at AND t.closed_at
WHERE t.close_reason = 'error' AND t.closed_at IS NOT NULL
GROUP BY t.conn_id, t.request_id, t.closed_at
"""


def suspects(tunnels: DataFrame, statements: DataFrame) -> DataFrame:
    """Per connection lost to an error, the last statement its session sent while it was open.

    The tables are joined on ``request_id`` as they are stored: when both are
    kept in buckets of it, no row is dealt anew.  Repeated statements make no
    difference.
    """
    lost = tunnels.where("close_reason = 'error' AND closed_at IS NOT NULL")
    lost = lost.select("request_id", "conn_id", "opened_at", "closed_at")
    sent = statements.select("request_id", "submitted_at", F.struct("submitted_at", "stmt_id", "kind", "status").alias("sent"))
    same_session = lost["request_id"] == sent["request_id"]
    while_open = sent["submitted_at"].between(lost["opened_at"], lost["closed_at"])
    joined = lost.join(sent.hint("merge"), same_session & while_open, "left")
    last = joined.groupBy(lost["request_id"], "conn_id", "closed_at").agg(F.max("sent").alias("last"))
    return last.select(
        "conn_id",
        "request_id",
        "closed_at",
        "last.stmt_id",
        "last.kind",
        "last.status",
        seconds_between(F.col("closed_at"), F.col("last.submitted_at")).alias("before_s"),
    )


def connection_loss_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each session ran last before an error ended its connection, from tables kept by session."""
    tables = {name: load(spark, data_dir, name) for name in ("tunnels", "statements")}
    buckets = bucket_count(*tables.values())
    stored = []
    for name, rows in tables.items():
        table = f"relaywatch_{name}_{uuid.uuid4().hex[:12]}"
        save_in_buckets(rows, table, "request_id", buckets, run_dir(spark, f"{name}-by-session"))
        stored.append(spark.table(table))
    return suspects(*stored)
