"""Curated tables built from the raw logs, safe to re-run.

* ``ingest_credentials`` -- profile-entry table, per-file parse report and a
  quarantine of files that yield no entries; outputs are overwritten, so a
  re-run on the same input leaves them unchanged.
* ``upsert_profile_store`` -- each owner's current profile store; a newer
  file replaces all of its owner's rows, older or repeated files change
  nothing, and an interrupted load never leaves an owner half replaced.
* ``admit_sessions`` -- validated sessions with their connection plan,
  upserted by ``request_id``; rejected requests go to a quarantine table;
  tokens are written to neither.
* ``merge_frame_batch`` -- daily arrival batches merged into a frame table
  partitioned by event day, inserting only keys not yet present.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaywatch.functions.timecols import utc_date
from relaywatch.operators import versioned
from relaywatch.operators.profiles import classify_lines, parse_sections, split_lines
from relaywatch.plans.credentials import PARSE_SECTIONS_DUCKDB_CTE, RESOLVE_SETTINGS_DUCKDB_CTE, resolve
from relaywatch.plans.requests import (
    DEFAULT_BIND_ADDRESS,
    DEFAULT_HOST,
    DEFAULT_PING_INTERVAL,
    DEFAULT_PORT,
    DEFAULT_SCHEME,
    JVM_PLUGIN_PORT,
)
from relaywatch.session import run_dir, shared_dir
from relaywatch.sources.tables import SCHEMAS, load, unique_rows

# --------------------------------------------------------- credentials


INGEST_REPORT_DUCKDB_SQL = PARSE_SECTIONS_DUCKDB_CTE + """,
lc AS (SELECT doc_id, count(*) FILTER (WHERE kind = 'header') AS h,
              count(*) FILTER (WHERE kind = 'entry') AS e,
              count(*) FILTER (WHERE kind = 'other') AS o FROM cls GROUP BY doc_id),
pc AS (SELECT doc_id, count(DISTINCT section) AS s, count(key) AS k FROM ps GROUP BY doc_id)
SELECT d.doc_id, d.owner_id, d.modified_at,
       CASE WHEN d.text IS NULL THEN 'missing'
            WHEN coalesce(lc.h, 0) + coalesce(lc.e, 0) = 0 THEN 'empty'
            WHEN coalesce(lc.h, 0) = 0 THEN 'no_header' ELSE 'parsed' END AS state,
       CAST(coalesce(pc.s, 0) AS INTEGER) AS n_sections, CAST(coalesce(pc.k, 0) AS INTEGER) AS n_entries,
       CAST(coalesce(lc.o, 0) AS INTEGER) AS n_ignored
FROM docs d LEFT JOIN lc USING (doc_id) LEFT JOIN pc USING (doc_id)
"""

def ingest_credentials(
    spark: SparkSession,
    docs: DataFrame,
    entries_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Parse raw credential files; write entries and quarantine; return the per-file report.

    ``docs`` are raw credential-file rows (repeats allowed).  Both outputs
    are written with overwrite, so re-running on the same input is a no-op.
    """
    docs = unique_rows(docs, "credential_docs")
    entries = parse_sections(docs.select("doc_id", "owner_id", "text"), keep=["owner_id"])
    kinds = (
        classify_lines(split_lines(docs.select("doc_id", "text")))
        .groupBy("doc_id")
        .agg(
            F.count(F.when(F.col("kind") == "header", 1)).alias("_h"),
            F.count(F.when(F.col("kind") == "entry", 1)).alias("_e"),
            F.count(F.when(F.col("kind") == "other", 1)).alias("_o"),
        )
    )
    parsed = entries.groupBy("doc_id").agg(
        F.count_distinct("section").alias("_s"), F.count("key").alias("_k")
    )
    h, e = F.coalesce("_h", F.lit(0)), F.coalesce("_e", F.lit(0))
    state = (
        F.when(F.col("text").isNull(), "missing")
        .when(h + e == 0, "empty")
        .when(h == 0, "no_header")
        .otherwise("parsed")
    )
    report = docs.join(kinds, "doc_id", "left").join(parsed, "doc_id", "left").select(
        "doc_id",
        "owner_id",
        "modified_at",
        state.alias("state"),
        F.coalesce("_s", F.lit(0)).cast("int").alias("n_sections"),
        F.coalesce("_k", F.lit(0)).cast("int").alias("n_entries"),
        F.coalesce("_o", F.lit(0)).cast("int").alias("n_ignored"),
    )
    entries.select("doc_id", "owner_id", "section", "key", "value").write.mode("overwrite").parquet(entries_path)
    quarantined = docs.join(report.where(F.col("state") != "parsed").select("doc_id", "state"), "doc_id")
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return report


def credentials_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every credential file into a fresh run folder; the per-file parse report."""
    out = run_dir(spark, "credentials-ingest")
    return ingest_credentials(
        spark, load(spark, data_dir, "credential_docs"), f"{out}/entries", f"{out}/quarantine"
    )


PROFILE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("owner_id", T.LongType()),
        T.StructField("section", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)
# One stored row per loaded file, so that a file's entries appear all at once or not at all.
STORED_FILE_SCHEMA = (
    "owner_id bigint, doc_id bigint, modified_at timestamp, entries array<struct<section: string, key: string, value: string>>"
)


def _stored_files(spark: SparkSession, store_dir: str) -> DataFrame:
    try:
        return spark.read.schema(STORED_FILE_SCHEMA).parquet(store_dir)
    except AnalysisException as error:
        if not versioned.is_missing_path(error):
            raise
        return spark.createDataFrame([], STORED_FILE_SCHEMA)


def _newest_files(files: DataFrame) -> DataFrame:
    """(owner_id, doc_id, modified_at) of each owner's current file: the latest, ties to the larger ``doc_id``."""
    newest = files.groupBy("owner_id").agg(F.max(F.struct("modified_at", "doc_id")).alias("newest"))
    return newest.select("owner_id", "newest.doc_id", "newest.modified_at")


def upsert_profile_store(spark: SparkSession, store_dir: str, batch: DataFrame) -> DataFrame:
    """Load a batch of credential files into the profile store; returns the store.

    A load appends one row for every owner to whom it brings a newer file and
    writes nothing else, so it costs its own size and not the store's.  Files
    that are older than the owner's current one, or loaded already, change
    nothing.  A load stopped midway leaves each owner with all entries of the
    old file or all of the new one, and loading again adds what is missing.
    Replaced files stay in the folder, but are no longer read from it.
    """
    docs = unique_rows(batch, "credential_docs")
    current = _newest_files(_stored_files(spark, store_dir)).select(
        "owner_id", F.struct("modified_at", "doc_id").alias("current")
    )
    changed = (
        _newest_files(docs)
        .join(current, "owner_id", "left")
        .where(F.col("current").isNull() | (F.struct("modified_at", "doc_id") > F.col("current")))
        .drop("current")
    )
    entries = parse_sections(docs.join(changed, "doc_id", "left_semi").select("doc_id", "text"))
    by_file = entries.groupBy("doc_id").agg(F.collect_list(F.struct("section", "key", "value")).alias("entries"))
    loaded = changed.join(by_file, "doc_id", "left").select("owner_id", "doc_id", "modified_at", "entries")
    loaded.write.mode("append").parquet(store_dir)
    return read_profile_store(spark, store_dir)


def read_profile_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The entries of every owner's current file."""
    files = _stored_files(spark, store_dir)
    current = files.join(_newest_files(files), ["owner_id", "doc_id", "modified_at"], "left_semi")
    return current.select("owner_id", F.inline("entries"), "doc_id", "modified_at")


PROFILE_STORE_DUCKDB_SQL = PARSE_SECTIONS_DUCKDB_CTE + """,
cur_doc AS (SELECT owner_id, arg_max(doc_id, (modified_at, doc_id)) AS doc_id FROM docs GROUP BY owner_id)
SELECT d.owner_id, ps.section, ps.key, ps.value, d.doc_id, d.modified_at
FROM cur_doc JOIN docs d USING (doc_id) JOIN ps USING (doc_id)
"""


def profile_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile store by loading credential files month by month, newest month first.

    Loading in reverse arrival order exercises the rule that an older file
    never changes the store; the result equals loading everything at once.
    """
    store = run_dir(spark, "profile-store")
    docs = load(spark, data_dir, "credential_docs")
    month = F.date_trunc("month", F.timestamp_micros(F.unix_micros("modified_at")))
    months = [r[0] for r in docs.select(month.alias("m")).distinct().orderBy(F.col("m").desc()).collect()]
    for m in months:
        upsert_profile_store(spark, store, docs.where(month == F.lit(m)))
    return read_profile_store(spark, store).select(*PROFILE_STORE_SCHEMA.fieldNames())


# ------------------------------------------------------------ admission

ADMITTED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("listener", T.StringType()),
        T.StructField("ping_interval", T.DoubleType()),
        T.StructField("endpoint", T.StringType()),
    ]
)

DEFAULT_PATH_PREFIX = "/remote"


def connection_plan(resolved: DataFrame, host: str = DEFAULT_HOST, prefix: str = DEFAULT_PATH_PREFIX) -> DataFrame:
    """Mode, port, listener, ping interval and endpoint of each resolved request (NULL unless ok)."""
    ok = F.col("status") == "ok"
    java = F.coalesce(F.col("use_java"), F.lit(False))
    mode = F.when(java, "jvm_plugin").otherwise("python_bridge")
    raw_port = F.coalesce(F.col("port"), F.lit(DEFAULT_PORT))
    port = F.when(java & (raw_port == DEFAULT_PORT), F.lit(JVM_PLUGIN_PORT)).otherwise(raw_port)
    bind = F.coalesce(F.col("bind_address"), F.lit(DEFAULT_BIND_ADDRESS))
    listener = F.when(
        bind.startswith("/") | (~java & (raw_port == DEFAULT_PORT)), "unix"
    ).otherwise("tcp")
    endpoint = F.concat(
        F.coalesce(F.col("scheme"), F.lit(DEFAULT_SCHEME)),
        F.lit("://"),
        F.coalesce(F.col("host"), F.lit(host)),
        F.lit(prefix + "/spark/cluster/"),
        F.col("cluster_id"),
        F.lit("/app/"),
        F.col("app_id"),
        F.lit("/connect?accountId="),
        F.col("account"),
    )
    return resolved.select(
        "request_id",
        "status",
        F.when(ok, mode).alias("mode"),
        F.when(ok, port).cast("int").alias("port"),
        F.when(ok, listener).alias("listener"),
        F.when(ok, F.coalesce(F.col("ping_interval"), F.lit(DEFAULT_PING_INTERVAL))).alias("ping_interval"),
        F.when(ok & ~java, endpoint).alias("endpoint"),
    )


def admit_sessions(
    spark: SparkSession,
    requests: DataFrame,
    docs: DataFrame,
    admitted_dir: str,
    quarantine_dir: str,
    host: str = DEFAULT_HOST,
    prefix: str = DEFAULT_PATH_PREFIX,
) -> DataFrame:
    """Validate and resolve requests, upsert admitted ones, quarantine the rest.

    Returns one row per request with its status and connection plan.  Both
    tables are upserted by ``request_id``: a re-run replaces rows, earlier
    loads keep theirs, and a request whose status changes moves from one
    table to the other.  Neither holds a token or account.
    """
    shared_dir(spark)  # the snapshot below is kept in the shared checkpoint folder
    reqs = unique_rows(requests, "session_requests")
    plan = connection_plan(resolve(reqs, unique_rows(docs, "credential_docs")), host, prefix)
    plan = plan.checkpoint(eager=True)
    versioned.upsert_by_key(spark, admitted_dir, plan.where(F.col("status") == "ok"), ["request_id"], plan)
    rejected = reqs.drop("token", "account").join(
        plan.where(F.col("status") != "ok").select("request_id", "status"), "request_id"
    )
    versioned.upsert_by_key(spark, quarantine_dir, rejected, ["request_id"], plan)
    return plan


ADMISSION_DUCKDB_SQL = RESOLVE_SETTINGS_DUCKDB_CTE + f""",
acc AS (SELECT *, coalesce(account, p_account) AS acct, coalesce(use_java, false) AS java,
               coalesce(port, -1) AS raw_port, coalesce(bind_address, '0.0.0.0') AS bind
        FROM resolved)
SELECT request_id, status,
  CASE WHEN status = 'ok' THEN CASE WHEN java THEN 'jvm_plugin' ELSE 'python_bridge' END END AS mode,
  CASE WHEN status = 'ok' THEN CASE WHEN java AND raw_port = -1 THEN 15002 ELSE raw_port END END AS port,
  CASE WHEN status = 'ok' THEN
    CASE WHEN starts_with(bind, '/') OR (NOT java AND raw_port = -1) THEN 'unix' ELSE 'tcp' END END
    AS listener,
  CASE WHEN status = 'ok' THEN coalesce(ping_interval, -1.0) END AS ping_interval,
  CASE WHEN status = 'ok' AND NOT java THEN
    coalesce(scheme, 'wss') || '://' || coalesce(host, '{DEFAULT_HOST}') || '{DEFAULT_PATH_PREFIX}/spark/cluster/'
    || cluster_id || '/app/' || app_id || '/connect?accountId=' || acct END AS endpoint
FROM acc
"""


def session_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit every request into a fresh run folder; each request's status and plan."""
    out = run_dir(spark, "session-admission")
    return admit_sessions(
        spark,
        load(spark, data_dir, "session_requests"),
        load(spark, data_dir, "credential_docs"),
        f"{out}/admitted",
        f"{out}/quarantine",
    )


# ----------------------------------------------------------- frame merge

MERGED_FRAMES_DUCKDB_SQL = "SELECT DISTINCT * FROM tunnel_frames"

FRAME_SCHEMA_WITH_ARRIVAL = T.StructType(
    list(SCHEMAS["tunnel_frames"].fields) + [T.StructField("arrival_day", T.DateType())]
)

FRAME_TABLE_SCHEMA = (
    "conn_id bigint, seq bigint, ts timestamp, n_bytes int, cluster_id string, "
    "arrived_at timestamp, direction string, day date"
)


def merge_frame_batch(spark: SparkSession, table_dir: str, batch: DataFrame, days: list[dt.date] | None = None) -> None:
    """Merge one arrival batch into the frame table partitioned by event day.

    Keys already in the table are left as they are; only new keys are
    appended.  Existing keys are read only from the event-day folders the
    batch touches (``days``, looked up in the batch if not given, read through a path glob),
    so a batch costs its own size, not the table's, and no listing of the
    whole table is needed.  Re-running a batch, or finishing one that stopped
    midway, finds its rows present and appends nothing twice.
    """
    rows = batch.dropDuplicates(["conn_id", "seq"]).withColumn("day", utc_date(F.col("ts")))
    if days is None:
        days = [r[0] for r in rows.select("day").distinct().collect()]
    if not days:
        return
    touched = f"{table_dir}/day={{{','.join(sorted(day.isoformat() for day in days))}}}"
    try:
        existing = (
            spark.read.schema(FRAME_TABLE_SCHEMA)
            .option("basePath", table_dir)
            .parquet(touched)
            .select("conn_id", "seq")
        )
        # On the columns by which copies were dropped, so that the rows need no second shuffle.
        fresh = rows.join(existing, ["conn_id", "seq"], "left_anti")
    except AnalysisException as error:
        if not versioned.is_missing_path(error):
            raise
        fresh = rows
    fresh.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table_dir)


def frame_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the frame log as daily arrival batches, in date order, into a merged table.

    The log is first landed once, partitioned by UTC arrival day, as a
    landing zone would hold it; each batch then reads only its own folder,
    so a batch costs its size, not the log's.  Landing needs no shuffle: each part of the
    log read by a task adds a file to a day at most.  One pass finds the event days of all batches.
    """
    base = run_dir(spark, "frame-merge")
    landing, table = f"{base}/landing", f"{base}/table"
    frames = load(spark, data_dir, "tunnel_frames")
    arrived = frames.withColumn("arrival_day", utc_date(F.col("arrived_at")))
    arrived.write.partitionBy("arrival_day").parquet(landing)
    landed = spark.read.schema(FRAME_SCHEMA_WITH_ARRIVAL).parquet(landing)
    batches = landed.groupBy("arrival_day").agg(F.collect_set(utc_date(F.col("ts"))).alias("days")).orderBy("arrival_day")
    for arrival_day, days in batches.collect():
        merge_frame_batch(spark, table, landed.where(F.col("arrival_day") == F.lit(arrival_day)).drop("arrival_day"), days)
    return spark.read.schema(FRAME_TABLE_SCHEMA).parquet(table).select(*SCHEMAS["tunnel_frames"].fieldNames())


# ----------------------------------------------------------- plan drift

TUNNEL_PLAN_DRIFT_DUCKDB_SQL = "WITH plan AS (" + ADMISSION_DUCKDB_SQL + """),
t AS (SELECT conn_id, request_id, mode, listener, ping_interval,
             CASE WHEN starts_with(listener, '/') THEN 'unix' ELSE 'tcp' END AS listener_kind FROM tunnels),
j AS (SELECT t.*, p.status, p.mode AS plan_mode, p.listener AS plan_listener,
             p.ping_interval AS plan_ping
      FROM t JOIN plan p USING (request_id)),
d AS (SELECT *, list_filter([
        CASE WHEN status <> 'ok' THEN 'not_admitted' END,
        CASE WHEN status = 'ok' AND mode <> plan_mode THEN 'mode' END,
        CASE WHEN status = 'ok' AND listener_kind <> plan_listener THEN 'listener' END,
        CASE WHEN status = 'ok' AND (coalesce(ping_interval, -1.0) > 0) <> (plan_ping > 0) THEN 'ping'
             WHEN status = 'ok' AND plan_ping > 0 AND ping_interval <> plan_ping THEN 'ping' END],
        lambda x: x IS NOT NULL) AS drift FROM j)
SELECT conn_id, request_id, status, plan_mode, mode, plan_listener, listener_kind, plan_ping,
       ping_interval, drift
FROM d WHERE len(drift) > 0
"""


def tunnel_plan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tunnels whose bridge does not follow their request's admitted connection plan.

    Each tunnel is compared with the plan derived for its request: a tunnel
    for a rejected request, a different bridge mode, a socket listener where
    TCP was planned (or the reverse), or keep-alive pings that are on, off or
    timed differently.  One row per drifting tunnel with the fields that
    differ.
    """
    reqs = unique_rows(load(spark, data_dir, "session_requests"), "session_requests")
    plan = connection_plan(resolve(reqs, unique_rows(load(spark, data_dir, "credential_docs"), "credential_docs")))
    tunnels = load(spark, data_dir, "tunnels").select(
        "conn_id",
        "request_id",
        "mode",
        "listener",
        "ping_interval",
        F.when(F.col("listener").startswith("/"), "unix").otherwise("tcp").alias("listener_kind"),
    )
    p = plan.select(
        "request_id",
        "status",
        F.col("mode").alias("plan_mode"),
        F.col("listener").alias("plan_listener"),
        F.col("ping_interval").alias("plan_ping"),
    )
    ok = F.col("status") == "ok"
    ping_on = F.coalesce(F.col("ping_interval"), F.lit(-1.0)) > 0
    plan_on = F.col("plan_ping") > 0
    checks = F.array(
        F.when(~ok, F.lit("not_admitted")),
        F.when(ok & (F.col("mode") != F.col("plan_mode")), F.lit("mode")),
        F.when(ok & (F.col("listener_kind") != F.col("plan_listener")), F.lit("listener")),
        F.when(ok & (ping_on != plan_on), F.lit("ping")).when(
            ok & plan_on & (F.col("ping_interval") != F.col("plan_ping")), F.lit("ping")
        ),
    )
    joined = tunnels.join(p, "request_id").withColumn("drift", F.filter(checks, lambda x: x.isNotNull()))
    return joined.where(F.size("drift") > 0).select(
        "conn_id", "request_id", "status", "plan_mode", "mode", "plan_listener", "listener_kind",
        "plan_ping", "ping_interval", "drift",
    )
