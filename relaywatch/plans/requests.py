"""Jobs over session requests: what users asked the session builder for.

Requests are deduplicated on ``request_id``.  Options left unset are NULL;
empty strings are values.  Everything here is a projection or a grouped
aggregate over built-in expressions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaywatch.functions import udfs
from relaywatch.functions.text import strip_ws
from relaywatch.functions.timecols import utc_date, utc_hour_of_day
from relaywatch.operators.islands import islands
from relaywatch.sources.tables import load, load_unique

# Builder defaults for options a request leaves unset.
DEFAULT_SCHEME = "wss"
DEFAULT_HOST = "gateway.example.com"
DEFAULT_PORT = -1
DEFAULT_BIND_ADDRESS = "0.0.0.0"
DEFAULT_PING_INTERVAL = -1.0
DEFAULT_USE_JAVA = False
JVM_PLUGIN_PORT = 15002


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_unique(spark, data_dir, "session_requests")


REQUESTS_PER_CLUSTER_DUCKDB_SQL = """
SELECT cluster_id, count(DISTINCT app_id) AS n_apps, count(DISTINCT owner_id) AS n_owners,
       count(DISTINCT request_id) AS n_requests
FROM session_requests WHERE cluster_id IS NOT NULL GROUP BY cluster_id
"""


def requests_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested cluster id: distinct applications, owners and requests."""
    return (
        load(spark, data_dir, "session_requests")
        .where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(
            F.count_distinct("app_id").alias("n_apps"),
            F.count_distinct("owner_id").alias("n_owners"),
            F.count_distinct("request_id").alias("n_requests"),
        )
    )


_WS = r"[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]"
PROFILE_NAMES_DUCKDB_SQL = rf"""
WITH r AS (SELECT DISTINCT request_id, profile FROM session_requests WHERE profile IS NOT NULL),
n AS (SELECT request_id, profile,
             lower(regexp_replace(profile, '^{_WS}+|{_WS}+$', '', 'g')) AS profile_norm FROM r)
SELECT request_id, profile_norm, CAST(length(profile) AS INTEGER) AS n_chars,
       profile_norm <> profile AS changed
FROM n
"""


def normalise_profile(c):
    """Profile name trimmed of Unicode white space and lower-cased."""
    return F.lower(strip_ws(c))


def profile_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested profile names trimmed and case-folded, flagging those that change."""
    profile = F.col("profile")
    norm = normalise_profile(profile)
    return (
        _requests(spark, data_dir)
        .where(profile.isNotNull())
        .select(
            "request_id",
            norm.alias("profile_norm"),
            F.length(profile).cast("int").alias("n_chars"),
            (norm != profile).alias("changed"),
        )
    )


DAILY_CALENDAR_DUCKDB_SQL = """
WITH r AS (SELECT DISTINCT request_id, requested_at FROM session_requests),
h AS (SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, hour(timezone('UTC', requested_at)) AS hr, count(*) AS n
      FROM r GROUP BY 1, 2)
SELECT day, sum(n)::BIGINT AS n_requests, CAST(isodow(day) AS INTEGER) AS weekday,
       CAST(weekofyear(day) AS INTEGER) AS iso_week, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(arg_max(hr, (n, -hr)) AS INTEGER) AS peak_hour
FROM h GROUP BY day
"""


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day with requests: count, ISO weekday and week, month start, busiest hour."""
    per_hour = (
        _requests(spark, data_dir)
        .select(utc_date(F.col("requested_at")).alias("day"), utc_hour_of_day(F.col("requested_at")).alias("hr"))
        .groupBy("day", "hr")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_day = per_hour.groupBy("day").agg(
        F.sum("n").alias("n_requests"),
        F.max_by("hr", F.struct(F.col("n"), -F.col("hr"))).alias("peak_hour"),
    )
    return per_day.select(
        "day",
        "n_requests",
        (F.weekday("day") + 1).cast("int").alias("weekday"),
        F.weekofyear("day").cast("int").alias("iso_week"),
        F.trunc("day", "month").alias("month_start"),
        F.col("peak_hour").cast("int"),
    )


TAG_SUMMARY_DUCKDB_SQL = """
SELECT request_id, CAST(len(tags) AS INTEGER) AS n_tags,
       list_sort(list_distinct(list_filter(tags, lambda x: x IS NOT NULL))) AS uniq,
       coalesce(list_contains(tags, 'prod'), false) AS has_prod,
       tags[1] AS first_tag
FROM (SELECT DISTINCT request_id, tags FROM session_requests) WHERE tags IS NOT NULL
"""


def tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request with a tag list: its length, sorted distinct tags, prod flag, first tag."""
    tags = F.col("tags")
    return (
        _requests(spark, data_dir)
        .where(tags.isNotNull())
        .select(
            "request_id",
            F.size(tags).cast("int").alias("n_tags"),
            F.array_sort(F.array_distinct(F.filter(tags, lambda x: x.isNotNull()))).alias("uniq"),
            F.coalesce(F.exists(tags, lambda x: x == "prod"), F.lit(False)).alias("has_prod"),
            F.try_element_at(tags, F.lit(1)).alias("first_tag"),
        )
    )


CONF_MAP_TYPE = T.MapType(T.StringType(), T.StringType())


def conf_map(text):
    """A JSON-object text as a string map; NULL when not a valid JSON object.

    String values are kept as they are; other values as their JSON text.
    ``from_json`` also reads single quotes, NaN and text after the object, and
    rewrites numbers, so a strict parser reads whole batches of texts instead.
    """
    return F.pandas_udf(udfs.json_objects, CONF_MAP_TYPE)(text)


def settings_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: extra settings as a map, endpoint options as one struct, client platform."""
    conf = conf_map(F.col("client_conf"))
    return (
        _requests(spark, data_dir)
        .select("request_id", conf.alias("conf"), "scheme", "host", "port", "client")
        .select(
            "request_id",
            "conf",
            F.when(F.col("conf").isNotNull(), F.size("conf")).cast("int").alias("n_conf"),
            F.struct("scheme", "host", "port").alias("endpoint"),
            F.col("client.platform").alias("platform"),
        )
    )


TYPED_SETTINGS_DUCKDB_SQL = """
WITH r AS (SELECT DISTINCT request_id, client_conf AS c FROM session_requests),
v AS (SELECT request_id, c,
        CASE WHEN c IS NULL THEN NULL WHEN json_valid(c) THEN json_type(c) = 'OBJECT' ELSE false END
          AS valid FROM r),
k AS (SELECT request_id, valid,
        CASE WHEN valid THEN json_extract_string(c, '$."spark.sql.shuffle.partitions"') END AS sp,
        CASE WHEN valid THEN json_extract_string(c, '$."spark.executor.memory"') END AS mem,
        CASE WHEN valid THEN json_extract_string(c, '$."spark.sql.session.timeZone"') END AS tz
      FROM v)
SELECT request_id, valid,
       CASE WHEN regexp_full_match(sp, '[0-9]+') THEN TRY_CAST(sp AS INTEGER) END AS shuffle_partitions,
       CASE WHEN regexp_full_match(mem, '[0-9]+[gG]') THEN TRY_CAST(left(mem, length(mem) - 1) AS BIGINT) * 1024
            WHEN regexp_full_match(mem, '[0-9]+[mM]') THEN TRY_CAST(left(mem, length(mem) - 1) AS BIGINT)
       END AS executor_mib,
       tz AS time_zone
FROM k
"""


def typed_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed Spark settings read from each request's JSON settings text."""
    text = F.col("client_conf")
    valid = F.when(text.isNotNull(), F.col("conf").isNotNull())

    def key(k):
        return F.try_element_at(F.col("conf"), F.lit(k))

    parts = key("spark.sql.shuffle.partitions")
    memory = key("spark.executor.memory")
    amount = F.regexp_extract(memory, r"^([0-9]+)[gGmM]\z", 1)
    unit = F.lower(F.regexp_extract(memory, r"^[0-9]+([gGmM])\z", 1))
    n = amount.try_cast("long")
    mib = F.when(unit == "g", F.try_multiply(n, F.lit(1024))).when(unit == "m", n)
    return (
        _requests(spark, data_dir)
        .select("request_id", text, conf_map(text).alias("conf"))
        .select(
            "request_id",
            valid.alias("valid"),
            F.when(parts.rlike(r"^[0-9]+\z"), parts.try_cast("int")).alias("shuffle_partitions"),
            mib.alias("executor_mib"),
            key("spark.sql.session.timeZone").alias("time_zone"),
        )
    )


TOKEN_DIGESTS_DUCKDB_SQL = """
SELECT request_id, sha256(token) AS token_sha256, md5(token) AS token_md5,
       to_base64(unhex(sha256(token))) AS digest_b64, CAST(length(token) AS INTEGER) AS token_len
FROM (SELECT DISTINCT request_id, token FROM session_requests) WHERE token IS NOT NULL
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and encodings of explicit request tokens, never the token itself."""
    token = F.col("token")
    sha = F.sha2(token, 256)
    return (
        _requests(spark, data_dir)
        .where(token.isNotNull())
        .select(
            "request_id",
            sha.alias("token_sha256"),
            F.md5(token).alias("token_md5"),
            F.base64(F.unhex(sha)).alias("digest_b64"),
            F.length(token).cast("int").alias("token_len"),
        )
    )


ENDPOINT_OVERRIDES_DUCKDB_SQL = """
SELECT request_id, host, scheme, port FROM (SELECT DISTINCT * FROM session_requests)
WHERE host IS NOT NULL OR (scheme IS NOT NULL AND scheme <> 'wss')
   OR (port IS NOT NULL AND port NOT IN (-1, 15002))
"""


def endpoint_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests overriding the default endpoint; unset options never qualify alone."""
    host, scheme, port = F.col("host"), F.col("scheme"), F.col("port")
    overrides = host.isNotNull() | (scheme != DEFAULT_SCHEME) | ~port.isin(DEFAULT_PORT, JVM_PLUGIN_PORT)
    return _requests(spark, data_dir).where(overrides).select("request_id", "host", "scheme", "port")


EFFECTIVE_OPTIONS_DUCKDB_SQL = f"""
SELECT request_id, coalesce(scheme, 'wss') AS scheme, coalesce(host, '{DEFAULT_HOST}') AS host,
       coalesce(port, -1) AS port, coalesce(bind_address, '0.0.0.0') AS bind_address,
       coalesce(ping_interval, -1.0) AS ping_interval, coalesce(use_java, false) AS use_java
FROM (SELECT DISTINCT * FROM session_requests)
"""


def effective_options(spark: SparkSession, data_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Each request's settings with unset options filled by the builder defaults."""
    defaults = {
        "scheme": DEFAULT_SCHEME,
        "host": host,
        "port": DEFAULT_PORT,
        "bind_address": DEFAULT_BIND_ADDRESS,
        "ping_interval": DEFAULT_PING_INTERVAL,
        "use_java": DEFAULT_USE_JAVA,
    }
    # coalesce, as fillna would replace NaN too
    filled = [F.coalesce(name, F.lit(value)).alias(name) for name, value in defaults.items()]
    return _requests(spark, data_dir).select("request_id", *filled)


TAG_ROWS_DUCKDB_SQL = """
SELECT request_id, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos, unnest(tags) AS tag
FROM (SELECT DISTINCT request_id, tags FROM session_requests) WHERE tags IS NOT NULL
"""


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each request's tag list, with its position."""
    return _requests(spark, data_dir).select(
        "request_id", F.posexplode("tags").alias("pos", "tag")
    ).select("request_id", F.col("pos").cast("int"), "tag")


RETRY_BURSTS_DUCKDB_SQL = """
WITH r AS (SELECT DISTINCT request_id, owner_id, app_id, cluster_id, requested_at
           FROM session_requests WHERE app_id IS NOT NULL AND cluster_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(requested_at) OVER w IS NULL
                  OR epoch_us(requested_at) - epoch_us(lag(requested_at) OVER w) > 60000000
                THEN 1 ELSE 0 END AS new_burst
      FROM r WINDOW w AS (PARTITION BY owner_id, app_id, cluster_id ORDER BY requested_at, request_id)),
b AS (SELECT *, sum(new_burst) OVER (PARTITION BY owner_id, app_id, cluster_id
                ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT owner_id, app_id, cluster_id, min(requested_at) AS burst_start, max(requested_at) AS burst_end,
       count(*) AS n_requests, arg_min(request_id, (requested_at, request_id)) AS first_request_id
FROM b GROUP BY owner_id, app_id, cluster_id, burst HAVING count(*) >= 3
"""


def retry_bursts(spark: SparkSession, data_dir: str, gap_seconds: int = 60, min_size: int = 3) -> DataFrame:
    """Bursts of requests for the same owner, app and cluster, each within a gap of the last."""
    keys = ["owner_id", "app_id", "cluster_id"]
    at = F.unix_micros("requested_at")
    requests = _requests(spark, data_dir).where(F.col("app_id").isNotNull() & F.col("cluster_id").isNotNull())
    requests = requests.select(
        *keys, at.alias("start"), at.alias("end"), F.lit(1).alias("n_requests"), F.struct("requested_at", "request_id").alias("first")
    )
    bursts = islands(requests, keys, gap_seconds, {"n_requests": F.sum("n_requests"), "first": F.min("first")})
    return bursts.where(F.col("n_requests") >= min_size).select(
        *keys,
        F.timestamp_micros("start").alias("burst_start"),
        F.timestamp_micros("end").alias("burst_end"),
        "n_requests",
        F.col("first.request_id").alias("first_request_id"),
    )


UNKNOWN_CLUSTER_IDS_DUCKDB_SQL = """
SELECT cluster_id, count(DISTINCT request_id) AS n_requests FROM session_requests
WHERE cluster_id IN (SELECT cluster_id FROM session_requests WHERE cluster_id IS NOT NULL
                     EXCEPT SELECT cluster_id FROM clusters)
GROUP BY cluster_id
"""


def unknown_cluster_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested cluster ids that are not known clusters, with their request counts."""
    counts = (
        load(spark, data_dir, "session_requests")
        .where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )
    unknown = counts.select("cluster_id").subtract(load(spark, data_dir, "clusters").select("cluster_id"))
    return counts.join(unknown, "cluster_id")


# ------------------------------------------------------ requests vs tunnels

REQUEST_TUNNEL_MATCH_DUCKDB_SQL = """
WITH r AS (SELECT DISTINCT request_id, requested_at FROM session_requests),
t AS (SELECT request_id, count(*) AS n_conns, min(opened_at) AS first_opened_at
      FROM tunnels GROUP BY request_id)
SELECT coalesce(r.request_id, t.request_id) AS request_id, r.request_id IS NOT NULL AS in_requests,
       r.requested_at, coalesce(t.n_conns, 0) AS n_conns, t.first_opened_at
FROM r FULL OUTER JOIN t ON r.request_id = t.request_id
"""


def request_tunnel_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and tunnels matched both ways: requests without tunnels and orphan tunnels kept."""
    reqs = _requests(spark, data_dir).select("request_id", "requested_at", F.lit(True).alias("_in"))
    per_request = (
        load(spark, data_dir, "tunnels")
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("n_conns"), F.min("opened_at").alias("first_opened_at"))
    )
    return reqs.join(per_request, "request_id", "full").select(
        "request_id",
        F.coalesce("_in", F.lit(False)).alias("in_requests"),
        "requested_at",
        F.coalesce("n_conns", F.lit(0)).cast("long").alias("n_conns"),
        "first_opened_at",
    )


UNUSED_AND_ORPHANS_DUCKDB_SQL = """
SELECT DISTINCT request_id, 'unused' AS kind FROM session_requests
WHERE request_id NOT IN (SELECT request_id FROM tunnels)
UNION ALL
SELECT DISTINCT request_id, 'orphan' FROM tunnels
WHERE request_id NOT IN (SELECT request_id FROM session_requests)
"""


def unused_and_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that never opened a tunnel, and tunnel request ids with no request."""
    req_ids = load(spark, data_dir, "session_requests").select("request_id").distinct()
    tun_ids = load(spark, data_dir, "tunnels").select("request_id").distinct()
    unused = req_ids.join(tun_ids, "request_id", "left_anti").withColumn("kind", F.lit("unused"))
    orphan = tun_ids.join(req_ids, "request_id", "left_anti").withColumn("kind", F.lit("orphan"))
    return unused.unionByName(orphan)


SESSION_TIMELINE_DUCKDB_SQL = """
SELECT request_id, 'requested' AS event, requested_at AS at, CAST(NULL AS BIGINT) AS conn_id
FROM (SELECT DISTINCT request_id, requested_at FROM session_requests)
UNION ALL SELECT request_id, 'opened', opened_at, conn_id FROM tunnels
UNION ALL SELECT request_id, 'closed', closed_at, conn_id FROM tunnels WHERE closed_at IS NOT NULL
"""


def session_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request, tunnel-open and tunnel-close events in one timeline, unioned by name."""
    requested = _requests(spark, data_dir).select(
        "request_id", F.lit("requested").alias("event"), F.col("requested_at").alias("at")
    )
    tunnels = load(spark, data_dir, "tunnels")
    opened = tunnels.select("conn_id", "request_id", F.lit("opened").alias("event"), F.col("opened_at").alias("at"))
    closed = tunnels.where(F.col("closed_at").isNotNull()).select(
        F.col("closed_at").alias("at"), "request_id", "conn_id", F.lit("closed").alias("event")
    )
    return (
        requested.unionByName(opened, allowMissingColumns=True)
        .unionByName(closed)
        .select("request_id", "event", "at", "conn_id")
    )
