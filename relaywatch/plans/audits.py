"""Audits that combine credential files, requests, tunnels and statements.

All of them reuse the parser and the resolution chain in
``relaywatch.plans.credentials`` and express the rest as joins and
aggregates keyed by ids, so nothing is collected per group beyond one
credential file's section names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaywatch.functions.text import strip_ws
from relaywatch.functions.timecols import MICROS_PER_DAY, utc_date
from relaywatch.operators.broadcast import bounded_broadcast
from relaywatch.operators.profiles import parse_sections
from relaywatch.plans.credentials import (
    PARSE_SECTIONS_DUCKDB_CTE,
    RESOLVE_SETTINGS_DUCKDB_CTE,
    resolve,
)
from relaywatch.sources.tables import load, load_unique

# ------------------------------------------------------------- profiles

OWNER_PROFILES_DUCKDB_SQL = PARSE_SECTIONS_DUCKDB_CTE + """
SELECT d.owner_id, list_sort(list(DISTINCT ps.section)) AS profiles
FROM ps JOIN (SELECT DISTINCT doc_id, owner_id FROM docs) d USING (doc_id)
WHERE ps.section IS NOT NULL GROUP BY d.owner_id
"""


def owner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, the sorted distinct profile names found in any of their files."""
    docs = load_unique(spark, data_dir, "credential_docs").select("doc_id", "owner_id", "text")
    sections = parse_sections(docs, keep=["owner_id"]).where(F.col("section").isNotNull())
    return sections.groupBy("owner_id").agg(F.array_sort(F.collect_set("section")).alias("profiles"))


PROFILE_CHANGES_DUCKDB_SQL = PARSE_SECTIONS_DUCKDB_CTE + """,
p AS (SELECT doc_id, owner_id,
             lag(doc_id) OVER (PARTITION BY owner_id ORDER BY modified_at, doc_id) AS prev_doc_id
      FROM docs),
e AS (SELECT * FROM ps WHERE key IS NOT NULL),
nw AS (SELECT p.owner_id, p.doc_id, p.prev_doc_id, e.section, e.key, e.value
       FROM p JOIN e ON e.doc_id = p.doc_id),
od AS (SELECT p.owner_id, p.doc_id, p.prev_doc_id, e.section, e.key, e.value
       FROM p JOIN e ON e.doc_id = p.prev_doc_id)
SELECT coalesce(nw.owner_id, od.owner_id) AS owner_id, coalesce(nw.doc_id, od.doc_id) AS doc_id,
       coalesce(nw.prev_doc_id, od.prev_doc_id) AS prev_doc_id,
       coalesce(nw.section, od.section) AS section, coalesce(nw.key, od.key) AS key,
       CASE WHEN od.key IS NULL THEN 'added' WHEN nw.key IS NULL THEN 'removed' ELSE 'changed' END
         AS change,
       od.value AS old_value, nw.value AS new_value
FROM nw FULL OUTER JOIN od ON nw.doc_id = od.doc_id AND nw.section IS NOT DISTINCT FROM od.section
  AND nw.key = od.key
WHERE nw.key IS NULL OR od.key IS NULL OR nw.value <> od.value
"""


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries added, removed or changed between consecutive versions of each owner's file."""
    docs = load_unique(spark, data_dir, "credential_docs")
    order = Window.partitionBy("owner_id").orderBy("modified_at", "doc_id")
    pairs = docs.select("doc_id", "owner_id", F.lag("doc_id").over(order).alias("prev_doc_id"))
    entries = parse_sections(docs.select("doc_id", "text")).where(F.col("key").isNotNull())
    newer = entries.join(pairs, "doc_id").select(
        "owner_id", "doc_id", "prev_doc_id", "section", "key", F.col("value").alias("new_value")
    )
    older = (
        entries.withColumnRenamed("doc_id", "prev_doc_id")
        .join(pairs.where(F.col("prev_doc_id").isNotNull()), "prev_doc_id")
        .select(
            F.col("owner_id").alias("o_owner"),
            F.col("doc_id").alias("o_doc"),
            F.col("prev_doc_id").alias("o_prev"),
            F.col("section").alias("o_section"),
            F.col("key").alias("o_key"),
            F.col("value").alias("old_value"),
        )
    )
    cond = (
        (F.col("doc_id") == F.col("o_doc"))
        & F.col("section").eqNullSafe(F.col("o_section"))
        & (F.col("key") == F.col("o_key"))
    )
    both = newer.join(older, cond, "full")
    change = (
        F.when(F.col("o_key").isNull(), "added")
        .when(F.col("key").isNull(), "removed")
        .when(F.col("new_value") != F.col("old_value"), "changed")
    )
    return both.select(
        F.coalesce("owner_id", "o_owner").alias("owner_id"),
        F.coalesce("doc_id", "o_doc").alias("doc_id"),
        F.coalesce("prev_doc_id", "o_prev").alias("prev_doc_id"),
        F.coalesce("section", "o_section").alias("section"),
        F.coalesce("key", "o_key").alias("key"),
        change.alias("change"),
        "old_value",
        "new_value",
    ).where(F.col("change").isNotNull())


# ---------------------------------------------------------------- leaks

MIN_TOKEN_LENGTH = 20

TOKEN_LEAKS_DUCKDB_SQL = PARSE_SECTIONS_DUCKDB_CTE + r""",
tok AS (
  SELECT DISTINCT value AS token FROM ps WHERE key = 'token'
  UNION
  SELECT DISTINCT regexp_replace(token, '^[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g')
  FROM session_requests WHERE token IS NOT NULL
),
t AS (SELECT token FROM tok WHERE length(token) >= 20),
s AS (SELECT DISTINCT stmt_id, request_id, sql_text FROM statements WHERE sql_text IS NOT NULL)
SELECT DISTINCT s.stmt_id, sha256(t.token) AS token_sha256, s.request_id
FROM s JOIN t ON contains(s.sql_text, t.token)
"""


def known_tokens(spark: SparkSession, data_dir: str, min_length: int = MIN_TOKEN_LENGTH) -> DataFrame:
    """Distinct credential tokens of at least ``min_length`` characters."""
    from_files = (
        parse_sections(load_unique(spark, data_dir, "credential_docs").select("doc_id", "text"))
        .where(F.col("key") == "token")
        .select(F.col("value").alias("token"))
    )
    from_requests = (
        load(spark, data_dir, "session_requests")
        .where(F.col("token").isNotNull())
        .select(strip_ws(F.col("token")).alias("token"))
    )
    return from_files.unionByName(from_requests).where(F.length("token") >= min_length).distinct()


def token_leaks(spark: SparkSession, data_dir: str, min_length: int = MIN_TOKEN_LENGTH) -> DataFrame:
    """Statements whose text contains a known token, reported by the token's SHA-256.

    Substring search without a statements x tokens product.  With
    ``g = min_length // 2``, texts are cut into g-character grams at every
    g-th position only, and each token contributes the g grams within its last
    ``2g - 1`` characters.  Any occurrence of these covers exactly one aligned
    text gram, so an equi-join on the gram finds every candidate start, which
    is then checked against the whole token.  Issued tokens often begin alike
    but rarely end alike, so few candidates fail the check.
    The text side shrinks g-fold compared with a gram at every position.
    """
    g = min_length // 2
    tokens = known_tokens(spark, data_dir, min_length).select(
        "token",
        F.explode(
            F.transform(
                F.sequence(F.length("token") - (2 * g - 1), F.length("token") - g),
                lambda o: F.struct(o.alias("offset"), F.substr("token", o + 1, F.lit(g)).alias("gram")),
            )
        ).alias("t"),
    ).select("token", "t.offset", "t.gram")
    stmts = load_unique(spark, data_dir, "statements").where(F.length("sql_text") >= min_length).select(
        "stmt_id", "request_id", "sql_text"
    )
    text = F.col("sql_text")
    grams = stmts.select(
        "stmt_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.length(text) - (g - 1), F.lit(g)),
                lambda p: F.struct(p.alias("pos"), F.substr(text, p, F.lit(g)).alias("gram")),
            )
        ).alias("x"),
    ).select("stmt_id", "x.pos", "x.gram")
    candidates = (
        grams.join(tokens, "gram")
        .select("stmt_id", (F.col("pos") - F.col("offset")).alias("start"), "token")
        .where(F.col("start") >= 1)
        .distinct()
    )
    verified = candidates.join(stmts, "stmt_id").where(
        F.substr(text, F.col("start"), F.length("token")) == F.col("token")
    )
    return verified.select("stmt_id", F.sha2("token", 256).alias("token_sha256"), "request_id").distinct()


# --------------------------------------------------------- resolution use

TYPO_HINTS_DUCKDB_SQL = RESOLVE_SETTINGS_DUCKDB_CTE + """,
cand AS (SELECT DISTINCT doc_id, section FROM ps WHERE section IS NOT NULL),
sc AS (
  SELECT r.request_id, r.profile, c.section, levenshtein(r.profile, c.section) AS d
  FROM resolved r JOIN cand c ON c.doc_id = r.doc_id WHERE r.status = 'unknown_profile'
)
SELECT request_id, profile, arg_min(section, (d, section)) AS suggestion,
       CAST(min(d) AS INTEGER) AS distance
FROM sc GROUP BY request_id, profile HAVING min(d) <= 2
"""


def typo_hints(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """For requests naming a profile their store lacks, the closest profile name.

    Each request is joined to one row per credential file holding that file's
    section names (bounded by one file), and the closest name is picked inside
    the row with a higher-order function -- no request x section rows.
    """
    docs = load_unique(spark, data_dir, "credential_docs")
    reqs = load_unique(spark, data_dir, "session_requests")
    unknown = resolve(reqs, docs).where(F.col("status") == "unknown_profile").select(
        "request_id", "profile", "doc_id"
    )
    names = (
        parse_sections(docs.select("doc_id", "text"))
        .where(F.col("section").isNotNull())
        .groupBy("doc_id")
        .agg(F.collect_set("section").alias("names"))
    )
    best = F.array_min(
        F.transform(
            "names",
            lambda s: F.struct(F.levenshtein(F.col("profile"), s).alias("d"), s.alias("name")),
        )
    )
    return (
        unknown.join(names, "doc_id")
        .select("request_id", "profile", best.alias("best"))
        .where(F.col("best.d") <= max_distance)
        .select("request_id", "profile", F.col("best.name").alias("suggestion"), F.col("best.d").cast("int").alias("distance"))
    )


STALE_CREDENTIALS_DUCKDB_SQL = RESOLVE_SETTINGS_DUCKDB_CTE + """
SELECT request_id, doc_id,
       CAST(floor((epoch_us(requested_at) - epoch_us(doc_modified_at)) / 86400000000) AS INTEGER) AS age_days,
       CASE WHEN token IS NULL AND account IS NULL THEN 'both'
            WHEN token IS NULL THEN 'token' ELSE 'account' END AS from_profile
FROM resolved
WHERE status = 'ok' AND (token IS NULL OR account IS NULL)
  AND epoch_us(requested_at) - epoch_us(doc_modified_at) > 180 * 86400000000
"""


def stale_credentials(spark: SparkSession, data_dir: str, max_age_days: int = 180) -> DataFrame:
    """Admitted sessions whose profile credentials came from a file unchanged for too long."""
    resolved = resolve(
        load_unique(spark, data_dir, "session_requests"), load_unique(spark, data_dir, "credential_docs")
    )
    age_us = F.unix_micros("requested_at") - F.unix_micros("doc_modified_at")
    tok, acc = F.col("token_from_profile"), F.col("account_from_profile")
    return resolved.where(
        (F.col("status") == "ok") & (tok | acc) & (age_us > F.lit(max_age_days * MICROS_PER_DAY))
    ).select(
        "request_id",
        "doc_id",
        F.floor(age_us / F.lit(MICROS_PER_DAY)).cast("int").alias("age_days"),
        F.when(tok & acc, "both").when(tok, "token").otherwise("account").alias("from_profile"),
    )


SESSION_FUNNEL_DUCKDB_SQL = RESOLVE_SETTINGS_DUCKDB_CTE + """,
conn AS (SELECT DISTINCT request_id FROM tunnels),
act AS (SELECT DISTINCT request_id FROM statements WHERE status = 'ok'),
f AS (
  SELECT r.cluster_id, r.request_id, r.status = 'ok' AS admitted,
         r.status = 'ok' AND c.request_id IS NOT NULL AS connected,
         r.status = 'ok' AND c.request_id IS NOT NULL AND a.request_id IS NOT NULL AS active
  FROM resolved r LEFT JOIN conn c USING (request_id) LEFT JOIN act a USING (request_id)
)
SELECT k.cluster_id, count(f.request_id) AS n_requested,
       count(*) FILTER (WHERE f.admitted) AS n_admitted,
       count(*) FILTER (WHERE f.connected) AS n_connected,
       count(*) FILTER (WHERE f.active) AS n_active
FROM clusters k LEFT JOIN f ON f.cluster_id = k.cluster_id GROUP BY k.cluster_id
"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: requests made, admitted, connected and with a successful statement."""
    resolved = resolve(
        load_unique(spark, data_dir, "session_requests"), load_unique(spark, data_dir, "credential_docs")
    ).select("request_id", "cluster_id", "status")
    connected = load(spark, data_dir, "tunnels").select("request_id").distinct().withColumn("_c", F.lit(True))
    active = (
        load(spark, data_dir, "statements")
        .where(F.col("status") == "ok")
        .select("request_id")
        .distinct()
        .withColumn("_a", F.lit(True))
    )
    ok = F.col("status") == "ok"
    flags = resolved.join(connected, "request_id", "left").join(active, "request_id", "left").select(
        "cluster_id",
        ok.alias("admitted"),
        (ok & F.col("_c").isNotNull()).alias("connected"),
        (ok & F.col("_c").isNotNull() & F.col("_a").isNotNull()).alias("active"),
    )
    per_cluster = flags.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_requested"),
        F.count(F.when(F.col("admitted"), 1)).alias("n_admitted"),
        F.count(F.when(F.col("connected"), 1)).alias("n_connected"),
        F.count(F.when(F.col("active"), 1)).alias("n_active"),
    )
    clusters = load(spark, data_dir, "clusters").select("cluster_id")
    return clusters.join(per_cluster, "cluster_id", "left").select(
        "cluster_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_requested", "n_admitted", "n_connected", "n_active")],
    )


CLUSTER_DAILY_DUCKDB_SQL = """
WITH r AS (SELECT DISTINCT request_id, cluster_id, requested_at FROM session_requests),
s AS (SELECT DISTINCT stmt_id, request_id, submitted_at, status FROM statements),
f AS (SELECT DISTINCT * FROM tunnel_frames),
rd AS (SELECT cluster_id, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS n FROM r GROUP BY ALL),
sd AS (SELECT r.cluster_id, CAST(timezone('UTC', s.submitted_at) AS DATE) AS day, count(*) AS n,
              count(*) FILTER (WHERE s.status = 'error') AS e
       FROM s JOIN r USING (request_id) GROUP BY ALL),
fd AS (SELECT cluster_id, CAST(timezone('UTC', ts) AS DATE) AS day, sum(n_bytes) AS b FROM f GROUP BY ALL),
k AS (SELECT cluster_id, day FROM rd UNION SELECT cluster_id, day FROM sd
      UNION SELECT cluster_id, day FROM fd)
SELECT k.cluster_id, k.day, coalesce(rd.n, 0)::BIGINT AS n_requests,
       coalesce(sd.n, 0)::BIGINT AS n_statements, coalesce(sd.e, 0)::BIGINT AS n_errors,
       coalesce(fd.b, 0)::BIGINT AS bytes
FROM k LEFT JOIN rd USING (cluster_id, day) LEFT JOIN sd USING (cluster_id, day)
LEFT JOIN fd USING (cluster_id, day)
WHERE k.cluster_id IN (SELECT cluster_id FROM clusters)
"""


def cluster_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known cluster and UTC day: requests, statements, statement errors and bytes.

    Each measure is aggregated on its own table first; the three small
    (cluster, day) tables are then outer-joined and restricted to known
    clusters with a semi join against the broadcast cluster dimension.
    """
    reqs = load_unique(spark, data_dir, "session_requests").select("request_id", "cluster_id", "requested_at")
    per_req = reqs.groupBy("cluster_id", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    stmts = load_unique(spark, data_dir, "statements").select("request_id", "submitted_at", "status")
    per_stmt = (
        stmts.join(reqs.select("request_id", "cluster_id"), "request_id")
        .groupBy("cluster_id", utc_date(F.col("submitted_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_statements"),
            F.count(F.when(F.col("status") == "error", 1)).alias("n_errors"),
        )
    )
    frames = load_unique(spark, data_dir, "tunnel_frames").select("cluster_id", "ts", "n_bytes")
    per_frame = frames.groupBy("cluster_id", utc_date(F.col("ts")).alias("day")).agg(
        F.sum("n_bytes").alias("bytes")
    )
    known = bounded_broadcast(load(spark, data_dir, "clusters").select("cluster_id"))
    joined = per_req.join(per_stmt, ["cluster_id", "day"], "full").join(per_frame, ["cluster_id", "day"], "full")
    return joined.join(known, "cluster_id", "left_semi").select(
        "cluster_id",
        "day",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_requests", "n_statements", "n_errors", "bytes")],
    )


# ---------------------------------------------------- deleted clusters

DELETED_CLUSTER_USE_DUCKDB_SQL = """
WITH c AS (SELECT cluster_id, deleted_at FROM clusters WHERE deleted_at IS NOT NULL),
r AS (SELECT DISTINCT request_id, cluster_id, requested_at FROM session_requests),
f AS (SELECT DISTINCT * FROM tunnel_frames),
ra AS (SELECT c.cluster_id, count(*) AS n, min(r.requested_at) AS first_at
       FROM c JOIN r ON r.cluster_id = c.cluster_id AND r.requested_at > c.deleted_at GROUP BY ALL),
fa AS (SELECT c.cluster_id, count(*) AS n, sum(f.n_bytes) AS b
       FROM c JOIN f ON f.cluster_id = c.cluster_id AND f.ts > c.deleted_at GROUP BY ALL)
SELECT c.cluster_id, c.deleted_at, coalesce(ra.n, 0) AS n_requests_after,
       ra.first_at AS first_request_after, coalesce(fa.n, 0) AS n_frames_after,
       coalesce(fa.b, 0)::BIGINT AS bytes_after
FROM c LEFT JOIN ra USING (cluster_id) LEFT JOIN fa USING (cluster_id)
"""


def deleted_cluster_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per deleted cluster: requests and relayed frames that still named it afterwards.

    The deleted clusters are a slice of the cluster dimension, broadcast
    after a size check; requests and frames are filtered map-side against
    their cluster's deletion time and aggregated with partial steps.
    """
    deleted = bounded_broadcast(
        load(spark, data_dir, "clusters").where(F.col("deleted_at").isNotNull()).select("cluster_id", "deleted_at")
    )
    reqs = load_unique(spark, data_dir, "session_requests").select("cluster_id", "requested_at")
    after_req = (
        reqs.join(deleted, "cluster_id")
        .where(F.col("requested_at") > F.col("deleted_at"))
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n_requests_after"), F.min("requested_at").alias("first_request_after"))
    )
    frames = load_unique(spark, data_dir, "tunnel_frames").select("cluster_id", "ts", "n_bytes")
    after_frame = (
        frames.join(deleted, "cluster_id")
        .where(F.col("ts") > F.col("deleted_at"))
        .groupBy("cluster_id")
        .agg(F.count(F.lit(1)).alias("n_frames_after"), F.sum("n_bytes").alias("bytes_after"))
    )
    return (
        deleted.join(after_req, "cluster_id", "left")
        .join(after_frame, "cluster_id", "left")
        .select(
            "cluster_id",
            "deleted_at",
            F.coalesce("n_requests_after", F.lit(0)).cast("long").alias("n_requests_after"),
            "first_request_after",
            F.coalesce("n_frames_after", F.lit(0)).cast("long").alias("n_frames_after"),
            F.coalesce("bytes_after", F.lit(0)).cast("long").alias("bytes_after"),
        )
    )
