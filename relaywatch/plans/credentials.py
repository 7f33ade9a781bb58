"""Credential files and session settings: parse, find the file in force, resolve.

A session request names an application, a cluster and optionally a profile,
token and account.  Missing token or account are taken from the named
profile of the owner's credential file in force at request time.  The rules
are applied in a fixed order and the first failing one gives the request's
status, so a bad request is reported instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.operators.asof import asof_latest
from relaywatch.operators.profiles import parse_sections
from relaywatch.sources.tables import load_unique

# ---------------------------------------------------------------- DuckDB SQL
# parse_sections over credential_docs in DuckDB (RE2 regexes), as CTEs that
# end in ``ps(doc_id, section, key, value)``; other reference queries extend it.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Zs}\x{2028}\x{2029}]"
PARSE_SECTIONS_DUCKDB_CTE = rf"""
WITH docs AS (SELECT DISTINCT doc_id, owner_id, path, modified_at, text FROM credential_docs),
pieces AS (
  SELECT doc_id, string_split(text, chr(10)) AS parts FROM docs
  WHERE text IS NOT NULL AND text <> ''
),
raw AS (
  SELECT doc_id, unnest(parts) AS raw, generate_subscripts(parts, 1) AS line_no,
         len(parts) AS n FROM pieces
),
lines AS (
  SELECT doc_id, line_no, regexp_replace(raw, '\r$', '') AS line
  FROM raw WHERE NOT (line_no = n AND raw = '')
),
cls AS (
  SELECT doc_id, line_no, line,
    CASE WHEN left(line, 1) = '[' THEN 'header'
         WHEN strpos(line, '=') > 0 THEN 'entry'
         WHEN regexp_full_match(line, '{_WS}*') THEN 'blank'
         ELSE 'other' END AS kind
  FROM lines
),
parts AS (
  SELECT doc_id, line_no, kind,
    CASE WHEN kind = 'header' THEN
      regexp_replace(substr(regexp_replace(line, '{_WS}+$', ''), 2), '\]$', '') END AS name,
    CASE WHEN kind = 'entry' THEN
      regexp_replace(split_part(line, '=', 1), '^{_WS}+|{_WS}+$', '', 'g') END AS key,
    CASE WHEN kind = 'entry' THEN
      regexp_replace(substr(line, strpos(line, '=') + 1), '^{_WS}+|{_WS}+$', '', 'g') END AS value
  FROM cls WHERE kind IN ('header', 'entry')
),
placed AS (
  SELECT doc_id, line_no, key, value,
    last_value(CASE WHEN kind = 'header' THEN name END IGNORE NULLS) OVER w AS section,
    last_value(CASE WHEN kind = 'header' THEN line_no END IGNORE NULLS) OVER w AS header_no
  FROM parts
  WINDOW w AS (PARTITION BY doc_id ORDER BY line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
cur AS (
  SELECT * FROM (
    SELECT *, max(header_no) OVER (PARTITION BY doc_id, section) AS last_header FROM placed)
  WHERE header_no IS NOT DISTINCT FROM last_header
),
ent AS (
  SELECT doc_id, section, key, arg_max(value, line_no) AS value
  FROM cur GROUP BY doc_id, section, key
),
ps AS (
  SELECT doc_id, section, key, value FROM (
    SELECT *, count(key) OVER (PARTITION BY doc_id, section) AS n_keys FROM ent)
  WHERE key IS NOT NULL OR n_keys = 0
)
"""

PARSE_SECTIONS_DUCKDB_SQL = PARSE_SECTIONS_DUCKDB_CTE + "SELECT doc_id, section, key, value FROM ps"

# Document in force per request, then the ordered rule chain.
_DOC_IN_FORCE_DUCKDB_CTE = """,
req AS (SELECT DISTINCT * FROM session_requests),
inforce AS (
  SELECT r.request_id,
         arg_max(d.doc_id, (d.modified_at, d.doc_id)) AS doc_id,
         max(d.modified_at) AS doc_modified_at
  FROM req r LEFT JOIN docs d ON d.owner_id = r.owner_id AND d.modified_at <= r.requested_at
  GROUP BY r.request_id
)
"""

DOC_IN_FORCE_DUCKDB_SQL = (
    PARSE_SECTIONS_DUCKDB_CTE
    + _DOC_IN_FORCE_DUCKDB_CTE
    + "SELECT request_id, doc_id, doc_modified_at FROM inforce"
)

RESOLVE_SETTINGS_DUCKDB_CTE = (
    PARSE_SECTIONS_DUCKDB_CTE
    + _DOC_IN_FORCE_DUCKDB_CTE
    + """,
sec AS (
  SELECT doc_id, section,
         bool_or(key = 'token') AS has_token, max(CASE WHEN key = 'token' THEN value END) AS p_token,
         bool_or(key = 'account') AS has_account,
         max(CASE WHEN key = 'account' THEN value END) AS p_account
  FROM ps WHERE section IS NOT NULL GROUP BY doc_id, section
),
resolved AS (
  SELECT r.*, i.doc_id, i.doc_modified_at, s.section IS NOT NULL AS known,
         coalesce(s.has_token, false) AS has_token, s.p_token,
         coalesce(s.has_account, false) AS has_account, s.p_account,
         CASE
           WHEN r.app_id IS NULL THEN 'no_app'
           WHEN r.cluster_id IS NULL THEN 'no_cluster'
           WHEN r.token IS NULL AND r.profile IS NULL THEN 'no_token'
           WHEN r.token IS NULL AND s.section IS NULL THEN 'unknown_profile'
           WHEN r.token IS NULL AND NOT coalesce(s.has_token, false) THEN 'profile_lacks_token'
           WHEN r.account IS NULL AND r.profile IS NULL THEN 'no_account'
           WHEN r.account IS NULL AND s.section IS NULL THEN 'unknown_profile'
           WHEN r.account IS NULL AND NOT coalesce(s.has_account, false) THEN 'profile_lacks_account'
           ELSE 'ok' END AS status
  FROM req r JOIN inforce i USING (request_id)
  LEFT JOIN sec s ON s.doc_id = i.doc_id AND s.section = r.profile
)
"""
)

RESOLVE_SETTINGS_DUCKDB_SQL = RESOLVE_SETTINGS_DUCKDB_CTE + """
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN coalesce(token, p_token) END AS token,
       CASE WHEN status = 'ok' THEN coalesce(account, p_account) END AS account,
       doc_id
FROM resolved
"""

# ------------------------------------------------------------------- Spark


def credential_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows ``(doc_id, section, key, value)`` of every credential file."""
    return parse_sections(load_unique(spark, data_dir, "credential_docs").select("doc_id", "text"))


def doc_in_force(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Requests plus ``doc_id`` and ``doc_modified_at`` of the owner's file in force.

    The file in force is the owner's latest by ``modified_at`` not after
    ``requested_at``, ties to the larger ``doc_id``.
    """
    right = docs.select(
        F.col("owner_id"),
        F.col("modified_at").alias("doc_modified_at"),
        F.col("doc_id"),
    )
    return asof_latest(
        requests,
        right,
        key="owner_id",
        left_time="requested_at",
        right_time="doc_modified_at",
        right_id="doc_id",
        right_cols=["doc_id", "doc_modified_at"],
    )


def request_doc_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, the owner's credential file version in force at request time."""
    requests = load_unique(spark, data_dir, "session_requests").select(
        "request_id", "owner_id", "requested_at"
    )
    docs = load_unique(spark, data_dir, "credential_docs").select("doc_id", "owner_id", "modified_at")
    return doc_in_force(requests, docs).select("request_id", "doc_id", "doc_modified_at")


def section_summary(profiles: DataFrame) -> DataFrame:
    """One row per (doc_id, section): whether it has 'token'/'account' and their values."""
    key = F.col("key")
    return (
        profiles.where(F.col("section").isNotNull())
        .groupBy("doc_id", "section")
        .agg(
            F.bool_or(F.coalesce(key == "token", F.lit(False))).alias("has_token"),
            F.max(F.when(key == "token", F.col("value"))).alias("p_token"),
            F.bool_or(F.coalesce(key == "account", F.lit(False))).alias("has_account"),
            F.max(F.when(key == "account", F.col("value"))).alias("p_account"),
        )
    )


def resolve(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Requests with ``status``, resolved ``token``/``account`` and ``doc_id``.

    ``requests`` are unique session requests; ``docs`` unique credential
    files.  Output keeps every request column except token and account,
    which are replaced by the resolved values (NULL unless status is ok),
    and adds ``status``, ``doc_id``, ``doc_modified_at``,
    ``token_from_profile`` and ``account_from_profile``.
    """
    in_force = doc_in_force(requests, docs.select("doc_id", "owner_id", "modified_at"))
    sections = section_summary(parse_sections(docs.select("doc_id", "text"))).withColumnRenamed(
        "doc_id", "_section_doc"
    )
    joined = in_force.join(
        sections,
        (F.col("doc_id") == F.col("_section_doc")) & (F.col("profile") == F.col("section")),
        "left",
    ).drop("_section_doc")
    token, account, profile = F.col("token"), F.col("account"), F.col("profile")
    known = F.col("section").isNotNull()
    has_token = F.coalesce(F.col("has_token"), F.lit(False))
    has_account = F.coalesce(F.col("has_account"), F.lit(False))
    status = (
        F.when(F.col("app_id").isNull(), "no_app")
        .when(F.col("cluster_id").isNull(), "no_cluster")
        .when(token.isNull() & profile.isNull(), "no_token")
        .when(token.isNull() & ~known, "unknown_profile")
        .when(token.isNull() & ~has_token, "profile_lacks_token")
        .when(account.isNull() & profile.isNull(), "no_account")
        .when(account.isNull() & ~known, "unknown_profile")
        .when(account.isNull() & ~has_account, "profile_lacks_account")
        .otherwise("ok")
    )
    ok = F.col("status") == "ok"
    return (
        joined.withColumn("status", status)
        .withColumn("token_from_profile", ok & token.isNull())
        .withColumn("account_from_profile", ok & account.isNull())
        .withColumn("token", F.when(ok, F.coalesce(token, F.col("p_token"))))
        .withColumn("account", F.when(ok, F.coalesce(account, F.col("p_account"))))
        .drop("section", "has_token", "p_token", "has_account", "p_account")
    )


def resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All request columns resolved against the credential files (see ``resolve``)."""
    return resolve(
        load_unique(spark, data_dir, "session_requests"),
        load_unique(spark, data_dir, "credential_docs"),
    )


def resolve_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's first failing rule and, when valid, the token and account to use."""
    return resolved_requests(spark, data_dir).select(
        "request_id", "status", "token", "account", "doc_id"
    )
