"""Jobs built around user functions: scalar, vectorized, aggregate, grouped,
batch-wise and table functions.

Each job feeds its Python function only the columns it needs (projected
before the Python boundary, so the scan is pruned too) and moves data over
Arrow.  Grouped functions run per connection, a group bounded by one
connection's life.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaywatch.functions import udfs
from relaywatch.functions.sqltext import normalise_sql
from relaywatch.plans.frames import connection_partitions, frames_by_connection, shuffle_partitions, unique_frames
from relaywatch.sources.tables import load, load_unique

MASK_FUNCTION_NAME = "mask_token"

mask_token_udf = F.udf(udfs.mask_token, T.StringType(), useArrow=True)


def register_mask_function(spark: SparkSession) -> None:
    """Make ``mask_token(text)`` callable by name from SQL."""
    spark.udf.register(MASK_FUNCTION_NAME, mask_token_udf)


def masked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit request tokens masked to their last four characters by a user function."""
    register_mask_function(spark)
    return (
        load_unique(spark, data_dir, "session_requests")
        .where(F.col("token").isNotNull())
        .select("request_id", mask_token_udf("token").alias("masked"))
    )


def masked_tokens_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same masking through the registered SQL function."""
    register_mask_function(spark)
    load_unique(spark, data_dir, "session_requests").select("request_id", "token").createOrReplaceTempView(
        "request_tokens"
    )
    return spark.sql(
        f"SELECT request_id, {MASK_FUNCTION_NAME}(token) AS masked FROM request_tokens WHERE token IS NOT NULL"
    )


MASKED_TOKENS_DUCKDB_SQL = """
SELECT request_id,
       CASE WHEN length(token) >= 8 THEN repeat('*', length(token) - 4) || right(token, 4)
            ELSE repeat('*', length(token)) END AS masked
FROM (SELECT DISTINCT request_id, token FROM session_requests) WHERE token IS NOT NULL
"""


@F.pandas_udf(T.StringType())
def size_class_udf(n_bytes: pd.Series) -> pd.Series:
    return udfs.size_class(n_bytes)


SIZE_CLASSES_DUCKDB_SQL = """
SELECT DISTINCT conn_id, seq,
       CASE WHEN n_bytes = 0 THEN 'empty' WHEN n_bytes < 1024 THEN 'small'
            WHEN n_bytes < 16384 THEN 'medium' WHEN n_bytes < 65536 THEN 'large' ELSE 'full' END
         AS size_class
FROM tunnel_frames
"""


def size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frame classified by size with a vectorized (pandas) function."""
    return unique_frames(spark, data_dir, ["n_bytes"]).select(
        "conn_id", "seq", size_class_udf("n_bytes").alias("size_class")
    )


@F.pandas_udf(T.DoubleType())
def median_udf(values: pd.Series) -> float:
    return udfs.exact_median(values)


@F.pandas_udf(T.LongType())
def count_udf(values: pd.Series) -> int:
    return len(values)


DOWN_MEDIANS_DUCKDB_SQL = """
SELECT conn_id, count(*) AS n_down, quantile_cont(n_bytes, 0.5) AS median_down
FROM (SELECT DISTINCT * FROM tunnel_frames) WHERE direction = 'down' GROUP BY conn_id
"""


def down_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection, the exact median size of server-to-client frames (pandas aggregate).

    A pandas aggregate has no partial step, so it runs after the frames are
    already partitioned by connection; each group is one connection.
    """
    down = frames_by_connection(
        spark, data_dir, ["direction", "n_bytes"], partitions=shuffle_partitions(spark)
    ).where(F.col("direction") == "down")
    return down.groupBy("conn_id").agg(
        count_udf("n_bytes").alias("n_down"), median_udf("n_bytes").alias("median_down")
    )


TUNNEL_CHECK_SCHEMA = "conn_id bigint, n_frames bigint, n_outside bigint, last_seq bigint"

TUNNEL_CHECK_DUCKDB_SQL = """
WITH f AS (SELECT DISTINCT conn_id, seq, ts FROM tunnel_frames)
SELECT t.conn_id, count(f.seq) AS n_frames,
       count(f.seq) FILTER (WHERE (t.closed_at IS NOT NULL AND t.closed_at < t.opened_at)
                               OR f.ts < t.opened_at
                               OR (t.closed_at IS NOT NULL AND f.ts > t.closed_at)) AS n_outside,
       max(f.seq) AS last_seq
FROM tunnels t LEFT JOIN f USING (conn_id) GROUP BY t.conn_id
"""


def tunnel_frame_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tunnel checked against its own frames, cogrouped by connection.

    Both sides are hash-partitioned on ``conn_id`` into equally many partitions,
    at least the session's shuffle partition count, so the cogroup needs no
    further exchange and the Python stage keeps its parallelism.  The per-group function works on Arrow
    tables, which avoids a pandas conversion for each small group.
    """
    n = connection_partitions(load(spark, data_dir, "tunnel_frames"), shuffle_partitions(spark))
    tunnels = load(spark, data_dir, "tunnels").select("conn_id", "opened_at", "closed_at").repartition(n, "conn_id")
    frames = frames_by_connection(spark, data_dir, ["ts"], partitions=n)
    return (
        tunnels.groupBy("conn_id")
        .cogroup(frames.groupBy("conn_id"))
        .applyInArrow(udfs.check_tunnel_frames, TUNNEL_CHECK_SCHEMA)
    )


def normalised_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement texts normalised batch by batch with ``mapInPandas``."""
    stmts = load_unique(spark, data_dir, "statements").where(F.col("sql_text").isNotNull())
    return stmts.select("stmt_id", "sql_text").mapInPandas(
        udfs.normalise_sql_batches, "stmt_id bigint, norm string"
    )


def normalised_statements_builtin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same normalisation with built-in regex expressions."""
    stmts = load_unique(spark, data_dir, "statements").where(F.col("sql_text").isNotNull())
    return stmts.select("stmt_id", normalise_sql(F.col("sql_text")).alias("norm"))


LINE_KINDS_FUNCTION_NAME = "credential_lines"

credential_lines_udtf = F.udtf(
    udfs.CredentialLines,
    returnType="doc_id bigint, line_no int, kind string, n_chars int",
)


def credential_line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each credential file expanded into classified lines by a table function in SQL."""
    spark.udtf.register(LINE_KINDS_FUNCTION_NAME, credential_lines_udtf)
    load_unique(spark, data_dir, "credential_docs").where(F.col("text").isNotNull()).select(
        "doc_id", "text"
    ).createOrReplaceTempView("credential_texts")
    return spark.sql(
        f"SELECT l.doc_id, l.line_no, l.kind, l.n_chars "
        f"FROM credential_texts, LATERAL {LINE_KINDS_FUNCTION_NAME}(doc_id, text) l"
    )


def statement_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query shapes by normalised text: counts, errors, mean duration and an example.

    Normalisation is built-in (JVM regexes), and every aggregate here has a
    partial step, so the most repeated shape is combined map-side.
    """
    stmts = load_unique(spark, data_dir, "statements").where(F.col("sql_text").isNotNull())
    normed = stmts.select(
        "stmt_id", "status", "duration_ms", normalise_sql(F.col("sql_text")).alias("norm")
    ).withColumn("fingerprint", F.sha2("norm", 256))
    return normed.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count(F.when(F.col("status") == "error", 1)).alias("n_errors"),
        F.avg("duration_ms").alias("mean_ms"),
        F.min("stmt_id").alias("example_stmt_id"),
        F.min_by("norm", "stmt_id").alias("example_norm"),
    )
