"""Erase everything that belongs to given users from all tables that hold it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.session import run_dir, shared_dir
from relaywatch.sources.tables import SCHEMAS, load, table_path

ERASED_ROWS_DUCKDB_SQL = """
WITH r AS (SELECT request_id FROM session_requests WHERE owner_id % 20 = 0),
t AS (SELECT conn_id FROM tunnels WHERE request_id IN (FROM r)),
n AS (SELECT 'credential_docs' AS table_name, coalesce(owner_id % 20 = 0, false) AS gone FROM credential_docs
      UNION ALL SELECT 'session_requests', coalesce(owner_id % 20 = 0, false) FROM session_requests
      UNION ALL SELECT 'tunnels', coalesce(request_id IN (FROM r), false) FROM tunnels
      UNION ALL SELECT 'statements', coalesce(request_id IN (FROM r), false) FROM statements
      UNION ALL SELECT 'ping_reports', coalesce(conn_id IN (FROM t), false) FROM ping_reports
      UNION ALL SELECT 'tunnel_frames', coalesce(conn_id IN (FROM t), false) FROM tunnel_frames)
SELECT table_name, count(*) FILTER (WHERE gone) AS n_removed, count(*) FILTER (WHERE NOT gone) AS n_kept FROM n GROUP BY table_name
"""


def erase_owners(spark: SparkSession, data_dir: str, erased: Column, folder: str) -> None:
    """Write copies of the tables in ``data_dir`` without the rows of ``erased`` owners to the new ``folder``.

    ``erased`` is a condition on ``owner_id``.  With an owner's requests go the
    tunnels and statements of these, and with the tunnels their frames and
    ping reports.  Rows whose request or tunnel is not in the tables stay.
    The tables themselves are only read, so a run that stopped midway can be
    repeated into another folder with the same result.
    """
    erased = F.coalesce(erased, F.lit(False))
    requests = load(spark, data_dir, "session_requests")
    gone_requests = requests.where(erased).select("request_id").distinct()
    tunnels = load(spark, data_dir, "tunnels")
    shared_dir(spark)
    gone_tunnels = tunnels.join(gone_requests, "request_id", "left_semi").select("conn_id").checkpoint()
    cleaned = {
        "credential_docs": load(spark, data_dir, "credential_docs").where(~erased),
        "session_requests": requests.where(~erased),
        "tunnels": tunnels.join(gone_requests, "request_id", "left_anti"),
        "statements": load(spark, data_dir, "statements").join(gone_requests, "request_id", "left_anti"),
        "ping_reports": load(spark, data_dir, "ping_reports").join(gone_tunnels, "conn_id", "left_anti"),
        "tunnel_frames": load(spark, data_dir, "tunnel_frames").join(gone_tunnels, "conn_id", "left_anti"),
    }
    for name, rows in cleaned.items():
        rows.select(*SCHEMAS[name].fieldNames()).write.parquet(table_path(folder, name))


def erasure_report(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """(table_name, n_removed, n_kept): rows of each table in ``data_dir`` missing from and left in its copy in ``folder``."""

    def counted(name: str) -> DataFrame:
        rows = load(spark, data_dir, name).select(F.lit(1).alias("stored"), F.lit(0).alias("kept"))
        rows = rows.unionByName(load(spark, folder, name).select(F.lit(0).alias("stored"), F.lit(1).alias("kept")))
        n_stored, n_kept = (F.coalesce(F.sum(column), F.lit(0)) for column in ("stored", "kept"))
        return rows.agg((n_stored - n_kept).alias("n_removed"), n_kept.alias("n_kept")).select(F.lit(name).alias("table_name"), "*")

    names = ["credential_docs", "session_requests", "tunnels", "ping_reports", "tunnel_frames", "statements"]
    return reduce(DataFrame.unionByName, map(counted, names))


def owner_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the users whose id is divisible by 20, as if they had asked for it, and count what went."""
    folder = run_dir(spark, "erasure")
    erase_owners(spark, data_dir, F.col("owner_id") % 20 == 0, folder)
    return erasure_report(spark, data_dir, folder)
