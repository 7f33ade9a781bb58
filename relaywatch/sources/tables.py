"""Declared schemas and loaders for the tables the jobs read.

Every table is read with an explicit schema, so a scan never infers types
and column pruning reaches the Parquet reader.  ``load`` returns rows as
stored; ``load_unique`` drops logged-twice copies using the table's
identifying key (rows equal in that key are exact copies, so deduplicating
on the key alone is both correct and a narrower shuffle than on all
columns).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLIENT_TYPE = _schema(("lib_version", _S), ("python", _S), ("platform", _S))

SCHEMAS: dict[str, T.StructType] = {
    "clusters": _schema(
        ("cluster_id", _S),
        ("account_id", _S),
        ("name", _S),
        ("cloud_region", _S),
        ("spark_version", _S),
        ("node_count", _I),
        ("created_at", _TS),
        ("deleted_at", _TS),
    ),
    "credential_docs": _schema(
        ("doc_id", _L),
        ("owner_id", _L),
        ("path", _S),
        ("modified_at", _TS),
        ("text", _S),
    ),
    "session_requests": _schema(
        ("request_id", _L),
        ("requested_at", _TS),
        ("owner_id", _L),
        ("app_id", _S),
        ("cluster_id", _S),
        ("profile", _S),
        ("token", _S),
        ("account", _S),
        ("host", _S),
        ("port", _I),
        ("scheme", _S),
        ("bind_address", _S),
        ("ping_interval", _D),
        ("use_java", _B),
        ("tags", T.ArrayType(_S, True)),
        ("client", CLIENT_TYPE),
        ("client_conf", _S),
    ),
    "tunnels": _schema(
        ("conn_id", _L),
        ("request_id", _L),
        ("opened_at", _TS),
        ("closed_at", _TS),
        ("mode", _S),
        ("listener", _S),
        ("peer", _S),
        ("ping_interval", _D),
        ("close_reason", _S),
        ("error", _S),
    ),
    "tunnel_frames": _schema(
        ("conn_id", _L),
        ("seq", _L),
        ("ts", _TS),
        ("direction", _S),
        ("n_bytes", _I),
        ("cluster_id", _S),
        ("arrived_at", _TS),
    ),
    "ping_reports": _schema(("report_id", _L), ("conn_id", _L), ("reported_at", _TS), ("ping_interval", _D)),
    "statements": _schema(
        ("stmt_id", _L),
        ("request_id", _L),
        ("submitted_at", _TS),
        ("kind", _S),
        ("sql_text", _S),
        ("args", _S),
        ("status", _S),
        ("rows_out", _L),
        ("duration_ms", _L),
        ("error", _S),
    ),
    "region": _schema(("r_regionkey", _I), ("r_name", _S)),
    "nation": _schema(("n_nationkey", _I), ("n_name", _S), ("n_regionkey", _I)),
    "customer": _schema(
        ("c_custkey", _L),
        ("c_name", _S),
        ("c_nationkey", _I),
        ("c_acctbal", _D),
        ("c_mktsegment", _S),
    ),
    "orders": _schema(
        ("o_orderkey", _L),
        ("o_custkey", _L),
        ("o_orderstatus", _S),
        ("o_totalprice", _D),
        ("o_orderdate", T.TimestampNTZType()),
        ("o_orderpriority", _S),
    ),
    "lineitem": _schema(
        ("l_orderkey", _L),
        ("l_partkey", _L),
        ("l_suppkey", _L),
        ("l_linenumber", _I),
        ("l_quantity", _D),
        ("l_extendedprice", _D),
        ("l_discount", _D),
        ("l_tax", _D),
        ("l_returnflag", _S),
        ("l_linestatus", _S),
        ("l_shipdate", T.TimestampNTZType()),
    ),
}

# Columns that identify a row; rows equal on them are logged copies.
ROW_KEYS: dict[str, list[str]] = {
    "credential_docs": ["doc_id"],
    "session_requests": ["request_id"],
    "tunnel_frames": ["conn_id", "seq"],
    "ping_reports": ["report_id"],
    "statements": ["stmt_id"],
    "tunnels": ["conn_id"],
    "clusters": ["cluster_id"],
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Rows of ``name`` as stored, read with the declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def unique_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop logged copies of ``name`` rows by the table's identifying key."""
    keys = ROW_KEYS.get(name)
    if keys is None:
        return df.distinct()
    if name in ("tunnels", "clusters"):
        # Keys are unique there already; nothing to shuffle.
        return df
    return df.dropDuplicates(keys)


def load_unique(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``name`` with logged copies removed.

    With ``columns``, only the key and those columns are read and copies are
    removed with ``distinct()``: every column is then a grouping key, which
    Spark runs as a hash aggregate with a map-side step (rows equal on the
    key are equal everywhere, so this is still one row per key).
    """
    if columns is None:
        return unique_rows(load(spark, data_dir, name), name)
    keys = ROW_KEYS.get(name, [])
    cols = keys + [c for c in columns if c not in keys]
    df = load(spark, data_dir, name).select(*cols)
    return df if name in ("tunnels", "clusters") else df.distinct()


def register_views(spark: SparkSession, data_dir: str, names: list[str]) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        load(spark, data_dir, name).createOrReplaceTempView(name)
