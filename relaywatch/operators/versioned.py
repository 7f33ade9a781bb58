"""A keyed table kept as committed versions in a folder, for upserts without a
table format.

Layout under ``folder``::

    data/version=<n>/...     the full table as of version n (Parquet)
    commits/version=<n>/...  one row: n, written once the data is complete

A new version is written completely, then its commit row.  Readers take the
newest committed version, so a load stopped midway is invisible, and the
next load rewrites that uncommitted version number from scratch.  A
committed version is never written again.
Each version is a full copy: this suits small curated tables (profiles,
admitted sessions); old versions are left for the owner of the folder to
expire.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


_VERSION_IN_PATH = re.compile(r"/version=(\d+)/")


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def _latest_commit(spark: SparkSession, folder: str) -> int:
    """Newest committed version, from the commit folders' file listing (no job runs)."""
    try:
        files = spark.read.schema(COMMIT_SCHEMA).parquet(f"{folder}/commits").inputFiles()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return 0
    versions = [int(m.group(1)) for m in (_VERSION_IN_PATH.search(f) for f in files) if m]
    return max(versions, default=0)


def current_version(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[int, DataFrame | None]:
    """``(version, rows)`` of the newest committed version; ``(0, None)`` when none."""
    version = _latest_commit(spark, folder)
    if version == 0:
        return 0, None
    return version, spark.read.schema(schema).parquet(f"{folder}/data/version={version}")


def read_current(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The newest complete version, or an empty table of ``schema``."""
    _, df = current_version(spark, folder, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def commit_version(spark: SparkSession, folder: str, version: int, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as ``version`` (replacing any partial attempt), then commit it."""
    path = f"{folder}/data/version={version}"
    rows.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(version,)], COMMIT_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/commits/version={version}"
    )
    return spark.read.schema(rows.schema).parquet(path)


def upsert_by_key(
    spark: SparkSession, folder: str, updates: DataFrame, key: list[str], replaced: DataFrame | None = None
) -> DataFrame:
    """Replace or insert rows of ``updates`` by ``key``; other keys keep their rows.

    Keys in ``replaced`` lose their rows too, also when ``updates`` holds no new ones.
    """
    replaced = updates if replaced is None else replaced
    version, current = current_version(spark, folder, updates.schema)
    merged = updates if current is None else current.join(replaced.select(*key), key, "left_anti").unionByName(updates)
    return commit_version(spark, folder, version + 1, merged)
