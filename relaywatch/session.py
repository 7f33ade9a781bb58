"""Where jobs keep the files they write.

Jobs that write tables, folders or stream checkpoints put them under the
shared folder the cluster names in ``spark.checkpoint.dir``, one fresh
sub-folder per run, so a lost executor can always re-read what an earlier
stage wrote and two runs never share files.

When the setting is missing and the session runs in local mode (driver and
executors on one machine, so a local folder is shared by all of them), a
folder of its own is created and set as the session's checkpoint folder.
On a cluster a missing setting is an error: a machine-local folder would
not be visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured(spark: SparkSession) -> str | None:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    base = _configured(spark)
    if not base:
        master = spark.conf.get("spark.master", "") or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can read and write"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="relaywatch-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/relaywatch/{job}-{uuid.uuid4().hex[:12]}"
