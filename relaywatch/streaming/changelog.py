"""Running a streaming query to completion and reading its result.

Aggregations whose rows change as data arrives run in update mode into a
changelog: each micro-batch's changed rows are written to their own
``batch=<id>`` folder with overwrite, so a batch replayed after a failure
rewrites the same folder instead of adding copies.  The current result is,
per key, the row from the latest batch.  Appending queries use the file sink, whose commit log makes
output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaywatch.session import run_dir


def frame_stream(spark: SparkSession, source_dir: str, schema, glob: str = "tunnel_frames.parquet*",
                 files_per_trigger: int | None = None) -> DataFrame:
    """The frame log, one Parquet file or a folder of them, read as a stream with a declared schema.

    A micro-batch takes all files that are there, or ``files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source_dir}/{glob}")


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{sink}/batch={batch_id}"
        )

    return write


def run_changelog(stream: DataFrame, folder: str) -> None:
    """Run ``stream`` in update mode until its input is consumed, into ``folder``."""
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(f"{folder}/changes"))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_changelog(spark: SparkSession, folder: str, schema, keys: list[str]) -> DataFrame:
    """Current rows of a changelog: the latest row per key."""
    cols = [f.name for f in schema.fields]
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    changes = spark.read.schema(with_batch).parquet(f"{folder}/changes")
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in cols if c not in keys]), "batch").alias("_row")
    )
    return latest.select(*keys, "_row.*")


def run_to_table(spark: SparkSession, stream: DataFrame, job: str, keys: list[str]) -> DataFrame:
    """Run an updating stream to completion and return its current result."""
    folder = run_dir(spark, job)
    run_changelog(stream, folder)
    return read_changelog(spark, folder, stream.schema, keys)


def run_append(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Run an appending stream until its input is consumed, into a Parquet file sink."""
    query = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
