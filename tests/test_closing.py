"""Closed hours and late frames, read in one or many batches and in any order."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from relaywatch.sources.tables import SCHEMAS, load
from relaywatch.streaming import closing
from relaywatch.streaming.changelog import frame_stream


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_close(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(closing.hourly_close(spark, path), path, closing.HOURLY_CLOSE_DUCKDB_SQL)


@pytest.mark.parametrize("newest_first", [True, False])
def test_batches_and_a_repeated_delivery(spark, tiny_dir, tmp_path, newest_first):
    frames = load(spark, tiny_dir, "tunnel_frames")
    order = F.col("arrived_at").desc() if newest_first else F.col("arrived_at")
    frames.repartitionByRange(3, order).write.parquet(f"{tmp_path}/tunnel_frames.parquet")
    out = f"{tmp_path}/out"
    stream = frame_stream(spark, str(tmp_path), SCHEMAS["tunnel_frames"], files_per_trigger=1)
    closing.close_hours(stream, out)
    first = spark.read.parquet(f"{tmp_path}/tunnel_frames.parquet")
    first = first.where(F.input_file_name().contains("part-00000"))
    stored = Counter(closing.read_late(spark, out).collect())

    # The batch that held this file is delivered again.
    number = next(
        i for i in range(3)
        if spark.read.parquet(f"{out}/hours/batch={i}").agg(F.sum(F.col("n_frames") + F.col("n_late"))).first()[0] == first.count()
        and Counter(spark.read.parquet(f"{out}/late/batch={i}").collect())
        == Counter(first.where(closing.is_late(F.col("ts"), F.col("arrived_at"))).collect())
    )
    closing.write_batch(first, number, out)
    closing.close_hours(stream, out)
    assert_same(closing.read_hours(spark, out), tiny_dir, closing.HOURLY_CLOSE_DUCKDB_SQL)
    late = closing.read_late(spark, out)
    assert Counter(late.collect()) == stored
    assert late.count() + closing.read_hours(spark, out).agg(F.sum("n_frames")).first()[0] == frames.count()
