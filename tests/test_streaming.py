"""Streams over the frame log, compared with the same questions asked in batch."""

import datetime as dt
import os
import tempfile

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from relaywatch.streaming import frames as sf
from relaywatch.streaming.changelog import frame_stream, run_append
from relaywatch.streaming.runs import collect_runs, read_runs


def test_file_sink_restart(spark, sf_dir):
    assert_same(sf.ingest_frames(spark, sf_dir), sf_dir, "SELECT * FROM tunnel_frames")


def test_tumbling(spark, sf_dir):
    assert_same(sf.hourly_cluster_traffic(spark, sf_dir), sf_dir, sf.HOURLY_TRAFFIC_DUCKDB_SQL)


def test_sliding(spark, sf_dir):
    assert_same(sf.sliding_cluster_traffic(spark, sf_dir), sf_dir, sf.SLIDING_TRAFFIC_DUCKDB_SQL)


def test_stream_static_join(spark, sf_dir):
    assert_same(sf.regional_hourly_traffic(spark, sf_dir), sf_dir, sf.REGIONAL_TRAFFIC_DUCKDB_SQL)


def test_dedup(spark, sf_dir):
    assert_same(sf.deduplicated_frames(spark, sf_dir), sf_dir, "SELECT DISTINCT * FROM tunnel_frames")


def test_sessions(spark, sf_dir):
    assert_same(sf.activity_sessions(spark, sf_dir), sf_dir, sf.SESSIONS_DUCKDB_SQL)


def test_idle_runs(spark, sf_dir):
    assert_same(sf.idle_run_summaries(spark, sf_dir), sf_dir, sf.IDLE_RUNS_DUCKDB_SQL)


def _stage(spark, batches):
    # Made-up frames staged as one file per batch, with increasing file times.
    src = tempfile.mkdtemp(prefix="relaywatch-late-")
    for i, times in enumerate(batches):
        rows = [(1, j, dt.datetime(2026, 3, 2, h, m), "up", 1, "c", dt.datetime(2026, 3, 2, h, m))
                for j, (h, m) in enumerate(times)]
        df = spark.createDataFrame(rows, sf.FRAME_SCHEMA)
        out = os.path.join(src, f"b{i}")
        df.coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        target = os.path.join(src, f"batch{i}.parquet")
        os.rename(os.path.join(out, part), target)
        os.utime(target, (1_000_000 + i * 10, 1_000_000 + i * 10))
    return src


def test_late_data_dropped_behind_watermark(spark):
    cases = [
        ([[(0, 10), (5, 0)], [(0, 20)], [(9, 0)]], {0: 2, 5: 1}),
        ([[(0, 10), (5, 0)], [(5, 30)], [(0, 20)], [(9, 0)]], {0: 1, 5: 2}),
    ]
    for batches, want in cases:
        src = _stage(spark, batches)
        out = tempfile.mkdtemp(prefix="relaywatch-late-out-")
        stream = (
            frame_stream(spark, src, sf.FRAME_SCHEMA, glob="batch*.parquet", files_per_trigger=1)
            .withWatermark("ts", "1 hour")
            .groupBy(F.window("ts", "1 hour").alias("w"))
            .count()
            .select(F.hour("w.start").alias("h"), "count")
        )
        run_append(stream, f"{out}/sink", f"{out}/ckpt")
        got = {r.h: r["count"] for r in spark.read.parquet(f"{out}/sink").collect()}
        assert got == want


def test_late_frame_bridges_two_runs(spark):
    # Batches: two runs 40 minutes apart, then a late frame between them, then a far frame.
    src = _stage(spark, [[(0, 0), (0, 40)], [(0, 20)], [(2, 0)], [(1, 10)]])
    events = frame_stream(spark, src, sf.FRAME_SCHEMA, glob="batch*.parquet", files_per_trigger=1)
    events = events.select(F.col("conn_id").alias("key"), "ts", F.col("n_bytes").alias("m1"), F.lit(0).alias("m2"))
    folder = tempfile.mkdtemp(prefix="relaywatch-runs-")
    collect_runs(events, 1800, folder)
    collect_runs(events, 1800, folder)
    runs = sorted((r.start, r.end, r.n, r.m1) for r in read_runs(spark, folder, 1800).collect())
    base = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    minute = 60_000_000
    assert runs == [(base, base + 70 * minute, 4, 4), (base + 120 * minute, base + 120 * minute, 1, 1)]


@pytest.mark.parametrize("newest_first", [True, False])
def test_one_file_a_batch_in_any_order(spark, tiny_dir, tmp_path, monkeypatch, newest_first):
    """Three files, a batch each, give the answers of the whole log, and a repeated batch adds nothing."""
    frames = spark.read.parquet(f"{tiny_dir}/tunnel_frames.parquet")
    order = F.col("arrived_at").desc() if newest_first else F.col("arrived_at")
    frames.repartitionByRange(3, order, "seq").write.parquet(f"{tmp_path}/tunnel_frames.parquet")
    monkeypatch.setattr(sf, "_frames", lambda spark, path: frame_stream(spark, path, sf.FRAME_SCHEMA, files_per_trigger=1))
    assert_same(sf.activity_sessions(spark, str(tmp_path)), tiny_dir, sf.SESSIONS_DUCKDB_SQL)
    assert_same(sf.idle_run_summaries(spark, str(tmp_path)), tiny_dir, sf.IDLE_RUNS_DUCKDB_SQL)
    out = f"{tmp_path}/out"
    distinct = "SELECT DISTINCT * FROM tunnel_frames"
    assert_same(sf.deduplicate(sf._frames(spark, str(tmp_path)), out), tiny_dir, distinct)
    last = spark.read.parquet(f"{out}/frames/batch=2").select(frames.columns)
    sf.append_new_frames(last.union(frames.limit(50)), 2, out)
    assert_same(sf.deduplicate(sf._frames(spark, str(tmp_path)), out), tiny_dir, distinct)


def test_ingest_stops_with_input_left(spark, tiny_dir, tmp_path):
    frames = spark.read.parquet(f"{tiny_dir}/tunnel_frames.parquet")
    frames.repartition(3).write.parquet(f"{tmp_path}/tunnel_frames.parquet")
    stream = frame_stream(spark, str(tmp_path), sf.FRAME_SCHEMA, files_per_trigger=1)
    sf.ingest_one_batch(stream, f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
    assert 0 < spark.read.parquet(f"{tmp_path}/sink").count() < frames.count()
    run_append(stream, f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
    assert_same(spark.read.parquet(f"{tmp_path}/sink").select(frames.columns), tiny_dir, "SELECT * FROM tunnel_frames")


def test_streams_read_a_folder_of_files_in_any_order(spark, sf_dir, tmp_path):
    """A frame log kept as a folder, newest frames in the first file, loses no frame."""
    frames = spark.read.parquet(f"{sf_dir}/tunnel_frames.parquet")
    frames.repartitionByRange(3, F.col("arrived_at").desc()).write.parquet(f"{tmp_path}/tunnel_frames.parquet")
    expected = frames.where("cluster_id IS NOT NULL").count()
    assert sf.hourly_cluster_traffic(spark, str(tmp_path)).agg(F.sum("n_frames")).first()[0] == expected
    assert sf.deduplicated_frames(spark, str(tmp_path)).count() == frames.distinct().count()
    assert sf.ingest_frames(spark, str(tmp_path)).count() == frames.count()
