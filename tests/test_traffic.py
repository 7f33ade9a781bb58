"""Stored sketches, day folders and clustered files of the frame log."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from glob import glob

import pyarrow.parquet as pq
import pytest
from compare import assert_same, duckdb_rows

from relaywatch.plans import traffic
from relaywatch.sources.tables import load

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_connections_of_any_span_from_stored_days(spark, data_root, folder, tmp_path):
    path, stored = f"{data_root}/{folder}", f"{tmp_path}/daily"
    frames = load(spark, path, "tunnel_frames")
    # The log arrives in two parts, the second with one day again, now whole.
    cut = "timestamp'2026-03-20 12:00:00'"
    traffic.store_daily_connections(frames.where(f"ts < {cut}"), stored)
    traffic.store_daily_connections(frames.where("ts >= timestamp'2026-03-20 00:00:00'"), stored)
    for first, last in (("2026-03-16", "2026-04-12"), ("2026-03-20", "2026-03-20"), ("2000-01-01", "2100-01-01")):
        got = traffic.connections_between(spark, stored, first, last)
        assert all("/daily/day=" in file for file in got.inputFiles())
        _, rows = duckdb_rows(path, f"""
            SELECT cluster_id, count(DISTINCT CAST(ts AS DATE)), count(DISTINCT conn_id) FROM tunnel_frames
            WHERE cluster_id IS NOT NULL AND CAST(ts AS DATE) BETWEEN '{first}' AND '{last}' GROUP BY ALL""")
        exact = {cluster: (days, conns) for cluster, days, conns in rows}
        found = {row.cluster_id: (row.n_days, row.conns_est) for row in got.collect()}
        assert found.keys() == exact.keys()
        for cluster, (days, conns) in exact.items():
            assert found[cluster][0] == days and abs(found[cluster][1] - conns) <= 0.05 * conns


@FOLDERS
def test_error_day_traffic(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(traffic.error_day_traffic(spark, path), path, traffic.ERROR_DAYS_DUCKDB_SQL)


def test_only_folders_of_failing_days_are_read(spark, sf_dir, tmp_path):
    traffic.write_frames_by_day(load(spark, sf_dir, "tunnel_frames"), f"{tmp_path}/days")
    wanted = spark.createDataFrame([(dt.date(2026, 3, 10),)], "day date")
    one_day = traffic.failing_days(spark, sf_dir).join(wanted, "day").select("cluster_id", "day", "n_errors", "first_error_at")
    found = traffic.traffic_around_errors(spark, f"{tmp_path}/days", one_day)
    rows = found.collect()
    assert rows
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
    # With every other day's folder gone the answer stays the same.
    kept = spark.read.parquet(f"{tmp_path}/days").where("day = date'2026-03-10'")
    kept.write.partitionBy("day").parquet(f"{tmp_path}/one")
    assert sorted(rows) == sorted(traffic.traffic_around_errors(spark, f"{tmp_path}/one", one_day).collect())


def test_clustered_files(spark, sf_dir, tmp_path):
    frames = load(spark, sf_dir, "tunnel_frames")
    traffic.write_clustered(frames, f"{tmp_path}/log")
    files = [pq.read_table(path).to_pandas() for path in glob(f"{tmp_path}/log/*.parquet")]
    assert len(files) == 64
    back = spark.read.parquet(f"{tmp_path}/log")
    assert back.columns == frames.columns
    assert Counter(back.collect()) == Counter(frames.collect())

    total = sum(map(len, files))
    for column in ("ts", "cluster_id"):
        values = [file[column].dropna().dt.floor("D") if column == "ts" else file[column].dropna() for file in files]
        present = set().union(*map(set, values))
        ends = [(v.min(), v.max(), len(file)) for v, file in zip(values, files) if len(v)]
        matching = [sum(n for low, high, n in ends if low <= value <= high) for value in present]
        assert sum(matching) / len(matching) < total / 2


def test_clustered_rewrite_of_odd_rows(spark, data_root):
    frames = load(spark, f"{data_root}/odd", "tunnel_frames")
    assert Counter(traffic.clustered_frame_log(spark, f"{data_root}/odd", 5).collect()) == Counter(frames.collect())
