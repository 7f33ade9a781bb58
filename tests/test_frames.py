import pytest

from relaywatch.plans import frames as fr

from compare import assert_same

CASES = [
    (fr.distinct_frames, fr.DISTINCT_FRAMES_DUCKDB_SQL),
    (fr.traffic_rollup, fr.TRAFFIC_ROLLUP_DUCKDB_SQL),
    (fr.size_histogram, fr.SIZE_HISTOGRAM_DUCKDB_SQL),
    (fr.late_arrivals, fr.LATE_ARRIVALS_DUCKDB_SQL),
    (fr.traffic_by_mode, fr.TRAFFIC_BY_MODE_DUCKDB_SQL),
    (fr.traffic_by_platform, fr.TRAFFIC_BY_PLATFORM_DUCKDB_SQL),
    (fr.region_direction_grid, fr.REGION_DIRECTION_GRID_DUCKDB_SQL),
    (fr.hourly_calendar, fr.HOURLY_CALENDAR_DUCKDB_SQL),
    (fr.frame_columns, fr.FRAME_COLUMNS_DUCKDB_SQL),
    (fr.frame_neighbours, fr.NEIGHBOURS_DUCKDB_SQL),
    (fr.running_bytes, fr.RUNNING_BYTES_DUCKDB_SQL),
    (fr.cluster_ranks, fr.CLUSTER_RANKS_DUCKDB_SQL),
    (fr.sequence_gaps, fr.SEQ_GAPS_DUCKDB_SQL),
    (fr.shared_cluster_ids, fr.SHARED_CLUSTER_IDS_DUCKDB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_neighbours_of_a_long_log_use_more_tasks(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(fr, "TASK_FRAMES", 2000)
    found = fr.frame_neighbours(spark, sf_dir)
    assert found.rdd.getNumPartitions() >= spark.read.parquet(f"{sf_dir}/tunnel_frames.parquet").count() / 2000
    assert_same(found, sf_dir, fr.NEIGHBOURS_DUCKDB_SQL)


def test_approx_profile_within_bounds(spark, sf_dir):
    from compare import duckdb_rows

    got = {r.cluster_id: r for r in fr.approx_cluster_profile(spark, sf_dir).collect()}
    _, exact = duckdb_rows(sf_dir, """
        SELECT cluster_id, count(DISTINCT conn_id), count(*), list(n_bytes ORDER BY n_bytes)
        FROM tunnel_frames WHERE cluster_id IS NOT NULL GROUP BY cluster_id""")
    assert len(got) == len(exact)
    for cid, n_conn, n, values in exact:
        row = got[cid]
        assert abs(row.conns_est - n_conn) <= 0.05 * n_conn
        for p, v in ((0.5, row.p50_bytes), (0.95, row.p95_bytes)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cid, p, v)
