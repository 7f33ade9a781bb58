from collections import Counter

from relaywatch.plans import frames
from relaywatch.plans import overview as ov

from compare import assert_same, duckdb_rows


def test_outcome_crosstab(spark, sf_dir):
    assert_same(ov.outcome_crosstab(spark, sf_dir), sf_dir, ov.OUTCOME_CROSSTAB_DUCKDB_SQL)


def test_outcome_crosstab_counts_every_status(spark, sf_dir, tmp_path):
    """With made-up statuses and some missing ones."""
    stmts = spark.read.parquet(f"{sf_dir}/statements.parquet")
    changed = stmts.selectExpr("* except (status)", "CASE WHEN rows_out % 5 = 0 THEN 'queued' WHEN rows_out % 5 > 1 THEN status END AS status")
    changed.write.parquet(f"{tmp_path}/statements.parquet")
    rows = ov.outcome_crosstab(spark, str(tmp_path)).collect()
    assert sum(r.other for r in rows) > 0
    assert sum(sum(r[1:]) for r in rows) == changed.distinct().count()


def test_connection_bookends(spark, sf_dir):
    assert_same(ov.connection_bookends(spark, sf_dir), sf_dir, ov.CONNECTION_BOOKENDS_DUCKDB_SQL)


def test_connection_bookends_of_a_long_log_use_more_tasks(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(frames, "TASK_FRAMES", 2000)
    ends = ov.connection_bookends(spark, sf_dir)
    assert ends.rdd.getNumPartitions() >= spark.read.parquet(f"{sf_dir}/tunnel_frames.parquet").count() / 2000
    assert_same(ends, sf_dir, ov.CONNECTION_BOOKENDS_DUCKDB_SQL)


def test_measure_summary(spark, sf_dir):
    rows = {r.summary: r for r in ov.measure_summary(spark, sf_dir).collect()}
    _, exact = duckdb_rows(sf_dir, "SELECT count(duration_ms), min(duration_ms), max(duration_ms), avg(duration_ms) FROM (SELECT DISTINCT * FROM statements)")
    n, lo, hi, mean = exact[0]
    assert int(rows["count"].duration_ms) == n
    assert int(rows["min"].duration_ms) == lo and int(rows["max"].duration_ms) == hi
    assert abs(float(rows["mean"].duration_ms) - mean) < 1e-6 * max(1, mean)
    assert lo <= float(rows["25%"].duration_ms) <= float(rows["50%"].duration_ms) <= float(rows["75%"].duration_ms) <= hi


def test_frequent_tags(spark, sf_dir):
    _, rows = duckdb_rows(sf_dir, "SELECT unnest(tags) FROM (SELECT DISTINCT request_id, tags FROM session_requests)")
    counts = Counter(r[0] for r in rows)
    total = len(rows)
    frequent = {t for t, c in counts.items() if c >= 0.05 * total}
    got = {r.tag for r in ov.frequent_tags(spark, sf_dir).collect()}
    assert frequent and frequent == got


def test_review_sample_is_stratified(spark, sf_dir):
    a = ov.tunnel_review_sample(spark, sf_dir).collect()
    b = ov.tunnel_review_sample(spark, sf_dir).collect()
    assert sorted(a) == sorted(b)
    by_mode = Counter(r.mode for r in a)
    _, total = duckdb_rows(sf_dir, "SELECT mode, count(*) FROM tunnels GROUP BY mode")
    for mode, n in total:
        share = by_mode.get(mode, 0) / n
        assert abs(share - ov.REVIEW_FRACTIONS[mode]) < 4 * (ov.REVIEW_FRACTIONS[mode] / n) ** 0.5 + 0.01
