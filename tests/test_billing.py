"""Shared costs, usage issued date by date, erased users, unusual days and tables used together."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import _rows, assert_same
from pyspark.sql import functions as F

from relaywatch.plans import billing, erasure, lineage, traffic, usage
from relaywatch.sources.tables import SCHEMAS, load

JOBS = {
    "cost_share": (usage.owner_cost_share, usage.COST_SHARE_DUCKDB_SQL),
    "corrections": (billing.usage_corrections, billing.USAGE_ISSUES_DUCKDB_SQL),
    "erasure": (erasure.owner_erasure, erasure.ERASED_ROWS_DUCKDB_SQL),
    "unusual_days": (traffic.unusual_traffic_days, traffic.UNUSUAL_DAYS_DUCKDB_SQL),
    "used_together": (lineage.tables_used_together, lineage.USED_TOGETHER_DUCKDB_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_matches_duckdb(spark, data_root, folder, job):
    run, sql = JOBS[job]
    path = f"{data_root}/{folder}"
    assert_same(run(spark, path), path, sql)


def test_shares_add_up_to_the_cost_of_the_cluster(spark, sf_dir):
    shares = usage.owner_cost_share(spark, sf_dir).groupBy("cluster_id").agg(F.sum("node_hours").alias("shared"))
    totals = usage.cluster_node_hours(spark, sf_dir).groupBy("cluster_id").agg(F.sum("node_hours").alias("total"))
    both = shares.join(totals, "cluster_id", "full").collect()
    assert both and all(row.shared == pytest.approx(row.total, rel=1e-9) for row in both)


def test_a_date_issued_again_or_too_late_changes_nothing(spark, tmp_path):
    # Made-up usage: the first day is corrected on the second.
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    rows = [(first, "a", first, 2, 10), (second, "a", first, 1, 0), (second, "a", second, 1, 7)]
    columns = "issued_on date, cluster_id string, day date, n_frames bigint, bytes_added bigint"
    days, ledger = spark.createDataFrame(rows, columns), str(tmp_path / "ledger")
    assert billing.read_issues(spark, ledger).count() == 0
    assert billing.issue_usage(spark, ledger, days, first)
    # An issue that stopped midway leaves rows that were never committed.
    number = (second - dt.date(1970, 1, 1)).days
    days.write.parquet(f"{ledger}/data/version={number}")
    assert billing.read_issues(spark, ledger).count() == 1
    assert billing.issue_usage(spark, ledger, days, second)
    issued = sorted(tuple(row) for row in billing.read_issues(spark, ledger).collect())
    assert issued == [("a", first, first, 1, 2, 10, 10), ("a", first, second, 2, 1, 0, 10), ("a", second, second, 1, 1, 7, 7)]
    assert not billing.issue_usage(spark, ledger, days, first) and not billing.issue_usage(spark, ledger, days, second)
    assert sorted(tuple(row) for row in billing.read_issues(spark, ledger).collect()) == issued


def test_erasing_again_removes_nothing_and_gives_the_same_copies(spark, tiny_dir, tmp_path):
    erased = F.col("owner_id") % 20 == 0
    for source, copy in ((tiny_dir, "one"), (tiny_dir, "two"), (f"{tmp_path}/one", "three")):
        erasure.erase_owners(spark, source, erased, f"{tmp_path}/{copy}")
    assert sum(row.n_removed for row in erasure.erasure_report(spark, tiny_dir, f"{tmp_path}/one").collect()) > 0
    assert all(row.n_removed == 0 for row in erasure.erasure_report(spark, f"{tmp_path}/one", f"{tmp_path}/three").collect())
    for name in ("tunnels", "tunnel_frames", "statements"):
        copies = [_rows(load(spark, f"{tmp_path}/{copy}", name).collect()) for copy in ("one", "two", "three")]
        assert copies[0] == copies[1] == copies[2]


def test_unusual_days_are_judged_by_the_days_before_them(spark):
    # Made-up traffic around 100 bytes a day, with one burst and one silent day.
    start = dt.date(2026, 1, 1)
    sizes = [100 + n % 3 for n in range(40)]
    sizes[5], sizes[30], sizes[35] = 9_000, 5_000, 0
    rows = [("a", start + dt.timedelta(n), size) for n, size in enumerate(sizes)]
    rows += [("steady", start + dt.timedelta(n), 5 if n < 39 else 500) for n in range(40)]
    found = traffic.unusual_days(spark.createDataFrame(rows, "cluster_id string, day date, bytes bigint")).collect()
    assert {(row.cluster_id, (row.day - start).days) for row in found} == {("a", 30), ("a", 35)}


def test_jobs_on_empty_tables(spark, tmp_path):
    for name in ("clusters", "credential_docs", "session_requests", "tunnels", "ping_reports", "tunnel_frames", "statements"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {job: run(spark, str(tmp_path)).count() for job, (run, _) in JOBS.items()}
    assert counts == dict.fromkeys(JOBS, 0) | {"erasure": 6}
