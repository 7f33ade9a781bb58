"""Statement traffic, request rates, places by duration and failing connections."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from relaywatch.operators.islands import islands
from relaywatch.operators.ranges import sums_between
from relaywatch.operators.recent import over_recent
from relaywatch.operators.running import running_totals
from relaywatch.plans import load

START = dt.datetime(2026, 3, 2)
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def moment(seconds: int) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("bucket_seconds", [7, 86_400])
def test_sums_between(spark, bucket_seconds):
    pick = random.Random(4)
    events = [(pick.choice([1, 1, 1, 2]), moment(pick.randrange(60)), pick.choice([1, 5, None])) for _ in range(150)]
    events += [(None, moment(5), 1), (1, None, 1)]
    intervals = [(i, pick.choice([1, 2, 3]), moment(pick.randrange(60)), moment(pick.randrange(60))) for i in range(80)]
    intervals += [(100, 1, None, moment(9)), (101, 1, moment(9), None), (102, None, moment(0), moment(60))]
    got = sums_between(
        spark.createDataFrame(events, "k long, t timestamp, v int"),
        spark.createDataFrame(intervals, "id long, k long, a timestamp, b timestamp"),
        "k", "t", "a", "b", "id", ["v"], bucket_seconds,
    )
    want = {
        i: None if a is None or b is None else sum(v or 0 for key, t, v in events if key and key == k and t and a <= t <= b)
        for i, k, a, b in intervals
    }
    assert dict(map(tuple, got.collect())) == want


@pytest.mark.parametrize("bucket_seconds", [3, 20, 86_400])
def test_over_recent(spark, bucket_seconds):
    pick = random.Random(6)
    rows = [(i, pick.choice(["a", "a", "b", None]), moment(pick.randrange(90))) for i in range(120)]
    frame = spark.createDataFrame([*rows, (999, "a", None)], "id long, k string, t timestamp")
    got = over_recent(frame, ["k"], "t", 10, {"n": F.count(F.lit(1)), "least": F.min("id")}, bucket_seconds)
    want = set()
    for i, k, t in rows:
        near = [j for j, other, u in rows if other == k and t - dt.timedelta(seconds=10) <= u <= t]
        want.add((i, k, t, len(near), min(near)))
    assert set(map(tuple, got.collect())) == want


@pytest.mark.parametrize("bucket_seconds", [5, 16, 86_400])
def test_islands(spark, bucket_seconds):
    pick = random.Random(9)
    events = sorted((pick.choice("aab"), pick.randrange(200)) for _ in range(90))
    want, last = [], None
    for key, at in events:
        if last and last[0] == key and at - last[1] <= 4:
            want[-1][2:] = [at, want[-1][3] + 1]
        else:
            want.append([key, at, at, 1])
        last = key, at
    rows = [(key, at * 1_000_000, at * 1_000_000, 1) for key, at in events]
    found = islands(spark.createDataFrame(rows, "k string, start long, end long, n long"), ["k"], 4, {"n": F.sum("n")}, bucket_seconds)
    assert sorted([row.k, row.start // 1_000_000, row.end // 1_000_000, row.n] for row in found.collect()) == want


def test_running_totals(spark):
    rows = [(i * 7 % 101, i % 5) for i in range(101)]
    got = running_totals(spark.createDataFrame(rows, "place long, n long"), "place", "n").collect()
    total = sum(n for _, n in rows)
    assert {tuple(row) for row in got} == {(p, n, sum(m for q, m in rows if q < p), total) for p, n in rows}
    assert running_totals(spark.createDataFrame([], "place long, n long"), "place", "n").count() == 0


@FOLDERS
def test_statement_traffic(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(load.statement_traffic(spark, path), path, load.STATEMENT_TRAFFIC_DUCKDB_SQL)


def test_statement_traffic_pairs_no_statement_with_frames(spark, tiny_dir):
    plan = load.statement_traffic(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert joins and not any("submitted_at" in line or " <= " in line for line in joins)


@FOLDERS
def test_request_rate_breaches(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(load.request_rate_breaches(spark, path), path, load.REQUEST_RATE_BREACHES_DUCKDB_SQL)


@FOLDERS
def test_duration_places(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(load.duration_places(spark, path), path, load.DURATION_PLACE_DUCKDB_SQL)


@FOLDERS
def test_flapping_sessions(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(load.flapping_sessions(spark, path), path, load.FLAPPING_SESSIONS_DUCKDB_SQL)


def test_relapses_of_overlapping_and_tied_connections(spark):
    # Made-up connections of three sessions: (request, opened, closed, reason).
    made_up = [
        (1, 0, 100, "error"), (1, 100, 100, "error"), (1, 50, 650, "error"), (1, 100, 700, "error"), (1, 100, 701, "error"),
        (2, 5, 5, "error"), (2, 5, 5, "client_closed"), (2, 9, 4, "error"), (3, 5, 5, "error"), (3, 5, 5, "error"),
    ]
    rows = [(i, r, moment(a), moment(b), reason) for i, (r, a, b, reason) in enumerate(made_up)]
    frame = spark.createDataFrame(rows, "conn_id long, request_id long, opened_at timestamp, closed_at timestamp, close_reason string")
    failed = [(i, r, a, b) for i, (r, a, b, reason) in enumerate(made_up) if reason == "error"]
    want = {}
    for i, r, a, b in failed:
        if any(s == r and i != j and d <= a <= b <= d + 600 for j, s, _, d in failed):
            want.setdefault(r, []).append(b)
    got = {row.request_id: (row.n_relapses, row.first_relapse_at, row.last_relapse_at) for row in load.relapses(frame).collect()}
    assert got == {r: (len(ends), moment(min(ends)), moment(max(ends))) for r, ends in want.items()}


@FOLDERS
def test_connection_loss_suspects(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(load.connection_loss_suspects(spark, path), path, load.SUSPECTS_DUCKDB_SQL)


def test_tables_kept_by_session_are_joined_without_an_exchange(spark, tiny_dir):
    found = load.connection_loss_suspects(spark, tiny_dir)
    assert found.count() > 0
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
