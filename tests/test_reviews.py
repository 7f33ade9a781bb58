"""Reviews against DuckDB, and against plain Python where that says more."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same
from relaywatch.plans import audits, reviews
from relaywatch.plans.credentials import resolved_requests
from relaywatch.sources.tables import load

CASES = [
    (reviews.custom_options, reviews.CUSTOM_OPTIONS_DUCKDB_SQL),
    (reviews.stale_tunnels, reviews.STALE_TUNNELS_DUCKDB_SQL),
    (reviews.ping_interval_mismatch, reviews.PING_MISMATCH_DUCKDB_SQL),
    (reviews.failure_rate_cube, reviews.FAILURE_RATES_DUCKDB_SQL),
    (reviews.reconnect_gaps, reviews.RECONNECT_GAPS_DUCKDB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_leaked_token_use(spark, sf_dir):
    import hashlib

    at = {r.stmt_id: r.submitted_at for r in load(spark, sf_dir, "statements").collect()}
    first: dict[str, dt.datetime] = {}
    for r in audits.token_leaks(spark, sf_dir).collect():
        first[r.token_sha256] = min(first.get(r.token_sha256, at[r.stmt_id]), at[r.stmt_id])
    uses: dict[str, list] = {digest: [] for digest in first}
    for r in resolved_requests(spark, sf_dir).where("status = 'ok'").collect():
        digest = hashlib.sha256(r.token.strip().encode()).hexdigest()
        if digest in first and r.requested_at > first[digest]:
            uses[digest].append(r)
    want = {
        (k, first[k], len(v), len({r.owner_id for r in v}), len({r.cluster_id for r in v}), max((r.requested_at for r in v), default=None))
        for k, v in uses.items()
    }
    assert want and {tuple(r) for r in reviews.leaked_token_use(spark, sf_dir).collect()} == want
