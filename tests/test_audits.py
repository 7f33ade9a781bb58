import pytest

from relaywatch.plans import audits as au

from compare import assert_same

CASES = [
    (au.owner_profiles, au.OWNER_PROFILES_DUCKDB_SQL),
    (au.profile_changes, au.PROFILE_CHANGES_DUCKDB_SQL),
    (au.token_leaks, au.TOKEN_LEAKS_DUCKDB_SQL),
    (au.typo_hints, au.TYPO_HINTS_DUCKDB_SQL),
    (au.stale_credentials, au.STALE_CREDENTIALS_DUCKDB_SQL),
    (au.session_funnel, au.SESSION_FUNNEL_DUCKDB_SQL),
    (au.cluster_daily, au.CLUSTER_DAILY_DUCKDB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_funnel_is_monotone(spark, sf_dir):
    for r in au.session_funnel(spark, sf_dir).collect():
        assert r.n_requested >= r.n_admitted >= r.n_connected >= r.n_active


def test_deleted_cluster_use(spark, sf_dir):
    assert_same(au.deleted_cluster_use(spark, sf_dir), sf_dir, au.DELETED_CLUSTER_USE_DUCKDB_SQL)


def test_tunnel_plan_drift(spark, sf_dir):
    from relaywatch.plans import curated as cu

    assert_same(cu.tunnel_plan_drift(spark, sf_dir), sf_dir, cu.TUNNEL_PLAN_DRIFT_DUCKDB_SQL)
