import pytest

from relaywatch.plans import requests as rq
from relaywatch.plans import tunnels as tn

from compare import assert_same, duckdb_rows

CASES = [
    (rq.requests_per_cluster, rq.REQUESTS_PER_CLUSTER_DUCKDB_SQL),
    (rq.profile_names, rq.PROFILE_NAMES_DUCKDB_SQL),
    (rq.daily_calendar, rq.DAILY_CALENDAR_DUCKDB_SQL),
    (rq.tag_summary, rq.TAG_SUMMARY_DUCKDB_SQL),
    (rq.typed_settings, rq.TYPED_SETTINGS_DUCKDB_SQL),
    (rq.token_digests, rq.TOKEN_DIGESTS_DUCKDB_SQL),
    (rq.endpoint_overrides, rq.ENDPOINT_OVERRIDES_DUCKDB_SQL),
    (rq.effective_options, rq.EFFECTIVE_OPTIONS_DUCKDB_SQL),
    (rq.tag_rows, rq.TAG_ROWS_DUCKDB_SQL),
    (rq.retry_bursts, rq.RETRY_BURSTS_DUCKDB_SQL),
    (rq.unknown_cluster_ids, rq.UNKNOWN_CLUSTER_IDS_DUCKDB_SQL),
    (rq.request_tunnel_match, rq.REQUEST_TUNNEL_MATCH_DUCKDB_SQL),
    (rq.unused_and_orphans, rq.UNUSED_AND_ORPHANS_DUCKDB_SQL),
    (rq.session_timeline, rq.SESSION_TIMELINE_DUCKDB_SQL),
    (tn.tunnel_outcomes, tn.OUTCOMES_DUCKDB_SQL),
    (tn.session_usage, tn.SESSION_USAGE_DUCKDB_SQL),
    (tn.keepalive_gaps, tn.KEEPALIVE_DUCKDB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_settings_shape(spark, sf_dir):
    rows = {r.request_id: r for r in rq.settings_shape(spark, sf_dir).collect()}
    _, duck = duckdb_rows(sf_dir, """
        SELECT DISTINCT request_id, client_conf, scheme, host, port, client.platform
        FROM session_requests""")
    import json
    for rid, text, scheme, host, port, platform in duck:
        r = rows[rid]
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            assert r.conf is None and r.n_conf is None, (text, r.conf)
        else:
            want = {k: (v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
                    for k, v in obj.items()}
            assert r.conf == want, (text, r.conf)
            assert r.n_conf == len(want)
        assert (r.endpoint.scheme, r.endpoint.host, r.endpoint.port) == (scheme, host, port)
        assert r.platform == platform


def test_random_values_laws(spark, sf_dir):
    import math
    rows = tn.random_values(spark, sf_dir, seed=3).collect()
    n = len(rows)
    assert n == len({r.conn_id for r in rows})
    assert all(0.0 <= r.r < 1.0 for r in rows)
    assert abs(sum(r.r for r in rows) / n - 0.5) <= 4 / math.sqrt(12 * n)
    smoke = tn.random_smoke(spark).collect()
    assert len(smoke) == 1 and 0.0 <= smoke[0][0] < 1.0


def test_random_split_laws(spark, sf_dir):
    import math
    a = tn.random_split(spark, sf_dir, seed=11)
    rows = a.collect()
    n = len(rows)
    assert n == len({r.conn_id for r in rows})
    share = sum(r.part == "a" for r in rows) / n
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / n)
    assert sorted(rows) == sorted(tn.random_split(spark, sf_dir, seed=11).collect())


def test_lifetime_quantiles_within_rank_bounds(spark, sf_dir):
    got = {r.mode: r for r in tn.lifetime_quantiles(spark, sf_dir).collect()}
    _, exact = duckdb_rows(sf_dir, """
        SELECT mode, list((epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 ORDER BY 1)
        FROM tunnels WHERE closed_at IS NOT NULL AND closed_at >= opened_at GROUP BY mode""")
    for mode, values in exact:
        values = sorted(values)
        n = len(values)
        r = got[mode]
        assert r.n == n
        for p, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
