import pytest


def test_open_count_sweep_edges(spark):
    from relaywatch.operators.sweep import count_open_at
    import datetime as dt

    t = lambda m: dt.datetime(2026, 3, 2, 0, m)
    # Made-up tunnels: one closing exactly at the probe, one open-ended, one later.
    tunnels = spark.createDataFrame(
        [(1, t(0), t(10)), (1, t(5), None), (1, t(20), t(30)), (2, t(0), t(1))],
        "request_id bigint, opened_at timestamp, closed_at timestamp",
    )
    probes = spark.createDataFrame(
        [(10, 1, t(10)), (11, 1, t(0)), (12, 1, t(25)), (13, 3, t(0))],
        "stmt_id bigint, request_id bigint, submitted_at timestamp",
    )
    got = dict(count_open_at(tunnels, probes, "request_id", "opened_at", "closed_at",
                             "submitted_at", "stmt_id", bucket_seconds=300).collect())
    assert got == {10: 1, 11: 1, 12: 2, 13: 0}
