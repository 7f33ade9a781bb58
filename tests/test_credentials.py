"""Credential parsing and settings resolution, against DuckDB and hand-made cases."""

import datetime as dt

import pytest

from relaywatch.operators.profiles import parse_sections
from relaywatch.plans import credentials

from compare import assert_same


def test_parse_sections_matches_duckdb(spark, sf_dir):
    assert_same(credentials.credential_profiles(spark, sf_dir), sf_dir,
                credentials.PARSE_SECTIONS_DUCKDB_SQL)


def test_doc_in_force_matches_duckdb(spark, sf_dir):
    assert_same(credentials.request_doc_in_force(spark, sf_dir), sf_dir,
                credentials.DOC_IN_FORCE_DUCKDB_SQL)


def test_resolve_settings_matches_duckdb(spark, sf_dir):
    assert_same(credentials.resolve_settings(spark, sf_dir), sf_dir,
                credentials.RESOLVE_SETTINGS_DUCKDB_SQL)


# Made-up credential files for the parser rules.
CASES = [
    ("[a]\nx = 1\ny=2\n", {("a", "x", "1"), ("a", "y", "2")}),
    ("[a]\nx=1\nx=2\n", {("a", "x", "2")}),
    ("[a]\nx=1\n[a]\ny=2\n", {("a", "y", "2")}),
    ("[a]\n", {("a", None, None)}),
    ("[a]\nx=\n", {("a", "x", "")}),
    ("[a]\r\n\tx\t=\t1\r\n", {("a", "x", "1")}),
    ("[a]\n [b]\nx=1\n", {("a", "x", "1")}),
    ("[a]\n# note\n# x = 1\n", {("a", "# x", "1")}),
    ("[abc]", {("abc", None, None)}),
    ("[a]\nx=b==\n", {("a", "x", "b==")}),
    ("x=1\n", {(None, "x", "1")}),
    ("", set()),
    (None, set()),
    ("[p] \u3000\n Token\u3000= v\u00a0\n", {("p", "Token", "v")}),
    ("[a]\n[b]\nk=v\n[a]\n", {("a", None, None), ("b", "k", "v")}),
    ("[x]\r\r\nk=v\r\r\n", {("x", "k", "v")}),
    ("[]\n=v\n", {("", "", "v")}),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_parser_rules(spark, text, expected):
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    got = {(r.section, r.key, r.value) for r in parse_sections(docs).collect()}
    assert got == expected


def test_resolution_rules(spark):
    # Made-up profiles and requests covering each rule in order.
    full = "[full]\ntoken=pt\naccount=pa\n[half]\ntoken=pt\n[empty]\n"
    docs = spark.createDataFrame(
        [(1, 7, dt.datetime(2026, 1, 1), full)],
        "doc_id bigint, owner_id bigint, modified_at timestamp, text string",
    )
    rows = [
        (None, None, "full", None, None, "no_app", None, None),
        ("a", None, "full", None, None, "no_cluster", None, None),
        ("a", "c", None, None, None, "no_token", None, None),
        ("a", "c", "other", None, "x", "unknown_profile", None, None),
        ("a", "c", "empty", None, None, "profile_lacks_token", None, None),
        ("a", "c", None, "t", None, "no_account", None, None),
        ("a", "c", "other", "t", None, "unknown_profile", None, None),
        ("a", "c", "half", None, None, "profile_lacks_account", None, None),
        ("a", "c", "full", None, None, "ok", "pt", "pa"),
        ("a", "c", "full", "t", None, "ok", "t", "pa"),
        ("a", "c", "other", "t", "x", "ok", "t", "x"),
        ("a", "c", "full", "", None, "ok", "", "pa"),
    ]
    reqs = spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 3), 7, a, c, p, t, acc) for i, (a, c, p, t, acc, *_ ) in enumerate(rows)],
        "request_id bigint, requested_at timestamp, owner_id bigint, app_id string, "
        "cluster_id string, profile string, token string, account string",
    )
    got = {r.request_id: (r.status, r.token, r.account) for r in credentials.resolve(reqs, docs).collect()}
    for i, row in enumerate(rows):
        assert got[i] == tuple(row[5:]), (i, got[i], row)
