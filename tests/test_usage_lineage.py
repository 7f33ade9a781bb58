"""Cluster use, table dependencies and first answers, against DuckDB or plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from compare import assert_same, duckdb_rows
from pyspark.sql import functions as F

from relaywatch.plans import lineage, usage
from relaywatch.sources.tables import SCHEMAS
from relaywatch.streaming import responses


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cluster_node_hours(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(usage.cluster_node_hours(spark, path), path, usage.NODE_HOURS_DUCKDB_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_responses(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(responses.first_responses(spark, path), path, responses.FIRST_RESPONSES_DUCKDB_SQL)


def test_first_responses_after_a_restart_and_in_any_file_order(spark, tiny_dir, tmp_path):
    for name, time in (("tunnels", "opened_at"), ("tunnel_frames", "ts")):
        rows = spark.read.schema(SCHEMAS[name]).parquet(f"{tiny_dir}/{name}.parquet")
        rows.repartitionByRange(2, F.col(time).desc()).write.parquet(f"{tmp_path}/{name}.parquet")
    for _ in range(2):
        responses.collect_answers(spark, str(tmp_path), f"{tmp_path}/out", files_per_trigger=1)
    got = responses.read_first_responses(spark, f"{tmp_path}/out")
    assert_same(got, tiny_dir, responses.FIRST_RESPONSES_DUCKDB_SQL)


def _fewest_steps(feeds: set[tuple[str, str]]) -> set[tuple[str, str, int]]:
    onward = defaultdict(set)
    for source, target in feeds:
        onward[source].add(target)
    found = set()
    for source in list(onward):
        seen, level, hops = {source}, {source}, 0
        while level:
            hops += 1
            level = {target for table in level for target in onward.get(table, ())} - seen
            seen |= level
            found |= {(source, target, hops) for target in level}
    return found


def test_table_impact(spark, sf_dir):
    feeds = set()
    _, texts = duckdb_rows(sf_dir, "SELECT sql_text FROM statements WHERE status = 'ok' AND kind <> 'explain' AND sql_text IS NOT NULL")
    for (text,) in texts:
        names = [(k.lower(), name.lower()) for k, name in re.findall(r"(?i)(?<!\w)(from|join|into)\s+([^\W\d]\w*(?:\.[^\W\d]\w*)?)", text)]
        feeds |= {(s, t) for k, s in names if k != "into" for into, t in names if into == "into"}
    want = _fewest_steps(feeds)
    assert want and {tuple(r) for r in lineage.table_impact(spark, sf_dir).collect()} == want


def test_table_impact_follows_chains_and_circles(spark, tmp_path):
    # Made-up statements: a -> b -> c -> a, c -> d, and some that do not count.
    texts = [
        ("sql", "ok", "INSERT INTO b SELECT * FROM A"),
        ("sql", "ok", "insert into c select * from b join b using (k)"),
        ("write", "ok", "INSERT INTO a SELECT * FROM c"),
        ("sql", "ok", "INSERT INTO d SELECT * FROM c JOIN d"),
        ("sql", "error", "INSERT INTO e SELECT * FROM d"),
        ("explain", "ok", "INSERT INTO f SELECT * FROM d"),
        ("stop", "ok", None),
    ]
    feeds = lineage.table_feeds(spark.createDataFrame(texts, "kind string, status string, sql_text string"))
    got = {tuple(r) for r in lineage.reachable(feeds, f"{tmp_path}/steps").collect()}
    assert got == {
        ("a", "b", 1), ("a", "c", 2), ("a", "d", 3), ("b", "c", 1), ("b", "a", 2),
        ("b", "d", 2), ("c", "a", 1), ("c", "d", 1), ("c", "b", 2),
    }
    nothing = lineage.reachable(feeds.limit(0), f"{tmp_path}/none")
    assert nothing.count() == 0
