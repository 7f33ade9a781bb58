import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from relaywatch.operators import versioned
from relaywatch.plans import curated as cu
from relaywatch.sources.tables import load

from compare import _rows, assert_same


def _fresh(name):
    return tempfile.mkdtemp(prefix=f"relaywatch-{name}-")


def test_ingest_matches_duckdb_and_reruns_cleanly(spark, sf_dir):
    out = _fresh("ingest")
    docs = load(spark, sf_dir, "credential_docs")
    report = cu.ingest_credentials(spark, docs, f"{out}/e", f"{out}/q")
    assert_same(report, sf_dir, cu.INGEST_REPORT_DUCKDB_SQL)
    e1 = _rows(spark.read.parquet(f"{out}/e").collect())
    q1 = _rows(spark.read.parquet(f"{out}/q").collect())
    cu.ingest_credentials(spark, docs, f"{out}/e", f"{out}/q").count()
    assert e1 == _rows(spark.read.parquet(f"{out}/e").collect())
    assert q1 == _rows(spark.read.parquet(f"{out}/q").collect())
    assert q1, "quarantine should hold the files that did not parse"


def test_profile_store_matches_duckdb(spark, sf_dir):
    assert_same(cu.profile_store_upsert(spark, sf_dir), sf_dir, cu.PROFILE_STORE_DUCKDB_SQL)


def test_profile_store_order_and_repeats(spark, sf_dir):
    docs = load(spark, sf_dir, "credential_docs")
    a, b = _fresh("store-a"), _fresh("store-b")
    once = _rows(cu.upsert_profile_store(spark, a, docs).collect())
    early = docs.where(F.col("modified_at") < F.lit("2026-04-01").cast("timestamp"))
    late = docs.where(F.col("modified_at") >= F.lit("2026-04-01").cast("timestamp"))
    cu.upsert_profile_store(spark, b, late)
    cu.upsert_profile_store(spark, b, early)
    again = cu.upsert_profile_store(spark, b, early)
    assert _rows(again.collect()) == once


def test_profile_store_after_a_load_that_stopped_midway(spark, tiny_dir):
    docs = load(spark, tiny_dir, "credential_docs")
    whole, stopped = _fresh("store-whole"), _fresh("store-stopped")
    once = _rows(cu.upsert_profile_store(spark, whole, docs).collect())
    # Only some of the load's files had reached the store when it stopped.
    spark.read.parquet(whole).where("owner_id % 2 = 0").write.mode("append").parquet(stopped)
    assert _rows(cu.upsert_profile_store(spark, stopped, docs).collect()) == once
    n_rows = spark.read.parquet(stopped).count()
    cu.upsert_profile_store(spark, stopped, docs)
    assert spark.read.parquet(stopped).count() == n_rows == docs.select("owner_id").distinct().count()


def test_interrupted_version_is_ignored(spark, sf_dir):
    folder = _fresh("versions")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    versioned.upsert_by_key(spark, folder, df, ["k"])
    # A version whose data was written but never committed stays invisible.
    spark.createDataFrame([(9, "z")], "k bigint, v string").write.parquet(f"{folder}/data/version=2")
    got = versioned.read_current(spark, folder, df.schema).collect()
    assert sorted(got) == sorted(df.collect())
    versioned.upsert_by_key(spark, folder, spark.createDataFrame([(2, "c")], "k bigint, v string"), ["k"])
    assert sorted(tuple(r) for r in versioned.read_current(spark, folder, df.schema).collect()) == [(1, "a"), (2, "c")]


def test_admission_matches_duckdb_and_is_idempotent(spark, sf_dir):
    out = _fresh("admit")
    reqs, docs = load(spark, sf_dir, "session_requests"), load(spark, sf_dir, "credential_docs")
    plan = cu.admit_sessions(spark, reqs, docs, f"{out}/a", f"{out}/q")
    assert_same(plan, sf_dir, cu.ADMISSION_DUCKDB_SQL)
    cu.admit_sessions(spark, reqs, docs, f"{out}/a", f"{out}/q")
    admitted = versioned.read_current(spark, f"{out}/a", cu.ADMITTED_SCHEMA)
    assert admitted.count() == admitted.select("request_id").distinct().count()
    assert admitted.count() == plan.where("status = 'ok'").count()
    quarantine = quarantined(spark, f"{out}/q")
    for df in (admitted, quarantine):
        assert "token" not in df.columns and "account" not in df.columns


def quarantined(spark, folder):
    version = versioned.current_version(spark, folder, cu.ADMITTED_SCHEMA)[0]
    return spark.read.parquet(f"{folder}/data/version={version}")


def test_rejects_of_earlier_loads_stay_and_changed_requests_move(spark, tiny_dir):
    out = _fresh("admit-loads")
    reqs, docs = load(spark, tiny_dir, "session_requests"), load(spark, tiny_dir, "credential_docs")
    loads = [cu.admit_sessions(spark, reqs.where(F.col("request_id") % 2 == n), docs, f"{out}/a", f"{out}/q") for n in (0, 1)]
    want = {r.request_id: r.status for plan in loads for r in plan.collect()}
    rejected = {r.request_id: r.status for r in quarantined(spark, f"{out}/q").collect()}
    assert rejected == {k: v for k, v in want.items() if v != "ok"}
    cu.admit_sessions(spark, reqs, docs.limit(0), f"{out}/a", f"{out}/q")
    admitted = {r.request_id for r in versioned.read_current(spark, f"{out}/a", cu.ADMITTED_SCHEMA).collect()}
    rejected = {r.request_id for r in quarantined(spark, f"{out}/q").collect()}
    assert not admitted & rejected and admitted | rejected == set(want)


def test_only_a_missing_path_means_an_empty_store(spark):
    with pytest.raises(AnalysisException) as missing:
        spark.read.parquet(_fresh("missing") + "/nothing")
    with pytest.raises(AnalysisException) as other:
        spark.range(1).select("nothing").schema
    assert versioned.is_missing_path(missing.value) and not versioned.is_missing_path(other.value)


def test_frame_merge_equals_distinct_rows(spark, sf_dir):
    assert_same(cu.frame_log_merge(spark, sf_dir), sf_dir, "SELECT DISTINCT * FROM tunnel_frames")


def test_frame_merge_rerun_adds_nothing(spark, sf_dir):
    table = os.path.join(_fresh("merge"), "t")
    frames = load(spark, sf_dir, "tunnel_frames")
    batch = frames.where(F.col("arrived_at") < F.lit("2026-03-20").cast("timestamp"))
    cu.merge_frame_batch(spark, table, batch)
    n = spark.read.parquet(table).count()
    cu.merge_frame_batch(spark, table, batch)
    assert spark.read.parquet(table).count() == n == batch.dropDuplicates(["conn_id", "seq"]).count()


def test_frame_merge_leaves_a_present_key_as_it_is(spark):
    """Made-up frames: the second batch brings a late frame, and an old key with a later time."""
    table = os.path.join(_fresh("merge-key"), "t")
    columns = "1L conn_id, {}L seq, timestamp'{}' ts, 'up' direction, 5 n_bytes, 'c' cluster_id, timestamp'2026-03-05 00:00:00' arrived_at"
    first, late, again = (
        spark.range(1).selectExpr(*columns.format(seq, ts).split(", "))
        for seq, ts in ((1, "2026-03-02 10:00:00"), (2, "2026-03-02 11:00:00"), (1, "2026-03-03 10:00:00"))
    )
    cu.merge_frame_batch(spark, table, first)
    cu.merge_frame_batch(spark, table, late.union(again))
    rows = spark.read.parquet(table).collect()
    assert sorted((row.seq, str(row.day)) for row in rows) == [(1, "2026-03-02"), (2, "2026-03-02")]
