import hashlib

import pytest
from relaywatch.operators.profiles import classify_lines, split_lines
from relaywatch.plans import udf_jobs as uj
from relaywatch.sources.tables import load_unique

from compare import assert_same

CASES = [
    (uj.masked_tokens, uj.MASKED_TOKENS_DUCKDB_SQL),
    (uj.masked_tokens_sql, uj.MASKED_TOKENS_DUCKDB_SQL),
    (uj.size_classes, uj.SIZE_CLASSES_DUCKDB_SQL),
    (uj.down_medians, uj.DOWN_MEDIANS_DUCKDB_SQL),
    (uj.tunnel_frame_check, uj.TUNNEL_CHECK_DUCKDB_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


def test_line_kinds_equal_builtin(spark, sf_dir):
    got = sorted(uj.credential_line_kinds(spark, sf_dir).collect())
    docs = load_unique(spark, sf_dir, "credential_docs").where("text IS NOT NULL").select("doc_id", "text")
    from pyspark.sql import functions as F
    want = sorted(
        classify_lines(split_lines(docs)).select(
            "doc_id", "line_no", "kind", F.length("line").cast("int").alias("n_chars")
        ).collect()
    )
    assert got == want and len(got) > 0
