from relaywatch.plans import named_sql

from compare import assert_same


def test_nation_revenue_matches_duckdb(spark, sf_dir):
    df = named_sql.nation_revenue(spark, sf_dir)
    assert_same(df, sf_dir, named_sql.NATION_REVENUE_DUCKDB_SQL)
    top = df.orderBy("n_lines", ascending=False).first()
    assert top.n_name == "NATION_7" and top.n_lines == 463


def test_date_filter_reaches_scan(spark, sf_dir):
    df = named_sql.nation_revenue(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(o_orderdate), GreaterThanOrEqual(o_orderdate" in plan
