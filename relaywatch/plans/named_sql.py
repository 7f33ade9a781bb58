"""Parameterised SQL over tables registered by name.

The session service's users send SQL text with bound parameters.  This job
registers the order tables as views and runs one such text: lines and
revenue per nation for orders in a date range.  The bounds are bound by
name, never pasted into the text, so the plan (and its pushed-down date
filter on ``orders``) is the same for every range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaywatch.sources.tables import register_views

NATION_REVENUE_SQL = """
SELECT n_name,
       count(*) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))
                * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
WHERE o_orderdate >= CAST(:start AS TIMESTAMP_NTZ)
  AND o_orderdate < CAST(:end AS TIMESTAMP_NTZ)
GROUP BY n_name
"""

# The same question for DuckDB, with the default bounds written in.
NATION_REVENUE_DUCKDB_SQL = """
SELECT n_name,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))
                * (1 - CAST(l_discount AS DECIMAL(4,2)))) AS DOUBLE) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
WHERE o_orderdate >= TIMESTAMP '1996-01-01 00:00:00'
  AND o_orderdate < TIMESTAMP '1997-01-01 00:00:00'
GROUP BY n_name
"""


def nation_revenue(
    spark: SparkSession,
    data_dir: str,
    start: str = "1996-01-01 00:00:00",
    end: str = "1997-01-01 00:00:00",
) -> DataFrame:
    """Line count and exact decimal revenue per nation for orders in [start, end)."""
    register_views(spark, data_dir, ["lineitem", "orders", "customer", "nation"])
    return spark.sql(NATION_REVENUE_SQL, args={"start": start, "end": end})
