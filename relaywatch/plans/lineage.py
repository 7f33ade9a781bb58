"""Which tables depend on each other or are used together, read from the logged SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaywatch.plans.statements import TABLE_REFERENCE_PATTERN, TABLE_REFERENCES_DUCKDB_SQL
from relaywatch.session import run_dir, shared_dir
from relaywatch.sources.tables import load


def table_feeds(statements: DataFrame) -> DataFrame:
    """(source_table, affected_table) of every write: each table read feeds each other table written.

    Only statements that succeeded and did more than explain a plan count.
    """
    ran = statements.where("status = 'ok' AND kind != 'explain' AND sql_text IS NOT NULL")
    references = F.regexp_extract_all("sql_text", F.lit(TABLE_REFERENCE_PATTERN), F.lit(0))

    def tables(writes: bool):
        chosen = F.filter("references", lambda text: F.lower(text).startswith("into") == F.lit(writes))
        return F.array_distinct(F.transform(chosen, lambda text: F.lower(F.regexp_extract(text, TABLE_REFERENCE_PATTERN, 1))))

    return (
        ran.select(references.alias("references"))
        .select(tables(False).alias("sources"), tables(True).alias("targets"))
        .where("size(sources) > 0 AND size(targets) > 0")
        .distinct()
        .select(F.explode("sources").alias("source_table"), "targets")
        .select("source_table", F.explode("targets").alias("affected_table"))
        .where("source_table != affected_table")
        .distinct()
    )


def reachable(feeds: DataFrame, folder: str) -> DataFrame:
    """Every pair of different tables linked by a chain of ``feeds``, with the fewest steps.

    Chains grow by one step at a time from the pairs found last.  Each step is
    written to ``folder``, so a lost executor never repeats earlier ones, and
    pairs already found are not followed again, so circles end.
    """
    spark = feeds.sparkSession
    schema = "source_table string, affected_table string, hops int"
    feeds.withColumn("hops", F.lit(1)).write.parquet(f"{folder}/step=1")
    steps = feeds_read = spark.read.schema(schema).parquet(f"{folder}/step=1")
    onward = feeds_read.select(F.col("source_table").alias("affected_table"), F.col("affected_table").alias("next"))
    found, hops = feeds_read, 1
    while not steps.isEmpty():
        hops += 1
        longer = (
            steps.join(onward, "affected_table")
            .where("source_table != next")
            .select("source_table", F.col("next").alias("affected_table"))
            .distinct()
            .join(found, ["source_table", "affected_table"], "left_anti")
        )
        longer.withColumn("hops", F.lit(hops)).write.parquet(f"{folder}/step={hops}")
        steps = spark.read.schema(schema).parquet(f"{folder}/step={hops}")
        found = spark.read.schema(schema).parquet(*[f"{folder}/step={n}" for n in range(1, hops + 1)])
    return found


def table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table that a fault in a given table can reach through chains of writes, and in how many steps."""
    return reachable(table_feeds(load(spark, data_dir, "statements")), run_dir(spark, "table-impact"))


# ------------------------------------------------------ tables used together

USED_TOGETHER_DUCKDB_SQL = "WITH refs AS (" + TABLE_REFERENCES_DUCKDB_SQL + """),
u AS (SELECT DISTINCT request_id, table_name FROM refs JOIN statements USING (stmt_id)),
c AS (SELECT table_name, count(*) AS n FROM u GROUP BY table_name),
p AS (SELECT a.table_name AS table_a, b.table_name AS table_b, count(*) AS n_sessions
      FROM u a JOIN u b ON a.request_id = b.request_id AND a.table_name < b.table_name GROUP BY ALL)
SELECT table_a, table_b, n_sessions, ca.n AS n_a, cb.n AS n_b,
       n_sessions * (SELECT count(DISTINCT request_id) FROM u) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.table_name = table_a JOIN c cb ON cb.table_name = table_b
"""


def table_sets(statements: DataFrame) -> DataFrame:
    """(tables, n_sessions): every set of tables that some session used, sorted, and how many sessions used just that set."""
    names = F.transform(
        F.regexp_extract_all("sql_text", F.lit(TABLE_REFERENCE_PATTERN), F.lit(1)), lambda name: F.lower(name)
    )
    used = statements.select("request_id", F.explode(names).alias("table_name")).distinct()
    sets = used.groupBy("request_id").agg(F.array_sort(F.collect_set("table_name")).alias("tables"))
    return sets.groupBy("tables").agg(F.count(F.lit(1)).alias("n_sessions"))


def tables_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tables used in the same sessions, with how much oftener than chance that happens.

    ``lift`` is 1 where two tables meet as often as unrelated ones would.
    Pairs are formed once for every distinct set of tables, not for every session.
    """
    shared_dir(spark)
    sets = table_sets(load(spark, data_dir, "statements")).checkpoint()
    singles = sets.select(F.explode("tables").alias("table"), "n_sessions").groupBy("table").agg(F.sum("n_sessions").alias("n"))
    n_all = sets.agg(F.sum("n_sessions")).first()[0]
    pairs = (
        sets.select("tables", "n_sessions", F.posexplode("tables").alias("place", "table_a"))
        .select("table_a", F.explode(F.slice("tables", F.col("place") + 2, F.size("tables"))).alias("table_b"), "n_sessions")
        .groupBy("table_a", "table_b")
        .agg(F.sum("n_sessions").alias("n_sessions"))
    )
    return (
        pairs.join(singles.select(F.col("table").alias("table_a"), F.col("n").alias("n_a")), "table_a")
        .join(singles.select(F.col("table").alias("table_b"), F.col("n").alias("n_b")), "table_b")
        .select(
            "table_a", "table_b", "n_sessions", "n_a", "n_b",
            (F.col("n_sessions") * F.lit(n_all).cast("double") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )
