"""Loading JSON exports with damaged lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from relaywatch.sources import exports
from relaywatch.sources.tables import SCHEMAS, load

SCHEMA = StructType([StructField("a", LongType()), StructField("b", StringType()), StructField("t", TimestampType())])


def test_every_damaged_line_is_reported_once(spark, tmp_path):
    # Made-up lines of an export, damaged in different ways.
    damaged = [
        '{"a":"?"}', '{"a":"?"}', '{"a":1,"b":"x"', '{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '[{"a":1}]', "", "  ",
        "null", "5", '{"a":1.5}', '{"a":99999999999999999999}', '{"t":"2026-13-01"}', "{'a':1}", '{"a":1,}', '"a":1}',
    ]
    good = {
        '{"a":1,"b":"x y"}': (1, "x y"),
        '{"a":2,"b":"line\\nbreak, \\"日本\\"  "}': (2, 'line\nbreak, "日本"  '),
        ' {"b":"","a":null,"c":[1]} ': (None, ""),
        "{}": (None, None),
    }
    spark.createDataFrame([(line,) for line in [*damaged, *good]], "value string").write.text(f"{tmp_path}/in", lineSep="\n")
    table, report = exports.load_export(spark, f"{tmp_path}/in", SCHEMA, f"{tmp_path}/out")
    assert Counter((row.a, row.b) for row in spark.read.parquet(table).collect()) == Counter(good.values())
    rows = spark.read.parquet(report).collect()
    assert Counter(row.bad_line for row in rows) == Counter(damaged)
    assert all(row.a is None and row.b is None and row.t is None for row in rows)


def test_whole_tables_return_unchanged(spark, data_root, tmp_path):
    for name in ("statements", "session_requests", "tunnels"):
        rows = load(spark, f"{data_root}/odd", name)
        exports.export_lines(rows).write.text(f"{tmp_path}/{name}", lineSep="\n")
        exports.load_export(spark, f"{tmp_path}/{name}", SCHEMAS[name], f"{tmp_path}/{name}-out")
        back = exports.read_loaded(spark, f"{tmp_path}/{name}-out", SCHEMAS[name])
        assert back.where("bad_line IS NOT NULL").count() == 0
        assert Counter(map(repr, back.drop("bad_line").collect())) == Counter(map(repr, rows.collect()))
