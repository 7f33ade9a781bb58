"""Line-by-line JSON exports of a table, and loading them when some lines are damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from relaywatch.sources.roundtrip import TIMESTAMP_TEXT_FORMAT

#: Column that holds the text of a line that could not be read.
BAD_LINE = "bad_line"


def export_lines(rows: DataFrame) -> DataFrame:
    """One JSON object per row in column ``value``: all columns in order, NULLs included, no blanks between."""
    options = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_TEXT_FORMAT}
    return rows.select(F.to_json(F.struct(*rows.columns), options).alias("value"))


def read_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` read from JSON ``lines`` (value), and the text of damaged ones in ``bad_line``.

    A line is damaged if it is not exactly one JSON object, which cut, joined
    and blank lines are not, or if a value does not fit its column's type; text
    columns take any value.  All other columns of a damaged line are NULL.
    Missing fields are NULL and unknown ones are left out.
    """
    options = {"timestampFormat": TIMESTAMP_TEXT_FORMAT, "allowSingleQuotes": "false"}
    with_bad = StructType([*schema, StructField(BAD_LINE, StringType())])
    row = F.from_json("value", with_bad, {**options, "columnNameOfCorruptRecord": BAD_LINE})
    # The parser stops after the first object of a line; as a list, the whole line counts.
    objects = F.size(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<string>", options))
    good = F.col("row").isNotNull() & F.col(f"row.{BAD_LINE}").isNull() & (F.col("objects") == 1)
    return lines.select("value", row.alias("row"), objects.alias("objects")).select(
        *(F.when(good, F.col("row")[name]).alias(name) for name in schema.names),
        F.when(F.coalesce(good, F.lit(False)), None).otherwise(F.col("value")).alias(BAD_LINE),
    )


def load_export(spark: SparkSession, export: str, schema: StructType, folder: str) -> tuple[str, str]:
    """Load the lines of ``export`` into a table of good rows and a report of damaged lines.

    Returns the two folders, both below ``folder``.  One job writes them, so
    the export is parsed once and both appear together or not at all.
    """
    rows = read_lines(spark.read.text(export, lineSep="\n"), schema)
    rows.withColumn("damaged", F.col(BAD_LINE).isNotNull()).write.partitionBy("damaged").parquet(folder)
    return f"{folder}/damaged=false", f"{folder}/damaged=true"


def read_loaded(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Good rows and damaged lines of a loaded export together."""
    return spark.read.schema(StructType([*schema, StructField(BAD_LINE, StringType())])).parquet(folder).drop("damaged")
