"""Running totals over one global order, without a single-task window.

``sum(...).over(Window.orderBy(...))`` moves the whole table to one task.
Here rows are dealt by range, so each task holds a stretch of the order; the
totals of the stretches, one number per task, say where each one starts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaywatch.session import shared_dir


def running_totals(rows: DataFrame, by: str, amount: str, before: str = "before", total: str = "total") -> DataFrame:
    """``rows`` with the sum of ``amount`` over all smaller values of ``by``, and over everything.

    ``by`` must be unique and not NULL: group by it first, which also makes
    the rows few.  Amounts are whole numbers.
    """
    shared_dir(rows.sparkSession)
    # Kept, so that no stretch can be cut otherwise when it is read again.
    ranged = rows.repartitionByRange(by).select("*", F.spark_partition_id().alias("_stretch")).checkpoint()
    sums = sorted(map(tuple, ranged.groupBy("_stretch").agg(F.sum(amount)).collect()))
    starts = list(accumulate((n for _, n in sums), initial=0))
    offsets = rows.sparkSession.createDataFrame(
        [(stretch, start) for (stretch, _), start in zip(sums, starts)], "_stretch int, _start bigint"
    )
    inside = Window.partitionBy("_stretch").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), "_stretch")
        .withColumn(before, F.coalesce(F.sum(amount).over(inside), F.lit(0)) + F.col("_start"))
        .withColumn(total, F.lit(starts[-1]).cast("long"))
        .drop("_stretch", "_start")
    )
