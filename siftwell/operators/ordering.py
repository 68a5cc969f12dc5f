"""Ordered positions and pages without funnelling data into one task.

* :func:`page` — rows ``offset+1 .. offset+size`` of a total order: a top-k
  (``orderBy().limit()``, merged per partition) followed by numbering the few
  kept rows.
* :func:`global_rank` and :func:`running_total` — the 1-based position of every
  row in a total order, or the sum of a column up to it: range-partition, sum
  inside each range, then add the sums of all earlier ranges (one number per
  partition, summed on the driver).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.operators.sinks import materialize, work_dir


def _cols(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def page(df: DataFrame, order: list[Column | str], page_no: int, size: int, position: str = "position") -> DataFrame:
    """Rows of page ``page_no`` (1-based) of ``size`` rows in ``order`` (which
    must be a total order), with their 1-based position."""
    end = page_no * size
    top = df.orderBy(*_cols(order)).limit(end)
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*_cols(order))).cast("bigint"))
    return numbered.where(F.col(position) > end - size)


def global_rank(df: DataFrame, order: list[Column | str], position: str = "rank", partitions: int | None = None) -> DataFrame:
    """Every row with its 1-based position in ``order`` (a total order)."""
    return running_total(df, order, F.lit(1), position, partitions)


def running_total(df: DataFrame, order: list[Column | str], weight: Column, total: str, partitions: int | None = None) -> DataFrame:
    """Every row with the sum of the whole number ``weight`` over all rows up to it in
    ``order`` (a total order).

    The rows are range-partitioned by ``order``, summed up inside each range and
    written once; the sum of every range (one number per partition) comes back to
    the driver, and the offsets join back as a broadcast table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *_cols(order)).withColumn("_pid", F.spark_partition_id())
    before = Window.partitionBy("_pid").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn("_sum", F.sum(weight).over(before))
    # Range bounds are sampled per shuffle, so the sums are written once and both
    # the offsets and the totals read that same copy.
    local = materialize(spark, summed, work_dir(spark, "rank"))
    offsets, so_far = [], 0
    for pid, last in sorted(tuple(r) for r in local.groupBy("_pid").agg(F.max("_sum")).collect()):
        offsets.append((pid, so_far))
        so_far += last
    table = spark.createDataFrame(offsets, "_pid int, _off long")
    out = local.join(F.broadcast(table), "_pid")
    return out.withColumn(total, (F.col("_off") + F.col("_sum")).cast("bigint")).drop("_pid", "_sum", "_off")
