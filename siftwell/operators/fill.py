"""Missing-value fills: forward/backward fill and linear interpolation along an
ordered series (window functions, partitioned by the series key), and fills
with a column statistic (mean, median, mode) computed by one aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.operators.profile import ranked_quantiles


def fill_forward(df: DataFrame, col: str, group: list[str], order: list[str], out: str) -> DataFrame:
    """The value, else the last non-null value earlier in the group."""
    w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.last(F.col(col), ignorenulls=True).over(w))


def fill_backward(df: DataFrame, col: str, group: list[str], order: list[str], out: str) -> DataFrame:
    """The value, else the first non-null value later in the group."""
    w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return df.withColumn(out, F.first(F.col(col), ignorenulls=True).over(w))


def interpolate_linear(df: DataFrame, col: str, group: list[str], order: list[str], out: str, digits: int = 4) -> DataFrame:
    """Linear interpolation by position within each group: gaps between two
    known values interpolate, trailing gaps take the last known value, leading
    gaps stay null; rounded to ``digits``."""
    w = Window.partitionBy(*group).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    v = F.col(col)
    pos = F.row_number().over(w)
    df = df.withColumn("_pos", pos)
    known_pos = F.when(v.isNotNull(), F.col("_pos"))
    df = df.select(
        "*",
        F.last(v, ignorenulls=True).over(before).alias("_pv"),
        F.last(known_pos, ignorenulls=True).over(before).alias("_pp"),
        F.first(v, ignorenulls=True).over(after).alias("_nv"),
        F.first(known_pos, ignorenulls=True).over(after).alias("_np"),
    )
    interp = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_pos") - F.col("_pp")) / (F.col("_np") - F.col("_pp"))
    filled = (
        F.when(v.isNotNull(), v)
        .when(F.col("_pv").isNull(), F.lit(None))
        .when(F.col("_nv").isNull(), F.col("_pv"))
        .otherwise(interp)
    )
    return df.withColumn(out, F.round(filled, digits)).drop("_pos", "_pv", "_pp", "_nv", "_np")


def column_statistics(df: DataFrame, col: str, digits: int = 4) -> DataFrame:
    """One row: mean and median (linear interpolation) rounded to ``digits``,
    and the mode (most frequent value, ties to the smallest)."""
    x = F.col(col)
    counts = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    stats = counts.agg(
        F.round(F.sum(F.col("v") * F.col("n")) / F.sum("n"), digits).alias("mean"),
        F.min_by(F.col("v"), F.struct((-F.col("n")).alias("neg_n"), F.col("v").alias("v"))).alias("mode"),
    )
    median = ranked_quantiles(df, [], col, [0.5]).select(F.round(F.get(F.col("q"), 0), digits).alias("median"))
    return stats.crossJoin(median).select("mean", "median", "mode")


def fill_with(df: DataFrame, col: str, value: Column, out: str) -> DataFrame:
    return df.withColumn(out, F.coalesce(F.col(col), value))
