"""Column profiling: value counts, text profile, top and rare values, numeric
statistics with exact or approximate quantiles.

Text profiles first reduce a table to one row per (column, distinct value) —
a map-side combined aggregation — and derive every per-column figure from
those counts, so the wide unpivot never reaches the second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.text import is_na, utrim
from siftwell.operators.ordering import running_total


def unpivot_values(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per (row, column): ``keep`` columns, ``column_name``, ``value``."""
    keep = keep or []
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    return df.select(*keep, cells.alias("_x")).select(*keep, "_x.column_name", "_x.value")


def value_counts(df: DataFrame, columns: list[str], group: list[str] | None = None) -> DataFrame:
    """(group..., column_name, value, count, na) over all rows, repeats counted."""
    group = group or []
    long = unpivot_values(df, columns, group)
    counts = long.groupBy(*group, "column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("na", is_na("value"))


def text_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: total, nulls (NA), null_pct, distinct, duplicates, padded, mixed_case."""
    vc = value_counts(df, columns)
    v = F.col("value")
    has_letters = v.rlike("\\p{L}")
    has_upper = v.rlike("\\p{Lu}")
    present = ~F.col("na")
    prof = vc.groupBy("column_name").agg(
        F.sum("count").alias("total"),
        F.sum(F.when(F.col("na"), F.col("count")).otherwise(0)).alias("nulls"),
        F.sum(F.when(present, 1).otherwise(0)).alias("distinct"),
        F.sum(F.when(present & (utrim(v) != v), F.col("count")).otherwise(0)).alias("padded"),
        F.max(F.when(present & has_letters & ~has_upper, 1).otherwise(0)).alias("_lower"),
        F.max(F.when(present & has_upper, 1).otherwise(0)).alias("_upper"),
    )
    return prof.select(
        "column_name",
        F.col("total").cast("bigint").alias("total"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.round(100.0 * F.col("nulls") / F.col("total"), 2).alias("null_pct"),
        F.col("distinct").cast("bigint").alias("distinct"),
        (F.col("total") - F.col("nulls") - F.col("distinct")).cast("bigint").alias("duplicates"),
        F.col("padded").cast("bigint").alias("padded"),
        ((F.col("_lower") == 1) & (F.col("_upper") == 1)).alias("mixed_case"),
    )


def top_values(counts: DataFrame, k: int = 10, group: list[str] | None = None) -> DataFrame:
    """The k most frequent non-NA values per column (count desc, value asc).

    ``row_number() <= k`` lets Spark apply a per-partition group limit before
    the shuffle, so only k rows per column and map task are exchanged."""
    group = group or []
    w = Window.partitionBy(*group, "column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = counts.where(~F.col("na")).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*group, "column_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"))


def rare_values(counts: DataFrame, pct: float = 1.0) -> DataFrame:
    """Non-NA values with count < max(1, pct % of the column's non-NA rows)."""
    present = counts.where(~F.col("na"))
    total = F.sum("count").over(Window.partitionBy("column_name"))
    withtot = present.withColumn("_n", total)
    threshold = F.greatest(F.lit(1.0), F.lit(pct / 100.0) * F.col("_n"))
    return withtot.where(F.col("count") < threshold).select(
        "column_name", "value", F.col("count").cast("bigint"), F.round(100.0 * F.col("count") / F.col("_n"), 4).alias("pct")
    )


def numeric_stats(long: DataFrame, group: list[str], value: str = "x", iqr_k: float = 1.5, large_groups: bool = False) -> DataFrame:
    """Per group over a numeric column ``value`` (nulls ignored): n, min, max,
    mean, median, q1, q3, iqr, std (n-1), skew (adjusted Fisher-Pearson) and
    the count of values outside the IQR fences.

    Quantiles are exact with linear interpolation: ``percentile`` (a map of
    distinct values per group) for bounded groups such as one delivery, and
    :func:`quantiles_of` counted values when there are a few ``large_groups``. The
    outlier count joins the per-group fences back to the values.
    """
    x = F.col(value)
    base = long.where(x.isNotNull())
    moments = [
        F.count(x).alias("n"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.skewness(x).alias("_g1"),
    ]
    if large_groups:
        values = ranked_values(base, group, value)
        stats = base.groupBy(*group).agg(*moments).join(quantiles_of(values, group, [0.25, 0.5, 0.75]).withColumnRenamed("q", "_q"), group)
    else:
        stats = base.groupBy(*group).agg(*moments, F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"))
    n = F.col("n").cast("double")
    stats = stats.select(
        *group, "n", "min", "max", "mean",
        F.col("_q")[1].alias("median"), F.col("_q")[0].alias("q1"), F.col("_q")[2].alias("q3"),
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
        "std",
        F.when(F.col("n") >= 3, F.sqrt(n * (n - 1)) / (n - 2) * F.col("_g1")).alias("skew"),
    )
    fences = stats.select(*group, (F.col("q1") - iqr_k * F.col("iqr")).alias("_lo"), (F.col("q3") + iqr_k * F.col("iqr")).alias("_hi"))
    if large_groups:
        x, n, fenced = F.col("_x"), F.col("_n"), values.join(F.broadcast(fences), group)
    else:
        n, fenced = F.lit(1), base.join(fences, group)
    out = fenced.groupBy(*group).agg(F.sum(F.when((x < F.col("_lo")) | (x > F.col("_hi")), n).otherwise(0)).cast("bigint").alias("outliers"))
    return stats.join(out, group)


def approx_quantiles(long: DataFrame, group: list[str], value: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of n) plus the exact count."""
    x = F.col(value)
    agg = long.where(x.isNotNull()).groupBy(*group).agg(
        F.percentile_approx(x, probs, accuracy).alias("_q"), F.count(x).alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select(*group, F.explode(pairs).alias("_z"), "n").select(*group, "_z.p", "_z.value", "n")


def sketch_distinct(col: Column, lg_k: int = 14) -> Column:
    """Mergeable HLL sketch of distinct values (exact while small)."""
    return F.hll_sketch_agg(col, lg_k)


def ranked_values(long: DataFrame, group: list[str], value: str) -> DataFrame:
    """The distinct values ``_x`` of each group, how many rows hold each (``_n``), and how
    many rows come no later in the order of group and value (``_end``).

    Rows are counted before the shuffle, so a value that most rows hold costs one row per
    task, and no task holds a group's values."""
    x = F.col(value)
    counts = long.where(x.isNotNull()).groupBy(*group, x.alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    return running_total(counts, [*group, "_x"], F.col("_n"), "_end")


def ranked_quantiles(long: DataFrame, group: list[str], value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, for a few
    groups of any size, such as the columns of a table.

    Returns one row per group with ``q`` = array of the quantiles in ``probs`` order.
    """
    return quantiles_of(ranked_values(long, group, value), group, probs)


def quantiles_of(values: DataFrame, group: list[str], probs: list[float]) -> DataFrame:
    """:func:`ranked_quantiles` of values that :func:`ranked_values` has counted: the
    quantile ``p`` lies between the rows at both sides of position ``p * (n - 1)``."""
    sizes = values.groupBy(*group).agg(F.min(F.col("_end") - F.col("_n")).alias("_start"), F.sum("_n").alias("_rows"))
    wanted = sizes.select(*group, "_start", F.explode(F.array(*[F.lit(p) for p in probs])).alias("_p"), (F.col("_p") * (F.col("_rows") - 1)).alias("_k"))
    wanted = F.broadcast(wanted)  # a row for each group and quantile
    near = values.join(wanted, group) if group else values.crossJoin(wanted)
    near = near.where("_end > _start + floor(_k) and _end - _n <= _start + ceil(_k)")  # one value or two neighbours
    between = F.min("_x") + (F.first("_k") - F.floor(F.first("_k"))) * (F.max("_x") - F.min("_x"))
    found = near.groupBy(*group, "_p").agg(between.alias("v"))
    out = found.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("_p", "v"))).alias("_q"))
    return out.select(*group, F.transform("_q", lambda s: s.v).alias("q"))
