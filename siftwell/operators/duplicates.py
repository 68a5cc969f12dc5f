"""Duplicate detection and key-based deduplication with window functions.

Windows are partitioned by the delivery plus the compared values, so the
shuffle spreads over keys rather than over deliveries. Rows whose key is NA
take part in no key comparison; they get a per-line partition value so that a
feed with many NA keys does not pile them into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.text import is_na
from siftwell.sources.tables import ROW_ID


def flag_key_repeats(
    df: DataFrame,
    key: str,
    group: list[str],
    order: list[str],
    flag: str,
    first: str,
    skip_na: bool = True,
) -> DataFrame:
    """Mark rows whose raw ``key`` equals that of an earlier row (by ``order``)
    within ``group``. ``first`` gets the first row's ``order[-1]`` value.

    Of two identical copies of a row, exactly one is first.
    """
    k = F.col(key)
    keyed = df.withColumn("_key_na", is_na(k) if skip_na else F.lit(False))
    # NA keys compare with nothing: give each line its own partition value. It is a column,
    # not an expression of the window, which would compute it again at each comparison of the sort.
    own = F.concat(F.lit("\u0000"), F.col(order[-1]).cast("string"))
    keyed = keyed.withColumn("_key_part", F.when(F.col("_key_na"), own).otherwise(k))
    # The hash comes first in the sort, as two numbers compare faster than two texts.
    keyed = keyed.withColumn("_key_hash", F.xxhash64(*group, "_key_part"))
    w = Window.partitionBy("_key_hash", *group, "_key_part").orderBy(*order)
    first_val = F.first(F.col(order[-1])).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keyed = keyed.withColumns({"_key_no": F.row_number().over(w), first: first_val})
    keyed = keyed.withColumn(flag, (F.col("_key_no") > 1) & ~F.col("_key_na"))
    return keyed.select(*[c for c in df.columns if c not in (flag, first)], flag, F.when(F.col(flag), F.col(first)).alias(first))


def flag_repeats(df: DataFrame, key: str, columns: list[str], group: list[str], order: list[str], key_flag: str, row_flag: str) -> DataFrame:
    """The flags of :func:`flag_key_repeats` and :func:`flag_row_repeats`, where ``columns`` hold the ``key``.

    Rows that are equal have equal keys, so all rows are dealt by key once for both. Those
    with an NA key are dealt by their values instead. One sort serves both: equal rows stand
    together within their key, in ``order``, and the first row of a key is the first of its
    equals that has the key's lowest place. Hashes come first in the order of rows, as two
    numbers compare faster than two texts."""
    rows = df.withColumns({"_row_hash": F.xxhash64(*columns), "_key_na": is_na(key)})
    own = F.concat(F.lit("\u0000"), F.col("_row_hash").cast("string"))
    part = F.when(F.col("_key_na"), own).otherwise(F.col(key))
    by_key = ["_key_hash", *group, "_key_part"]
    rows = rows.withColumns({"_key_part": part, "_key_hash": F.xxhash64(*group, part)}).repartition(*by_key)
    place = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    row_no = F.row_number().over(Window.partitionBy(*by_key, "_row_hash", *columns).orderBy(*order))
    repeats_row = F.col("_row_no") > 1
    # The lowest place of all rows is that of a first one. As it says so, Spark can't exchange the windows and sort twice.
    lowest = F.min(F.when(~repeats_row, place)).over(Window.partitionBy(*by_key))
    rows = rows.withColumn("_row_no", row_no).withColumn("_lowest", lowest)
    flags = [((repeats_row | (place > F.col("_lowest"))) & ~F.col("_key_na")).alias(key_flag), repeats_row.alias(row_flag)]
    return rows.select(*[c for c in df.columns if c not in (key_flag, row_flag)], *flags)


def flag_row_repeats(df: DataFrame, columns: list[str], group: list[str], order: list[str], flag: str, first: str) -> DataFrame:
    """Mark rows equal in every one of ``columns`` (nulls equal) to an earlier row of ``group``."""
    w = Window.partitionBy(*group, *columns).orderBy(*order)
    rn = F.row_number().over(w)
    first_val = F.first(F.col(order[-1])).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(flag, rn > 1).withColumn(first, F.when(F.col(flag), first_val))


def with_copy_index(df: DataFrame, row_id: list[str] | None = None) -> DataFrame:
    """Number identical copies of a row (equal row id) 1, 2, ... so that every
    row has a unique ordering; partitions are single rows, so no skew."""
    w = Window.partitionBy(*(row_id or ROW_ID)).orderBy(F.lit(1))
    return df.withColumn("_copy", F.row_number().over(w))


def dedup_policies(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """keep_first / keep_last / keep_none flags of key-based deduplication.

    ``key`` may be null; nulls are one key. ``order`` must be unique per row
    (see :func:`with_copy_index`). The first / last / count per key come from
    one aggregation (partial aggregation absorbs hot keys) joined back on the
    key; a null-safe join keeps the null key.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    stats = df.groupBy(F.col(key).alias("_dk")).agg(
        F.min(ordering).alias("_first"), F.max(ordering).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    j = df.join(stats, df[key].eqNullSafe(stats["_dk"]), "inner")
    return (
        j.withColumn("keep_first", ordering == F.col("_first"))
        .withColumn("keep_last", ordering == F.col("_last"))
        .withColumn("keep_none", F.col("_n") == 1)
        .drop("_dk", "_first", "_last", "_n")
    )


def latest_per_key(df: DataFrame, keys: list[str | Column], order: list[str], descending: bool = True) -> DataFrame:
    """The last row per key by ``order`` (first when ``descending`` is False),
    as an aggregation: map-side partial ``max_by`` keeps hot keys cheap."""
    cols = [c for c in df.columns]
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.max_by if descending else F.min_by
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key_names = [f"_key{i}" for i in range(len(key_cols))]
    out = df.groupBy(*[c.alias(n) for c, n in zip(key_cols, key_names)]).agg(
        pick(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row")
    )
    return out.select("_row.*")
