"""Cell cleaning with lineage.

A :class:`CellCleaner` names a column, the Column giving its cleaned value and
the Column naming the kind of change. :func:`clean` replaces the columns in
one projection; :func:`cleaning_actions` emits one record per changed cell
(``before``/``after``), computed from the same expressions, so the log always
agrees with the cleaned data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = [
    "null_filled", "null_flagged", "string_trimmed", "case_normalized",
    "date_standardized", "numeric_cleaned", "value_mapped", "row_dropped",
]


@dataclass(frozen=True)
class CellCleaner:
    column: str
    value: Column
    kind: Column


def clean(df: DataFrame, cleaners: list[CellCleaner]) -> DataFrame:
    return df.withColumns({c.column: c.value for c in cleaners})


def changed_cells(cleaners: list[CellCleaner]) -> Column:
    """array<struct<column_name, before, after, action>> of the cells of a row whose
    cleaned value differs from the raw one (null differs from any text).

    One array per cell is joined, as Spark compiles nothing that a lambda function (a filter) is applied to."""
    def found(c: CellCleaner) -> Column:
        names = {"column_name": F.lit(c.column), "before": F.col(c.column), "after": c.value, "action": c.kind}
        change = F.array(F.struct(*[value.alias(name) for name, value in names.items()]))
        return F.when(~F.col(c.column).eqNullSafe(c.value), change).otherwise(F.array())

    return F.concat(*[found(c) for c in cleaners])


def cleaning_actions(df: DataFrame, cleaners: list[CellCleaner], keep: list[str]) -> DataFrame:
    """One row per changed cell: keep..., column_name, before, after, action.

    Cleaned values are columns first, so each is computed once and not at every mention. The
    changes are a column too, as Spark doesn't compile what stands within an explode. It would
    add a filter that computes a plain column there a second time, hence the ``when``."""
    df = df.withColumns({f"_cleaned_{c.column}": c.value for c in cleaners})
    cleaners = [CellCleaner(c.column, F.col(f"_cleaned_{c.column}"), c.kind) for c in cleaners]
    changes = df.select(*keep, changed_cells(cleaners).alias("_changes"))
    return changes.select(*keep, F.explode(F.when(F.size("_changes") > 0, F.col("_changes"))).alias("_a")).select(
        *keep, "_a.column_name", "_a.before", "_a.after", "_a.action"
    )


def cleaning_summary(rows: DataFrame, actions: DataFrame, group: list[str], row_key: str) -> DataFrame:
    """Per group: rows_in, cells_changed, rows_modified (distinct ``row_key``), cleaning_pct."""
    n_in = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows_in"))
    ch = actions.groupBy(*group).agg(
        F.count(F.lit(1)).alias("cells_changed"), F.count_distinct(row_key).alias("rows_modified")
    )
    out = n_in.join(ch, group, "left").fillna(0, ["cells_changed", "rows_modified"])
    return out.select(
        *group, "rows_in", F.col("cells_changed").cast("bigint"), F.col("rows_modified").cast("bigint"),
        F.round(100.0 * F.col("rows_modified") / F.col("rows_in"), 2).alias("cleaning_pct"),
    )
