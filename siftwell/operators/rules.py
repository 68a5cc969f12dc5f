"""Row rules fused into one projection.

A :class:`Rule` is a code, a severity, the field it checks and a boolean
Column that is true when the rule fires. :func:`apply_rules` evaluates every
rule of a set in a single ``select`` and keeps the firing ones in a
``violations`` array, so adding rules never adds a pass over the data.
Dataset-level findings (null rates, category checks, statistics) are separate
aggregations in :mod:`siftwell.operators.profile`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEVERITIES = ["error", "warning", "info"]


@dataclass(frozen=True)
class Rule:
    code: str
    severity: str
    field: str | None
    fires: Column

    def found(self) -> Column:
        """An array with the violation, empty when the rule doesn't fire. Such arrays are
        joined, as Spark compiles nothing that a lambda function (a filter) is applied to."""
        violation = F.struct(
            F.lit(self.code).alias("rule_code"),
            F.lit(self.severity).alias("severity"),
            F.lit(self.field).cast("string").alias("field"),
        )
        return F.when(self.fires, F.array(violation)).otherwise(F.array())


def violations_column(rules: list[Rule]) -> Column:
    """array<struct<rule_code, severity, field>> of the rules firing on a row."""
    return F.concat(*[r.found() for r in rules])


def any_fires(rules: list[Rule], severity: str) -> Column:
    """Whether a rule of the ``severity`` fires on a row, where nobody asks which."""
    return reduce(Column.__or__, [F.coalesce(r.fires, F.lit(False)) for r in rules if r.severity == severity], F.lit(False))


def apply_rules(df: DataFrame, rules: list[Rule], name: str = "violations") -> DataFrame:
    return df.withColumn(name, violations_column(rules))


def with_outcome(df: DataFrame, violations: str = "violations") -> DataFrame:
    """Add ``errors``/``warnings`` (distinct codes per severity) and ``outcome``:
    rejected on any error, else warning on any warning, else valid."""
    v = F.col(violations)

    def n_codes(sev: str) -> Column:
        codes = F.array_distinct(F.transform(F.filter(v, lambda x: x.severity == sev), lambda x: x.rule_code))
        return F.when(F.size(v) == 0, 0).otherwise(F.size(codes))

    # All three in one projection, as each copies the rows.
    errors, warnings = n_codes("error").cast("int"), n_codes("warning").cast("int")
    outcome = F.when(F.size(v) == 0, "valid").when(errors > 0, "rejected").when(warnings > 0, "warning").otherwise("valid")
    return df.withColumns({"errors": errors, "warnings": warnings, "outcome": outcome})


def explode_violations(df: DataFrame, keep: list[str], violations: str = "violations") -> DataFrame:
    """One row per (row, firing rule) with the kept columns."""
    return df.select(*keep, F.explode(violations).alias("_v")).select(
        *keep, "_v.rule_code", "_v.severity", "_v.field"
    )
