"""Six-dimension quality score with weights, letter grade and pass gate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of completeness, validity, consistency, uniqueness, integrity, timeliness.
WEIGHTS = {
    "completeness": 0.30,
    "validity": 0.35,
    "consistency": 0.15,
    "uniqueness": 0.10,
    "integrity": 0.05,
    "timeliness": 0.05,
}
PASS_SCORE = 50.0
WARN_SCORE = 80.0


def overall(cols: dict[str, Column] | None = None) -> Column:
    cols = cols or {k: F.col(k) for k in WEIGHTS}
    total = None
    for k, w in WEIGHTS.items():
        term = F.lit(w) * cols[k]
        total = term if total is None else total + term
    return F.round(total, 2)


def grade(score: Column) -> Column:
    """A+ >= 97, A >= 90, B >= 80, C >= 70, D >= 60, else F."""
    return (
        F.when(score >= 97, "A+")
        .when(score >= 90, "A")
        .when(score >= 80, "B")
        .when(score >= 70, "C")
        .when(score >= 60, "D")
        .otherwise("F")
    )


def floor_zero(c: Column) -> Column:
    return F.greatest(c, F.lit(0.0))
