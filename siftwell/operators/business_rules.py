"""Declarative business rules compiled to :class:`Rule` objects.

A rule spec is a dict such as::

    {"code": "ORD_002", "field": "order_total", "rule": "greater_than", "value": 0, "severity": "error"}

Supported ``rule`` kinds: not_null, required (also fires on NA tokens), greater_than, greater_than_or_equal,
less_than, less_than_or_equal, between (min/max, inclusive), in_list and
not_in_list (trimmed, case-insensitive), valid_date, valid_email, valid_phone,
min_length / max_length (on trimmed text), regex_match (anchored at the start)
and unique (repeats after the first line of a group; needs ``order`` columns).
Numeric comparisons parse money text first and let non-numbers pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.parse import amount, is_valid_email, is_valid_phone, readable_date
from siftwell.functions.text import is_blank, is_na, utrim
from siftwell.operators.duplicates import flag_key_repeats
from siftwell.operators.rules import Rule

_COMPARE = {
    "greater_than": lambda x, v: x <= v,
    "greater_than_or_equal": lambda x, v: x < v,
    "less_than": lambda x, v: x >= v,
    "less_than_or_equal": lambda x, v: x > v,
}


def compile_rule(spec: dict) -> Rule:
    """The Rule that fires when a line breaks ``spec``."""
    field = spec["field"]
    kind = spec["rule"]
    code = spec.get("code", f"BR_{kind.upper()}")
    sev = spec.get("severity", "error")
    c = F.col(field)
    fires: Column
    if kind == "not_null":
        fires = is_blank(c)
    elif kind == "required":
        fires = is_na(c)
    elif kind in _COMPARE:
        fires = F.coalesce(_COMPARE[kind](amount(c), F.lit(float(spec["value"]))), F.lit(False))
    elif kind == "between":
        x = amount(c)
        lo = float(spec.get("min", spec.get("value")))
        fires = F.coalesce((x < lo) | (x > float(spec["max"])), F.lit(False))
    elif kind in ("in_list", "not_in_list"):
        values = [str(v).strip().lower() for v in spec["values"]]
        inside = F.lower(utrim(c)).isin(values)
        fires = ~is_na(c) & (~inside if kind == "in_list" else inside)
    elif kind == "valid_date":
        fires = ~is_na(c) & readable_date(c).isNull()
    elif kind == "valid_email":
        fires = ~is_na(c) & ~is_valid_email(c)
    elif kind == "valid_phone":
        fires = ~is_na(c) & ~is_valid_phone(c)
    elif kind == "min_length":
        fires = ~is_na(c) & (F.length(utrim(c)) < int(spec["value"]))
    elif kind == "max_length":
        fires = ~is_na(c) & (F.length(utrim(c)) > int(spec["value"]))
    elif kind == "regex_match":
        fires = ~is_na(c) & ~c.rlike("^(?:" + spec["pattern"] + ")")
    elif kind == "unique":
        fires = F.col(f"_unique_{field}")
    else:
        raise ValueError(f"unknown rule kind: {kind}")
    return Rule(code, sev, field, fires)


def prepare_unique(df: DataFrame, specs: list[dict], group: list[str], order: list[str]) -> DataFrame:
    """Add the repeat flags that ``unique`` rules read (blank values ignored)."""
    for spec in specs:
        if spec["rule"] == "unique":
            f = spec["field"]
            df = flag_key_repeats(df, f, group, order, f"_unique_{f}", f"_unique_{f}_first")
    return df


def compile_rules(specs: list[dict]) -> list[Rule]:
    return [compile_rule(s) for s in specs]
