"""Column cleaners for building a dataset's cleaning rules, each Column -> Column
so they compose inside one projection (and with :class:`CellCleaner` for a
change log).

Null handling: :func:`fill_default`, :func:`flag_missing` (sentinel),
:func:`fill_zero`; statistic fills live in :mod:`siftwell.operators.fill`.
Numbers: :func:`percent_value`, :func:`floor_negative`, :func:`round_half_even`.
Categories: :func:`map_aliases`, :func:`unknown_category`, :func:`replace_by_rules`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwell.functions.text import _c, is_blank, utrim

MISSING = "MISSING"


def fill_default(col: Column | str, value, when_blank: bool = True) -> Column:
    """``value`` where the cell is null (or blank when ``when_blank``)."""
    c = _c(col)
    missing = is_blank(c) if when_blank else c.isNull()
    return F.when(missing, F.lit(value)).otherwise(c)


def flag_missing(col: Column | str, sentinel: str = MISSING) -> Column:
    return fill_default(col, sentinel)


def fill_zero(col: Column | str) -> Column:
    return fill_default(col, 0)


def percent_value(col: Column | str) -> Column:
    """``45%`` -> 45.0; text without a trailing percent sign is parsed as is."""
    s = utrim(_c(col))
    num = F.regexp_extract(s, "^([+-]?[0-9]*\\.?[0-9]+)\\s*%$", 1)
    return F.when(num != "", num.try_cast("double")).otherwise(F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), s.try_cast("double")))


def floor_negative(col: Column | str) -> Column:
    """Negative numbers become 0; null stays null."""
    c = _c(col)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def round_half_even(col: Column | str, digits: int) -> Column:
    return F.bround(_c(col), digits)


def map_aliases(col: Column | str, aliases: dict[str, str], case: str | None = "lower") -> Column:
    """Trim, optionally fold case, then replace known spellings by their canonical value."""
    c = utrim(_c(col))
    if case == "lower":
        c = F.lower(c)
    elif case == "upper":
        c = F.upper(c)
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.element_at(mapping, c), c)


def unknown_category(col: Column | str, allowed: list[str], default: str = "unknown") -> Column:
    """Values outside ``allowed`` become ``default`` (null stays null)."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None)).when(c.isin(allowed), c).otherwise(F.lit(default))


def replace_by_rules(col: Column | str, rules: list[tuple[list[str], str]]) -> Column:
    """Ordered business replacements: a value whose lower-cased form is in a
    rule's match list takes that rule's replacement; rules apply in sequence."""
    c = _c(col)
    for matches, replacement in rules:
        c = F.when(F.lower(c).isin([m.lower() for m in matches]), F.lit(replacement)).otherwise(c)
    return c


URL_RE = "(?i)^https?://[a-z0-9.-]+(:[0-9]+)?(/\\S*)?$"
BOOLEAN_TOKENS = ["true", "false", "1", "0", "yes", "no", "y", "n", "t", "f"]


def is_url(col: Column | str) -> Column:
    return F.coalesce(utrim(_c(col)).rlike(URL_RE), F.lit(False))


def is_boolean_text(col: Column | str) -> Column:
    return F.coalesce(F.lower(utrim(_c(col))).isin(BOOLEAN_TOKENS), F.lit(False))
