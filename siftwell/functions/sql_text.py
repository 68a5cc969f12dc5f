"""The text rules of :mod:`siftwell.functions.text` and
:mod:`siftwell.functions.parse` written as DuckDB SQL expressions, used by the
SQL statements that state what some queries return (their tests compare the
Spark query with the statement)."""

from __future__ import annotations

from siftwell.functions.text import NA_TOKENS

# Unicode White_Space characters, as a regular-expression class body.
WS_SQL = "\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
_TOKENS = ", ".join(f"'{t}'" for t in NA_TOKENS)


def trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^[{WS_SQL}]+|[{WS_SQL}]+$', '', 'g')"


def na_sql(c: str) -> str:
    return f"({c} IS NULL OR {trim_sql(c)} IN ('', {_TOKENS}))"


def canonical_sql(c: str) -> str:
    return f"(CASE WHEN {na_sql(c)} THEN NULL ELSE upper({trim_sql(c)}) END)"


def amount_sql(c: str) -> str:
    s = f"regexp_replace({c}, '[$£€¥₹₩₺₽,{WS_SQL}]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END)"
