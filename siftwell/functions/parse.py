"""Parsing of delivered text: money amounts, integer text, readable dates,
contact formats. Every parser returns null instead of raising (ANSI mode is on),
and every numeric parse is guarded by a regular expression so that only plain
decimal text becomes a number (Spark's cast alone would also accept forms
like ``1.0d``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftwell.functions.text import WS, WS_CLASS, _c, is_na, utrim

# Currency symbols stripped from money text.
CURRENCY_SYMBOLS = "$£€¥₹₩₺₽"
_AMOUNT_STRIP = f"[{CURRENCY_SYMBOLS.replace('$', chr(92) + '$')},{WS_CLASS}]"
AMOUNT_RE = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"
INTEGER_RE = "^[+-]?([0-9]+(\\.0*)?|\\.0+)$"

EMAIL_RE = "^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}$"
PHONE_FORMAT_RE = "^\\+?[0-9 ().-]{7,20}$"


def amount_text(col: Column | str) -> Column:
    """Money text with currency symbols, commas and all white space removed.

    To replace is slower than to search, so text without any of them is left as it is."""
    c = _c(col)
    return F.when(c.rlike(_AMOUNT_STRIP), F.regexp_replace(c, _AMOUNT_STRIP, "")).otherwise(c)


def is_amount(col: Column | str) -> Column:
    return F.coalesce(amount_text(col).rlike(AMOUNT_RE), F.lit(False))


def amount(col: Column | str) -> Column:
    """Amount value as double, null when the text is not an amount."""
    s = amount_text(col)
    return F.when(s.rlike(AMOUNT_RE), s.try_cast("double"))


def amount_decimal(col: Column | str, precision: int = 14, scale: int = 4) -> Column:
    """Amount value as decimal(precision, scale); null when not an amount or out of range."""
    s = amount_text(col)
    return F.when(s.rlike(AMOUNT_RE), s.try_cast(f"decimal({precision},{scale})"))


def is_integer_text(col: Column | str) -> Column:
    return F.coalesce(amount_text(col).rlike(INTEGER_RE), F.lit(False))


def integer_value(col: Column | str) -> Column:
    """Integer value of integer text (an amount whose fraction is only zeros)."""
    s = amount_text(col)
    whole = F.regexp_replace(s, "\\.0*$", "")
    plain = _c(col).rlike("^[0-9]{1,18}\\z")
    return F.when(plain, _c(col).try_cast("bigint")).when(s.rlike(INTEGER_RE), F.when(whole.rlike("^[+-]?$"), F.lit(0)).otherwise(whole.try_cast("bigint")).cast("bigint"))


# Month names accepted by readable dates (English, any case).
MONTHS_FULL = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTHS_ABBR = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


_D = "([0-9]{1,2})"
_Y = "([0-9]{4})"
_SP = f"{WS}+"
_TIME = "(?:[01]?[0-9]|2[0-3]):(?:[0-5]?[0-9]):(?:[0-5]?[0-9]|6[01])"

# The readable-date formats, in the order they are tried (documentation and
# tests; the parser below groups them by shape).
DATE_FORMATS = [
    "yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd-MM-yyyy", "yyyy/MM/dd", "dd.MM.yyyy",
    "MM-dd-yyyy", "yyyyMMdd", "d MMM yyyy", "d MMMM yyyy", "MMM d, yyyy", "MMMM d, yyyy",
    "yyyy-MM-ddTHH:mm:ss", "yyyy-MM-ddTHH:mm:ssZ", "yyyy-MM-dd HH:mm:ss",
]

# What most dates look like; it needs no reordering.
_ISO = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
# Formats grouped by shape; no string matches two shapes, so the first
# matching format of the list is the first matching shape's first valid try.
# yyyy-MM-dd, yyyy/MM/dd and the three date-time forms (time only after '-'):
_SHAPE_YMD = f"^{WS}*{_Y}(?:-{_D}-{_D}(?:T{_TIME}Z?|{_SP}{_TIME})?|/{_D}/{_D}){WS}*$"
# dd/MM/yyyy then MM/dd/yyyy, dd-MM-yyyy then MM-dd-yyyy, dd.MM.yyyy:
_SHAPE_DMY = f"^{WS}*{_D}([/.\\-]){_D}\\2{_Y}{WS}*$"
_SHAPE_COMPACT = f"^{WS}*([0-9]{{4}})([0-9]{{2}})([0-9]{{2}}){WS}*$"
# d MMM yyyy, d MMMM yyyy:
_SHAPE_D_MON_Y = f"^{WS}*{_D}{_SP}([A-Za-z]+){_SP}{_Y}{WS}*$"
# MMM d, yyyy, MMMM d, yyyy:
_SHAPE_MON_D_Y = f"^{WS}*([A-Za-z]+){_SP}{_D},{_SP}{_Y}{WS}*$"


def _iso_date(text: Column) -> Column:
    """The date of ``y-m-d`` text when it exists (year 1-9999), else null."""
    return F.when(~text.startswith("0000"), text.try_cast("date"))


def readable_date(col: Column | str) -> Column:
    """Calendar date of the first format of ``DATE_FORMATS`` that the trimmed
    text matches as a whole and that names a real date; else null.

    ``01/02/2025`` is 1 February 2025; ``31/02/2026`` is no date. Each shape is a single
    whole-string check that also allows for white space around the text; what matches is
    put in the order year, month, day. No lambda function is used, as Spark compiles none."""
    c = _c(col)
    months = F.create_map(
        *[x for i, n in enumerate(MONTHS_FULL) for x in (F.lit(n), F.lit(f"-{i + 1}-"))],
        *[x for i, n in enumerate(MONTHS_ABBR) if n != "may" for x in (F.lit(n), F.lit(f"-{i + 1}-"))],
    )

    def ordered(shape: str, groups: str) -> Column:
        return _iso_date(F.regexp_replace(c, shape, groups))

    def named(shape: str, year: int, month: int, day: int) -> Column:
        name = F.lower(F.regexp_extract(c, shape, month))
        return _iso_date(F.concat(F.regexp_extract(c, shape, year), F.element_at(months, name), F.regexp_extract(c, shape, day)))

    day_first, month_first = ordered(_SHAPE_DMY, "$4-$3-$1"), ordered(_SHAPE_DMY, "$4-$1-$3")
    return (
        F.when(c.rlike(_ISO), _iso_date(c))
        .when(c.rlike(_SHAPE_YMD), ordered(_SHAPE_YMD, "$1-$2$4-$3$5"))
        .when(c.rlike(_SHAPE_DMY), F.coalesce(day_first, F.when(~c.contains("."), month_first)))
        .when(c.rlike(_SHAPE_COMPACT), ordered(_SHAPE_COMPACT, "$1-$2-$3"))
        .when(c.rlike(_SHAPE_D_MON_Y), named(_SHAPE_D_MON_Y, 3, 2, 1))
        .when(c.rlike(_SHAPE_MON_D_Y), named(_SHAPE_MON_D_Y, 3, 1, 2))
    )


def is_valid_email(col: Column | str) -> Column:
    return F.coalesce(utrim(_c(col)).rlike(EMAIL_RE), F.lit(False))


def is_valid_phone(col: Column | str) -> Column:
    """7 to 15 ASCII digits after removing space, '-', '(', ')', '+' and '.'."""
    digits = F.regexp_replace(_c(col), "[ \\-()+.]", "")
    return F.coalesce(digits.rlike("^[0-9]{7,15}$"), F.lit(False))


def parse_boolean(col: Column | str, when_na: bool | None = True) -> Column:
    """true/1/yes/y -> true, false/0/no/n -> false (trimmed, any case); NA gives
    ``when_na``; anything else null."""
    c = _c(col)
    v = F.lower(utrim(c))
    return (
        F.when(is_na(c), F.lit(when_na))
        .when(v.isin("true", "1", "yes", "y"), F.lit(True))
        .when(v.isin("false", "0", "no", "n"), F.lit(False))
    )
