"""Text helpers: NA tokens, Unicode-aware trimming, canonical ids, casing.

All helpers build JVM-side Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that, after trimming, means "no value" in a delivered file.
NA_TOKENS = ["NULL", "null", "None", "none", "N/A", "n/a", "NA", "na"]

# Characters with the Unicode White_Space property (Java's \s covers only the
# ASCII ones), used for trimming and for "all white space" removal.
WS_CLASS = (
    "\\t\\n\\x{000B}\\f\\r \\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
WS = f"[{WS_CLASS}]"
# The same characters as a plain string, for Spark's native trim.
WS_CHARS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"

# Control characters removed by cleaning and reported by format checks.
CONTROL_CHARS = "[\\x{0000}-\\x{0008}\\x{000B}\\x{000C}\\x{000E}-\\x{001F}\\x{007F}]"
CONTROL_CHARS_NO_DEL = "[\\x{0000}-\\x{0008}\\x{000B}\\x{000C}\\x{000E}-\\x{001F}]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _visible(char: Column) -> Column:
    """Whether the code of a character is ASCII and neither white space nor a control character."""
    return (char > 32) & (char < 127)


def utrim(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's one-argument
    trim strips only spaces; the two-argument form takes the character set).

    That form looks up every character it meets in the whole set, which takes far longer
    than a look at both ends, so only text that may have white space there is trimmed. The
    last byte tells as much as the last character and is found without counting characters."""
    c = _c(col)
    last = F.substring(c.cast("binary"), -1, 1)
    ends = _visible(F.ascii(c)) & last.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(ends, c).otherwise(F.trim(c, F.lit(WS_CHARS)))


def is_na(col: Column | str) -> Column:
    """True when the value is null, empty after trimming, or an NA token.

    NA tokens begin with N or n, so most values are told by their first character. It is
    tested in a ``when``: Spark may compute what follows ``&`` or ``|`` in any case."""
    c = _c(col)
    first = F.ascii(c)
    t = F.trim(c, F.lit(WS_CHARS))
    return F.when(_visible(first) & (first != ord("N")) & (first != ord("n")), F.lit(False)).otherwise(c.isNull() | (t == "") | t.isin(NA_TOKENS))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = _c(col)
    return c.isNull() | (utrim(c) == "")


def na_null(col: Column | str) -> Column:
    """The value itself, or null when it is NA."""
    c = _c(col)
    return F.when(~is_na(c), c)


def clean_text(col: Column | str) -> Column:
    """Trimmed value, null when NA."""
    c = _c(col)
    return F.when(~is_na(c), utrim(c))


def canonical(col: Column | str) -> Column:
    """Canonical key: trimmed and upper-cased; null when NA."""
    c = _c(col)
    return F.when(~is_na(c), F.upper(utrim(c)))


def lower_trim(col: Column | str) -> Column:
    """Trimmed and lower-cased; null when NA."""
    c = _c(col)
    return F.when(~is_na(c), F.lower(utrim(c)))


def remove_ws(col: Column | str) -> Column:
    """Remove every white-space character."""
    c = _c(col)
    return F.when(c.rlike(WS), F.regexp_replace(c, f"{WS}+", "")).otherwise(c)


def remove_control(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), CONTROL_CHARS, "")


def collapse_spaces(col: Column | str) -> Column:
    """Replace runs of two or more spaces by one."""
    return F.regexp_replace(_c(col), " {2,}", " ")


def letter_title(col: Column | str) -> Column:
    """Title case by letter runs: the first letter of each maximal run of
    (Unicode) letters upper-case, the rest lower-case.

    ``o'neil mc-donald`` becomes ``O'Neil Mc-Donald``; Spark's ``initcap``
    only splits on spaces and would give ``O'neil Mc-donald``.
    """
    c = _c(col)
    chars = F.split(c, "")
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike("^\\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(c.isNotNull(), F.array_join(titled, ""))


def sentence_case(col: Column | str) -> Column:
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def snake_case(col: Column | str) -> Column:
    """Header name to snake_case: trim, split camel case, separators to '_',
    drop other characters, lower-case, collapse and strip '_'."""
    c = utrim(_c(col))
    c = F.regexp_replace(c, "([a-z0-9])([A-Z])", "$1_$2")
    c = F.regexp_replace(c, "[ .\\-]", "_")
    c = F.regexp_replace(c, "[^\\p{L}\\p{Nd}_]", "")
    c = F.lower(c)
    c = F.regexp_replace(c, "_+", "_")
    return F.regexp_replace(c, "^_+|_+$", "")


def header_key(col: Column | str) -> Column:
    """Header name as used for matching a delivery to a dataset: trimmed,
    camel case split with '_', spaces, '-' and '.' turned into '_', lower-cased."""
    c = utrim(_c(col))
    c = F.regexp_replace(c, "([a-z0-9])([A-Z])", "$1_$2")
    c = F.regexp_replace(c, "[ .\\-]", "_")
    return F.lower(c)


def truncate(col: Column | str, max_len: int, suffix: str = "") -> Column:
    c = _c(col)
    keep = max(max_len - len(suffix), 0)
    return F.when(F.length(c) > max_len, F.concat(F.substring(c, 1, keep), F.lit(suffix))).otherwise(c)
