"""Encoding and field delimiter of text files, told from their bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITERS = [",", "\t", ";", "|"]


def text_encoding(data: Column) -> Column:
    """Encoding by byte-order mark, else UTF-8 where the bytes are valid, else Latin-1."""
    mark = F.hex(F.substring(data, 1, 3))
    return (
        F.when(mark.startswith("EFBBBF"), "utf-8-sig")
        .when(mark.startswith("FFFE") | mark.startswith("FEFF"), "utf-16")
        .when(F.is_valid_utf8(data.cast("string")), "utf-8")
        .otherwise("latin-1")
    )


def whole_utf16(data: Column) -> Column:
    """UTF-16 bytes without half characters: a cut-off last byte, and surrogates that lack
    their other half. The byte order is that of the mark at the start."""
    units = F.regexp_replace(F.hex(data), "([0-9A-F]{4})|[0-9A-F]+$", "$1 ")
    little = F.regexp_replace(units, "(..D[89AB] ..D[C-F] )|[0-9A-F]{2}D[89A-F] ", "$1")
    big = F.regexp_replace(units, "(D[89AB].. D[C-F].. )|D[89A-F][0-9A-F]{2} ", "$1")
    return F.unhex(F.replace(F.when(units.startswith("FFFE"), little).otherwise(big), F.lit(" "), F.lit("")))


def decoded_head(head: Column, encoding: Column) -> Column:
    """The first bytes as text in the detected encoding, byte-order mark removed."""
    utf8 = F.make_valid_utf8(head.cast("string"))
    text = (
        F.when(encoding == "utf-8-sig", F.make_valid_utf8(F.substring(head, 4, 1 << 30).cast("string")))
        .when(encoding == "utf-16", F.decode(whole_utf16(head), "UTF-16"))
        .when(encoding == "latin-1", F.decode(head, "ISO-8859-1"))
        .otherwise(utf8)
    )
    return F.regexp_replace(text, "^\\x{FEFF}", "")


def sniff_delimiter(line: Column) -> tuple[Column, Column]:
    counts = [F.size(F.split(line, "\\" + d if d == "|" else d)) - 1 for d in DELIMITERS]
    best = F.greatest(*counts)
    out = F.lit(",")
    for d, n in reversed(list(zip(DELIMITERS, counts))):
        out = F.when((n == best) & (best > 0), F.lit(d)).otherwise(out)
    fields = best + 1
    return out, fields.cast("int")
