"""Finding passwords, keys and tokens in texts.

Patterns find assignments to names such as ``password``, access key ids and long
hexadecimal strings. Other secrets look like nothing but chance: a window slides over
every long string, and where the characters of a class are spread as evenly as in random
ones, the string is a secret too. Strings that are known to be harmless, such as
identifiers, file paths and published checksums, are let through.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import read_documents

#: Kinds in the order in which spans with the same start are listed: pattern, the group that is measured, its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}+"), 0, 16),
}
ENTROPY = "entropy"
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{20,}+")
#: Character classes and the bits per character from which a window counts as random. Twenty random
#: characters have about 3.5 bits in the first class and 4 in the second; words in any case have less.
CLASSES = ((re.compile(r"[0-9A-Fa-f]{20,}+"), 3.0), (re.compile(r"[A-Za-z0-9+/_=-]{20,}+"), 3.8))
#: Harmless candidates, as a whole: UUIDs; words with short numbers, as in paths and names; strings in order.
ALLOWED = re.compile(
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[/._=+-]*(?:(?:[A-Za-z]{3,}[0-9]{0,4}|[0-9]{1,8})(?:[/._=+-]+|$))+"
    r"|.*(?:0123456789|abcdefghij|ABCDEFGHIJ).*"
)
#: What stands before a value that is meant to be published.
ALLOWED_AFTER = re.compile(r"(?:sha-?[0-9]{1,3}|md5|checksum|digest|fingerprint|integrity|commit|revision)[^A-Za-z0-9]{0,4}$", re.ASCII | re.IGNORECASE)
_SUM_TERM = [n * log2(n) if n else 0.0 for n in range(WINDOW + 2)]


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, with those that meet or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            start, end = out[-1][0], max(out.pop()[1], end)
        out.append((start, end))
    return out


def random_parts(text: str, bits: float) -> list[tuple[int, int]]:
    """The parts of ``text`` covered by windows that hold letters and digits and have at
    least so many ``bits`` of entropy per character.

    With counts c of the characters in a window of w, the entropy is log2(w) less the sum
    of c * log2(c) / w. A step of the window changes two counts, and with them the sum."""
    most = (log2(WINDOW) - bits) * WINDOW
    counts: dict[str, int] = {}
    total, digits, letters = 0.0, 0, 0
    parts: list[tuple[int, int]] = []
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _SUM_TERM[n + 1] - _SUM_TERM[n]
        digits += char.isdigit()
        letters += char.isalpha()
        if i >= WINDOW:
            old = text[i - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            total += _SUM_TERM[n - 1] - _SUM_TERM[n]
            digits -= old.isdigit()
            letters -= old.isalpha()
        if i >= WINDOW - 1 and total <= most and digits and letters:
            parts.append((i + 1 - WINDOW, i + 1))
    return joined(parts)


def secrets_in(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the secrets in a text, in order; positions are in code
    points, the end exclusive. A string found by its entropy is listed only where no
    pattern has matched."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = joined([(start, end) for start, _, end, _ in found])
    for candidate in CANDIDATE.finditer(text):
        first = candidate.start()
        if ALLOWED.fullmatch(candidate.group()) or ALLOWED_AFTER.search(text, max(first - 20, 0), first):
            continue
        parts = joined([(first + m.start() + a, first + m.start() + b) for own, bits in CLASSES for m in own.finditer(candidate.group()) for a, b in random_parts(m.group(), bits)])
        for start, end in parts:
            after = bisect_right(known, start, key=lambda s: s[1])
            if after == len(known) or known[after][0] >= end:
                found.append((start, len(PATTERNS), end, ENTROPY))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _secrets(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    return pa.array([[dict(zip(("start", "end", "kind"), s, strict=True)) for s in secrets_in(t.as_py() or "")] for t in texts], kind)


def _without_secrets(texts: pa.Array) -> pa.Array:
    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for start, end, kind in secrets_in(text or ""):
            if start >= at:
                out += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join(out) + text[at:] if out else text

    return pa.array([clean(t.as_py()) for t in texts], pa.string())


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` in column ``secrets``, which takes the place of
    one that has that name: an array of ``start``, ``end`` and ``kind``, in order. Null and
    empty texts have an empty one."""
    return docs.withColumn("secrets", F.arrow_udf(_secrets, "array<struct<start:long,end:long,kind:string>>")("text"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind, such as ``[assign]``. Of
    secrets that overlap, the first one names the whole. Null texts stay null."""
    return docs.withColumn("text", F.arrow_udf(_without_secrets, "string")("text"))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind it holds, and where."""
    docs = with_secrets(read_documents(spark, data_dir).select("doc_id", "text"))
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("secrets", lambda s: s["kind"] != ENTROPY)
    return docs.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
