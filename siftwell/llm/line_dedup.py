"""Removing lines that repeat, or nearly repeat, across documents.

Distinct lines are joined on edit distance; longer lines may differ by more edits. A
line is cut into one segment more than the edits allowed, half of them counted from
its start and half from its end, so one segment of a close line is unchanged, and few
edits lie between it and that end. Lines that share a segment are verified by a banded,
bit-parallel edit distance.

Only the classes of connected lines are wanted, not every link. So the lines that share
a segment are first compared with two of them, which joins most templated lines; then
only lines that are still in different classes are compared.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import ROW, read_documents, with_row_key
from siftwell.operators.graph import components, join_groups
from siftwell.operators.sinks import stored

CHARS_PER_EDIT = 20  # shorter lines must be equal: one edit makes another word of them
MAX_EDITS = 5
PAIRS_UP_TO = 1000  # lines with a common segment that are compared without asking for a second one
BLOCK = 64  # lines of a group that one task compares with the whole group


def edits_allowed(chars: int, max_edits: int = MAX_EDITS) -> int:
    """By how many edits a line may differ from one with ``chars`` characters or more."""
    return min(chars // CHARS_PER_EDIT, max_edits)


def _equal_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def within(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and substitutions turn ``a`` into ``b``.

    Bit ``t`` of ``reached[d]`` says that the first ``j`` characters of ``b`` and the
    first ``j + t - edits`` of ``a`` are at most ``d`` apart. Only this band of lengths
    matters, and it moves along as one small integer per ``d``."""
    if abs(len(a) - len(b)) > edits:
        return False
    start = _equal_start(a, b)
    a, b = a[start:][::-1], b[start:][::-1]
    end = _equal_start(a, b)
    a, b = a[end:], b[end:]
    band = (1 << (2 * edits + 1)) - 1
    reached = [((1 << (d + 1)) - 1) << edits for d in range(edits + 1)]
    padded = "\0" * edits + a + "\0" * (2 * edits + 1)
    for j, char in enumerate(b):
        equal = sum(1 << t for t in range(2 * edits + 1) if padded[j + t] == char and 0 <= j + t - edits < len(a))
        last, reached = reached, []
        for d, now in enumerate(last):
            now &= equal
            if d:
                now |= last[d - 1] | (last[d - 1] >> 1) | (reached[d - 1] << 1)
            reached.append(now & band)
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(a) - len(b) + edits) & 1)


@cache
def _length_classes(max_edits: int) -> list[int]:
    """Smallest lengths of the classes of lines that are cut alike."""
    lows = [CHARS_PER_EDIT * n for n in range(1, max_edits + 1)]
    while lows and lows[-1] < 1 << 31:
        lows.append(lows[-1] * 5 // 4)
    return lows


def classes_of(chars: int, max_edits: int) -> list[int]:
    """The class of a line, and the one below if a close line can be in it."""
    lows = _length_classes(max_edits)
    at = bisect_right(lows, chars) - 1
    if at < 0:
        return []
    below = at > 0 and chars - lows[at] < edits_allowed(lows[at - 1], max_edits)
    return lows[at - below : at + 1]


@cache
def _windows(low: int, edits: int) -> list[tuple[int, int, int]]:
    """``(place, distance, size)`` of the pieces by which lines of ``low`` or more
    characters are found; the distance is from the start for even places, from the end
    for odd ones.

    Either the first segments hold at most ``edits // 2`` edits or the last ones at most
    ``(edits - 1) // 2``. On that side some segment ``i`` is unchanged with ``i`` edits
    between it and the end of the line, and has moved by up to ``i`` characters. Of the
    pieces ``i`` characters shorter, at each of the ``i + 1`` places within the segment,
    both lines then have one in common."""
    size = low // (edits + 1)
    sides = enumerate((edits // 2, (edits - 1) // 2))
    return [(2 * i + side, i * size + shift, size - i) for side, most in sides for i in range(most + 1) for shift in range(i + 1) if size > i]


def segment_keys(text: str, low: int, edits: int, seed: int) -> list[tuple[bytes, int, int]]:
    """``(key, start, end)`` of the pieces of ``text``; a key stands for seed, place and piece."""
    out = []
    for place, distance, size in _windows(low, edits):
        start = len(text) - distance - size if place % 2 else distance
        out.append((xxhash.xxh64_digest(text[start : start + size], (seed + place) % (1 << 64)), start, start + size))
    return out


def _line_keys(line: str, max_edits: int) -> list[tuple[bytes, int, int, int]]:
    return [(*k, low) for low in classes_of(len(line), max_edits) for k in segment_keys(line, low, edits_allowed(low, max_edits), low << 16)]


def _key_batch(ids: list[int], chars: list[int], keys: list[set[bytes]]) -> pa.RecordBatch:
    counts = [len(k) for k in keys]
    values = np.frombuffer(b"".join(k for own in keys for k in own), ">i8").astype("i8")
    columns = [np.repeat(np.array(ids, "i8"), counts), np.repeat(np.array(chars, "i4"), counts), values]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "chars", "key"])


def connected_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Class of each distinct line (id, line) that is at most ``edits_allowed`` for the
    shorter one apart from another: ``(node, root)``, the root being the smallest id of all
    lines that can be reached through such steps.

    Where more than ``PAIRS_UP_TO`` lines share a segment and are in different classes, only
    those that also share a segment of the remaining text are compared: the edits are all in
    there. Large groups are compared in blocks, so that no task has all pairs of one."""

    def first_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield _key_batch(batch.column(0).to_pylist(), [len(t) for t in texts], [{k[0] for k in _line_keys(t, max_edits)} for t in texts])

    def second_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, texts = (c.to_pylist() for c in batch.columns)
            found = []
            for key, text in zip(keys, texts, strict=True):
                own = [k for k in _line_keys(text, max_edits) if k[0] == key.to_bytes(8, "big", signed=True)]
                rests = [(text[:start] + text[end:], low - end + start, edits_allowed(low, max_edits)) for _, start, end, low in own]
                found.append({k[0] for rest in rests for k in segment_keys(*rest, key)})
            yield _key_batch(ids, [len(t) for t in texts], found)

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.select(["a", "b"])
            both = zip(batch.column("line_a").to_pylist(), batch.column("line_b").to_pylist(), strict=True)
            close = [within(a, b, edits_allowed(min(len(a), len(b)), max_edits)) for a, b in both]
            yield ids.filter(pa.array(close, pa.bool_()))

    def close(pairs: DataFrame) -> DataFrame:
        """The pairs of close lines. Texts are most of the data: only those that are
        compared are kept, in one pass over all lines."""
        pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
        compared = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id")
        texts, total = stored(lines.join(compared, "id", "left_semi"), "compared-lines"), pairs.count()
        for side in ("a", "b"):  # one line may be compared with very many
            own = texts.toDF(side, f"line_{side}").join(pairs.groupBy(side).agg(F.count(F.lit(1)).alias("n")), side)
            pairs = join_groups(pairs, own, [side], "n", total).drop("n")
        return stored(pairs.mapInArrow(verified, "a long, b long"), "line-links")

    def shared(keys: DataFrame, name: str) -> DataFrame:
        """The rows of keys that several lines have, with their number ``n`` and the lines of
        smallest and largest id, ``first`` and ``last``. Most keys belong to one line only, so
        finding them twice is cheaper than storing them."""
        groups = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.max("id").alias("last")).where("n > 1")
        return stored(join_groups(keys, stored(groups, f"{name}-groups"), ["key"], "n", lines.count()), name)

    def undecided(rows: DataFrame, roots: DataFrame) -> DataFrame:
        """The rows of keys whose lines are in several classes, with their ``class``."""
        rows = rows.select("id", "chars", "key").join(roots.toDF("id", "root"), "id", "left")
        rows = stored(rows.select("id", "chars", "key", F.coalesce("root", "id").alias("class")), "classed-segments")
        groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        return stored(join_groups(rows, stored(groups.select("key", "n"), "undecided-groups"), ["key"], "n", rows.count()), "undecided-segments")

    def paired(rows: DataFrame) -> DataFrame:
        last = F.floor((F.col("n") - 1) / BLOCK)
        x = rows.withColumn("block", F.pmod(F.xxhash64("id"), last + 1)).alias("x")
        y = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last))).alias("y")
        near = F.abs(F.col("x.chars") - F.col("y.chars")) <= max_edits
        apart = (F.col("x.id") < F.col("y.id")) & (F.col("x.class") != F.col("y.class"))
        return x.join(y, ["key", "block"]).where(near & apart).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))

    lines = lines.where(F.char_length("line") >= CHARS_PER_EDIT).select("id", "line")
    schema = "id long, chars int, key long"
    rows = shared(lines.mapInArrow(first_keys, schema), "segments")
    ends = [rows.where(F.col("id") != F.col(end)).select(F.col("id").alias("a"), F.col(end).alias("b")) for end in ("first", "last")]
    links = close(ends[0].union(ends[1]))
    roots = stored(components(links, "line-components"), "line-roots")
    rows = undecided(rows.where("n > 3"), roots)  # up to three lines have all been compared
    if rows.isEmpty():
        return roots
    pairs = paired(rows.where(F.col("n") <= PAIRS_UP_TO))
    many = rows.where(F.col("n") > PAIRS_UP_TO).select("id", "key")
    if not many.isEmpty():
        second = many.join(lines, "id").select("id", "key", "line").mapInArrow(second_keys, schema)
        pairs = pairs.union(paired(undecided(shared(second, "second-segments"), roots)))
    return components(links.union(close(pairs)), "line-components")


def line_classes(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Class of every line in documents (doc_id, text).

    Lines are trimmed; blank ones and null texts have no rows. Equal lines, and lines
    connected through steps of few edits, form a class; its first line by doc_id (null
    last), then by place, is ``kept``. Returns the row key, ``doc_id, line_no`` (from 0),
    ``class_id``, the class's ``first_doc_id``, ``class_texts`` (different texts in it) and
    ``kept``."""
    docs = with_row_key(docs).select(*ROW, F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    docs = docs.withColumn("line", F.trim(F.col("line"), F.lit(" \t\r"))).where("line <> ''").withColumn("id", F.xxhash64("line"))
    lines = stored(docs.groupBy("id", "line").agg(F.count(F.lit(1)).alias("n")), "lines")
    roots = connected_lines(lines, max_edits).withColumnRenamed("node", "id")
    lines = stored(lines.select("id", "n").join(roots, "id", "left").select("id", "n", F.coalesce("root", "id").alias("class_id")), "line-classes")
    texts = lines.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_texts"))

    total = lines.agg(F.sum("n")).first()[0] or 0
    placed = stored(join_groups(docs.drop("line"), lines, ["id"], "n", total).drop("n", "id"), "placed-lines")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW, "line_no")
    first = placed.groupBy("class_id").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n")).join(texts, "class_id")
    found = join_groups(placed, first, ["class_id"], "n", total)
    return found.select(*ROW, "doc_id", "line_no", "class_id", F.col("first.doc_id").alias("first_doc_id"), "class_texts", (order == F.col("first")).alias("kept"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first line of each class left in the texts."""
    docs = with_row_key(docs)
    repeated = line_classes(docs).where("not kept").groupBy(*ROW).agg(F.collect_set("line_no").alias("repeated"))
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("repeated", i))
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return docs.join(repeated, ROW, "left").withColumn("text", text).drop("repeated", *ROW)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document, with its class and whether it stays."""
    return line_classes(read_documents(spark, data_dir)).drop(*ROW)
