"""Rearranging texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix at line ends, and written with the middle
last, behind markers. Most of the work is moving bytes, and it is done for a whole batch
of texts at once: every byte of a part moves by the same distance, so the distances are
the running sum of an array that holds only their changes. One numpy assignment then puts
the bytes in place, and one lookup by the same distances takes them back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import read_documents

PREFIX, SUFFIX, MIDDLE = MARKERS = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
MARK = 3  # bytes of a marker
BYTES_AT_ONCE = 1 << 20


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and where each text begins; the last entry is the end."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return data, starts - starts[0]


def _texts_of(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).cast(pa.string())


def _moves(parts: np.ndarray, to: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For each stretch of the ``size`` bytes of some texts, the places where they belong.
    ``parts`` says where the texts' parts begin, in order, and ``to`` where they go."""
    parts, shift = parts.ravel(), (to - parts).ravel()
    change = np.diff(shift, prepend=0)
    now = 0
    for start in range(0, size, BYTES_AT_ONCE):
        end = min(start + BYTES_AT_ONCE, size)
        own = slice(*np.searchsorted(parts, (start, end)))
        changes = np.zeros(end - start, np.int64)
        np.add.at(changes, parts[own] - start, change[own])
        changes[0] += now
        shifts = np.cumsum(changes)
        now = shifts[-1]
        yield slice(start, end), shifts + np.arange(start, end)


def _cuts(data: np.ndarray, starts: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of lines of each text, and the bytes (text, 2) at which its middle begins and
    ends: after ``first`` and ``second``, modulo one more than the lines there are."""
    line_ends = np.flatnonzero(data == ord("\n"))
    before = np.searchsorted(line_ends, starts)
    closed = np.diff(before)
    open_end = np.diff(starts) > 0
    open_end[open_end] = data[starts[1:][open_end] - 1] != ord("\n")
    lines = closed + open_end
    count = np.sort(np.stack([first % (lines + 1), second % (lines + 1)], 1), axis=1)
    ends = np.append(line_ends + 1, 0)[np.minimum(before[:-1, None] + count - 1, len(line_ends))]
    ends = np.where(count > closed[:, None], starts[1:, None], ends)
    return lines, np.where(count == 0, starts[:-1, None], ends)


def _characters(data: np.ndarray, start: int, end: int) -> int:
    return int(np.count_nonzero(data[start:end] & 0xC0 != 0x80))


def _markers(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the markers stand, and in which text."""
    at = np.flatnonzero(data[:-2] == ord("<"))
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], [ord(m[1]) for m in MARKERS])]
    text, end = (np.searchsorted(starts, x, "right") - 1 for x in (at, at + MARK - 1))
    return at[text == end], text[text == end]


def rearrange(texts: pa.Array, first: pa.Array, second: pa.Array, chosen: pa.Array, suffix_first: pa.Array) -> pa.Array:
    """Structs of ``lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``."""
    data, starts = _bytes_of(texts)
    lines, cuts = _cuts(data, starts, first.to_numpy(), second.to_numpy())
    moved = chosen.to_numpy(zero_copy_only=False) & (np.diff(starts) > 0)
    moved[_markers(data, starts)[1]] = False
    turned = suffix_first.to_numpy(zero_copy_only=False)
    cuts[~moved] = starts[1:][~moved][:, None]  # a plain text is all prefix

    parts = np.column_stack([starts[:-1], cuts])
    prefix, middle, suffix = np.diff(np.column_stack([parts, starts[1:]])).T
    ends = np.cumsum(np.diff(starts) + 3 * MARK * moved)
    out_starts = np.append(0, ends)
    front = out_starts[:-1] + MARK * moved
    to = np.column_stack([
        front + np.where(moved & turned, suffix + MARK, 0),
        ends - middle,
        front + np.where(turned, 0, prefix + MARK),
    ])
    output = np.empty(out_starts[-1], np.uint8)
    for own, places in _moves(parts, to, len(data)):
        output[places] = data[own]
    for marker, at in zip(MARKERS, (to[:, 0], to[:, 2], to[:, 1]), strict=True):
        for i, byte in enumerate(marker.encode()):
            output[at[moved] - MARK + i] = byte
    form = np.where(moved, np.where(turned, SUFFIX_FIRST, PREFIX_FIRST), PLAIN)
    chars = np.array([(_characters(data, a, b), _characters(data, b, c)) for a, b, c in parts], np.int64).reshape(-1, 2)
    columns = [pa.array(lines), pa.array(form), *(pa.array(c, mask=~moved) for c in chars.T), _texts_of(output, out_starts)]
    return pa.StructArray.from_arrays(columns, ["lines", "form", "prefix_chars", "middle_chars", "output"])


def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts from which :func:`rearrange` made ``outputs`` of these ``forms``."""
    data, starts = _bytes_of(outputs)
    form = forms.to_numpy(zero_copy_only=False)
    moved = form != PLAIN
    at, text = _markers(data, starts)
    at = at[moved[text]].reshape(-1, 3)
    begin, end = np.repeat(starts[:-1, None], 3, 1), np.repeat(starts[1:, None], 3, 1)
    begin[:, 1:] = end[:, 1:]  # a plain text is all prefix
    begin[moved], end[moved] = at + MARK, np.column_stack([at[:, 1:], starts[1:][moved]])
    order = np.where((form == SUFFIX_FIRST)[:, None], [1, 2, 0], [0, 2, 1])  # prefix, middle and suffix among the parts
    order[~moved] = [0, 1, 2]
    begin, end = (np.take_along_axis(x, order, 1) for x in (begin, end))
    text_ends = np.cumsum((end - begin).ravel())
    parts = np.append(0, text_ends)[:-1].reshape(-1, 3)
    text = np.empty(text_ends[-1] if len(text_ends) else 0, np.uint8)
    for own, places in _moves(parts, begin, len(text)):
        text[own] = data[places]
    return _texts_of(text, np.append(parts[:, 0], len(text)))


def with_middle_last(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7) -> DataFrame:
    """``docs`` (doc_id, text) with a column ``filled``, which takes the place of one that has
    that name: ``lines`` of the text, its ``form``, ``prefix_chars``, ``middle_chars`` and the
    rearranged ``output``.

    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain``
    for texts left as they are: empty and null ones, which are both empty then, those that
    hold a marker, and all but ``percent`` of the others. Cuts and forms depend on ``seed``
    and ``doc_id`` alone; rows with the same id, or none, are treated alike."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    chosen, turned = chance[2] % 100 < percent, chance[3] % 100 < suffix_first_percent
    move = F.arrow_udf(rearrange, "lines long, form string, prefix_chars long, middle_chars long, output string")
    return docs.withColumn("filled", move(F.coalesce("text", F.lit("")), chance[0], chance[1], chosen, turned))


def restored(filled: Column) -> Column:
    """The original text of a column made by :func:`with_middle_last`."""
    return F.arrow_udf(restore, "string")(filled["output"], filled["form"])


def for_training(docs: DataFrame, percent: int = 50, seed: int = 7) -> DataFrame:
    """``docs`` with ``percent`` of the texts rearranged. Null texts become empty."""
    filled = with_middle_last(docs, percent, seed=seed)
    return filled.withColumn("text", F.col("filled.output")).drop("filled")


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its form, the sizes of its parts, and digests of the rearranged text and
    of the text restored from it."""
    filled = with_middle_last(read_documents(spark, data_dir).select("doc_id", "text"))
    own = [F.col(f"filled.{c}") for c in ("form", "prefix_chars", "middle_chars")]
    digests = [F.sha2("filled.output", 256).alias("output_sha256"), F.sha2(restored(F.col("filled")), 256).alias("restored_sha256")]
    return filled.select("doc_id", F.col("filled.lines").alias("n"), *own, *digests)
