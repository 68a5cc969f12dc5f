"""Packing tokenised documents into training sequences of fixed length.

Only the histogram of piece lengths decides how well pieces fit, and it has no more
entries than a sequence has tokens. The configuration linear program over it (how
often to use each combination of lengths) is solved on the driver by multiplicative
weights: lengths that are not yet covered gain value, and a knapsack dynamic program
finds the most valuable combination for each length. The solution is rounded to
whole sequences, and Spark numbers the pieces of each length and looks up their
places.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siftwell.llm.common import ROW, numbered, read_documents, with_row_key
from siftwell.operators.sinks import stored

SEQUENCE_TOKENS = 2048
END_ID = 0
CACHED_WORDS = 500_000
LONG_WORD = 1000
ROUNDS = 60
STEP = 0.5
UNUSED_TOKENS = (0, 8, 64, SEQUENCE_TOKENS, -1)


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers, for a byte-level
    vocabulary in the format of the ``tokenizers`` library.

    The vocabulary's splitting rule never joins characters across a single space or
    line end between two others, so a text can be encoded word by word, and words
    repeat. New words go through a faster implementation of the same merges;
    ``tokenizers`` takes texts that hold one of the vocabulary's special tokens, and words
    so long that merging them pair by pair would be slow."""

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    gaps = re.compile(r"\s\s")
    word_starts = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        # Such files write bytes as characters: printable ones as they are, the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        merged = {bytes(map(byte.__getitem__, t)): i for t, i in json.loads(vocabulary)["model"]["vocab"].items() if byte.keys() >= set(t)}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.fast = tiktoken.Encoding("words", pat_str=self.pattern, mergeable_ranks={t: i for t, i in merged.items() if t.decode("latin-1") not in special}, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.newline = self.ids("\n")
        self.words = Words(self)

    def ids(self, text: str) -> bytes:
        if len(text) < LONG_WORD or len(max(text.split(), key=len, default="")) < LONG_WORD:
            return array("I", self.fast.encode_ordinary(text)).tobytes()
        return self.exact(text)

    def exact(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if self.special.search(text):
            return self.exact(text)
        if self.gaps.search(text):
            return b"".join(map(self.ids, self.word_starts.split(text)))
        if len(self.words) > CACHED_WORDS:
            self.words = Words(self)
        after_space = self.words.__getitem__
        lines = (line.split(" ") for line in text.split("\n"))
        return self.newline.join(self.ids(words[0]) + b"".join(map(after_space, words[1:])) for words in lines)


class Words(dict):
    """Ids of words as they are after a space, encoded when first asked for."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encoder.ids(" " + word)
        return ids


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python process, which later tasks use again."""
    return Encoder(vocabulary)


def pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents (doc_id, text), end each with token 0, and cut those longer
    than ``length`` so that only the first piece is shorter. A null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            index, numbers, starts, lengths, sums = [], [], [], [], []
            for i, text in enumerate(batch.column(3)):
                ids = memoryview(encode(text.as_py() or "") + END_ID.to_bytes(4, "little"))
                n = len(ids) // 4
                cuts = [0, *range(n % length or length, n, length), n]
                for k, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    index.append(i)
                    numbers.append(k)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[4 * start : 4 * end]))
            own = [c.take(pa.array(index, pa.int32())) for c in batch.columns[:3]]
            new = [pa.array(numbers, pa.int32()), *(pa.array(c, pa.int64()) for c in (starts, lengths, sums))]
            yield pa.RecordBatch.from_arrays([*own, *new], names)

    names = [*ROW, "doc_id", "piece", "start", "length", "ids_crc32"]
    rows = with_row_key(docs).select(*ROW, F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "_file long, _pos long, doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_fill(value: np.ndarray) -> np.ndarray:
    """Unbounded knapsack: for each capacity, the length to put in first so that the
    total ``value`` (by length, 0 for lengths not in use) is greatest; 0: none fits."""
    size = len(value)
    best, choice = np.zeros(size), np.zeros(size, np.int64)
    for capacity in range(1, size):
        total = value[1 : capacity + 1] + best[capacity - 1 :: -1][:capacity]
        k = int(total.argmax())
        if total[k] > best[capacity - 1]:
            best[capacity], choice[capacity] = total[k], k + 1
        else:
            best[capacity], choice[capacity] = best[capacity - 1], choice[capacity - 1]
    return choice


def configurations(counts: np.ndarray) -> Counter:
    """Approximate the configuration program for ``counts`` pieces of each length:
    how often to use each combination of lengths, in fractions.

    In every round, each length still short of its count gets the most valuable
    combination that holds it, in proportion to what is missing. Its value falls by a
    constant factor for each further share of its pieces that is covered."""
    size, present = len(counts), np.flatnonzero(counts)
    covered, used = np.zeros(size), Counter()
    weight = np.arange(size) / (size - 1)
    for _ in range(ROUNDS):
        value = np.where(counts > 0, weight * np.exp(-STEP * covered / np.maximum(counts, 1)), 0)
        choice = _best_fill(value)
        combos = [[int(k)] for k in present]
        left = size - 1 - present
        while (open_ := np.flatnonzero(choice[left])).size:
            for i in open_:
                combos[i].append(int(choice[left[i]]))
            left = left - choice[left]
        added = np.zeros(size)
        for k, combo in zip(present, combos, strict=True):
            share = counts[k] / len(combo) / ROUNDS
            used[tuple(sorted(combo, reverse=True))] += share
            np.add.at(added, combo, share)
        covered += added * ROUNDS / np.maximum(counts, 1)
    scale = counts.sum() * ROUNDS / max((covered * counts).sum(), 1)
    return Counter({combo: share * scale for combo, share in used.items()})


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Whole sequences for ``counts`` pieces of each length (index: length; the last is
    a full sequence): combinations of lengths with their numbers of copies.

    Rounding uses the fractional solution's combinations up to some number of unused
    tokens, the fullest first, and leaves the other pieces to :func:`best_fit`. The
    number that gives the fewest sequences is taken; using none of them comes last."""
    used = sorted(configurations(counts).items(), key=lambda x: (-sum(x[0]), -x[1]))
    return min((_rounded(counts, used, unused) for unused in UNUSED_TOKENS), key=lambda p: sum(n for _, n in p))


def _rounded(counts: np.ndarray, used: list[tuple[tuple[int, ...], float]], unused: int) -> list[tuple[tuple[int, ...], int]]:
    left, out = counts.astype(np.int64).tolist(), []
    for combo, share in used:
        if sum(combo) < len(counts) - 1 - unused:
            break
        need = Counter(combo)
        copies = min(ceil(share), *(left[k] // n for k, n in need.items()))
        if copies > 0:
            out.append((combo, copies))
            for k, n in need.items():
                left[k] -= n * copies
    return out + best_fit(np.array(left))


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best fit with the longest pieces first, for groups of equal sequences at once."""
    size = len(counts)
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(size - 1, 0, -1):
        n = int(counts[length])
        while n:
            space = min((r for r in room if r >= length), default=0)
            if space:
                combo, copies = room[space].pop()
                if not room[space]:
                    del room[space]
            else:
                space, combo = size - 1, ()
                copies = -(-n // (space // length))
            fits = min(space // length, -(-n // copies))
            full = min(copies, n // fits)
            if full < copies:
                room.setdefault(space, []).append((combo, copies - full)) if combo else None
            room.setdefault(space - fits * length, []).append((combo + (length,) * fits, full))
            n -= full * fits
    return [x for group in room.values() for x in group]


def places(sequences: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, first sequence, pieces per sequence, offset):
    the pieces from that rank on go to these sequences, so many to each."""
    ranks, out, first = Counter(), {}, 0
    for combo, copies in sequences:
        offset = 0
        for length, n in sorted(Counter(combo).items(), reverse=True):
            out.setdefault(length, []).append((ranks[length], first, n, offset))
            ranks[length] += n * copies
            offset += n * length
        first += copies
    return {k: np.array(v, np.int64).T for k, v in out.items()}


def pack(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32`` and its
    ``sequence_id`` and ``offset``. Empty and null texts are a single end token; an
    empty table gives no rows. ``vocabulary`` is the content of a tokenizer file.
    """
    cut = stored(pieces(docs, vocabulary, length), "pieces")
    counts = np.zeros(length + 1, np.int64)
    for size, n in cut.groupBy("length").count().collect():  # at most one row per length
        counts[size] = n
    table = places(plan(counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty_like(ranks), np.empty_like(ranks)
            for size in np.unique(lengths):
                own = lengths == size
                first_rank, first_sequence, n, start = table[int(size)]
                k = np.searchsorted(first_rank, ranks[own], "right") - 1
                past = ranks[own] - first_rank[k]
                sequence[own], offset[own] = first_sequence[k] + past // n[k], start[k] + past % n[k] * size
            kept = [batch.column(c) for c in names[:5]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    ranked = numbered(cut.withColumn("_pos", F.struct("_pos", "piece")), ["length"], "rank").drop(*ROW)
    return ranked.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def vocabulary_text(path: str | None = None) -> str:
    """A tokenizer file's content; by default the byte-level one in ``TOKENIZER_DIR``.
    The driver reads it once and sends it along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return pack(read_documents(spark, data_dir), vocabulary_text())
