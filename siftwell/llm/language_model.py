"""Scoring texts with a log-bilinear neural language model.

The two tokens before a position predict its vector linearly, and a token is the
likelier the better its own vector fits. Tasks train copies of the model in numpy
with noise-contrastive estimation on their share of the corpus, and the copies are
averaged. For scoring, matrix products give the normalising sums of all pairs of
context tokens at once, so every token has an exact probability.

The model knows the most frequent words and groups the others by their last letters.
Within a group a word is as likely as its smoothed share of the group's tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import read_documents
from siftwell.operators.sinks import stored

WORDS, GROUPS, SIZE = 1536, 512, 16  # words and word groups in the model, length of a vector
SYMBOLS = WORDS + GROUPS
END = b""  # token after the last word; no word is empty
COUNTED_SHARE = 500_000  # tasks hold the counts of words that make up one token in so many, which are no more than that; a join looks up the others
SMOOTHING = 0.1
ROUNDS, BATCH, NOISE, RATE = 3, 2048, 128, 0.05
CHUNK = 64
SHAPES = {"context": (SYMBOLS, SIZE), "target": (SYMBOLS, SIZE), "near": (SIZE, SIZE), "far": (SIZE, SIZE), "bias": (SYMBOLS,)}


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text, split at ASCII white space, with A-Z in lower case; then the end."""
    return [*(text or b"").lower().split(), END]


def word_group(word: bytes) -> int:
    return crc32(word[-3:]) % GROUPS


@dataclass
class Vocabulary:
    """Token counts of the training texts. ``words`` maps the most frequent tokens to their
    place in ``counts`` and ``symbols``; ``group_mass`` is the smoothed number of tokens in
    each group, one unseen word included."""

    words: dict[bytes, int]
    counts: np.ndarray
    symbols: np.ndarray
    group_mass: np.ndarray
    symbol_counts: np.ndarray
    total: int
    distinct: int

    def symbols_of(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Model symbols of tokens, and their places in ``counts`` (-1: not among ``words``)."""
        places = np.fromiter(map(self.words.get, found, repeat(-1)), np.int64, len(found))
        symbols = self.symbols[places]
        rare = np.flatnonzero(places < 0)
        symbols[rare] = [WORDS + word_group(found[i]) for i in rare]
        return symbols, places


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(token, word_group, n)`` over all ``text`` values (UTF-8)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
            if len(counts) > 500_000:
                yield table(counts)
                counts = Counter()
        yield table(counts)

    def table(counts: Counter) -> pa.RecordBatch:
        found = list(counts)
        columns = [pa.array(found, pa.binary()), pa.array(map(word_group, found), pa.int32()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["token", "word_group", "n"])

    rows = texts.select("text").mapInArrow(run, "token binary, word_group int, n long")
    return rows.groupBy("token", "word_group").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather from the token counts what tasks hold; its size doesn't grow with the corpus."""
    groups = counts.groupBy("word_group").agg(F.sum("n"), F.count(F.lit(1))).collect()
    total = sum(g[1] for g in groups)
    top = counts.where(F.col("n") * COUNTED_SHARE >= total).toArrow().to_pylist()
    top.sort(key=lambda r: (r["token"] != END, -r["n"], r["token"]))  # the end is always a symbol of its own
    mass, seen = np.full(GROUPS, SMOOTHING), np.zeros(SYMBOLS)
    for group, n, distinct in groups:
        mass[group] += n + SMOOTHING * distinct
        seen[WORDS + group] = n
    for i, row in enumerate(top[:WORDS]):
        mass[row["word_group"]] -= row["n"] + SMOOTHING
        seen[WORDS + row["word_group"]] -= row["n"]
        seen[i] = row["n"]
    symbols = [i if i < WORDS else WORDS + row["word_group"] for i, row in enumerate(top)]
    return Vocabulary(
        words={row["token"]: i for i, row in enumerate(top)},
        counts=np.array([row["n"] for row in top] + [0], np.float64),
        symbols=np.array([*symbols, 0], np.int64),
        group_mass=np.maximum(mass, SMOOTHING),
        symbol_counts=np.maximum(seen, 0),
        total=total,
        distinct=sum(g[2] for g in groups),
    )


class Model:
    """Parameters by name, all parts of one flat array."""

    def __init__(self, flat: np.ndarray):
        self.flat, start = flat, 0
        for name, shape in SHAPES.items():
            end = start + int(np.prod(shape))
            setattr(self, name, flat[start:end].reshape(shape))
            start = end

    @classmethod
    def untrained(cls, symbol_counts: np.ndarray) -> Model:
        """Small random context vectors; the biases alone give each symbol its frequency."""
        model = cls(np.zeros(sum(int(np.prod(s)) for s in SHAPES.values()), np.float32))
        model.context[:] = np.random.default_rng(0).normal(0, 0.3, SHAPES["context"])
        model.near[:], model.far[:] = np.eye(SIZE), np.eye(SIZE) / 2
        model.bias[:] = np.log((symbol_counts + 1) / (symbol_counts.sum() + SYMBOLS))
        return model

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables ``near[c1, w]``, ``far[c2, w]`` and ``norm[c1, c2]``: the natural logarithm of
        P(w | c2 c1) is near + far - norm. The sum over all w that normalises a pair of
        contexts is an entry of one matrix product."""
        near = self.context @ self.near @ self.target.T
        far = self.context @ self.far @ self.target.T + self.bias
        a, b = near.max(1, keepdims=True), far.max(1, keepdims=True)
        return near, far, np.log(np.maximum(np.exp(near - a) @ np.exp(far - b).T, 1e-37)) + a + b.T


def contexts(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each position; before a text stand ends
    (symbol 0), and ``ends`` has the positions of the texts' own."""
    near, far = np.zeros_like(symbols), np.zeros_like(symbols)
    near[1:], far[2:] = symbols[:-1], symbols[:-2]
    far[ends[:-1] + 1] = 0
    return near, far


class Trainer:
    """Noise-contrastive estimation: tell the corpus' tokens from draws by frequency.
    Later rounds take smaller steps."""

    def __init__(self, model: Model, symbol_counts: np.ndarray, number: int):
        self.model, self.steps = model, Model(np.full_like(model.flat, 1e-6))
        self.rate, self.random = RATE / (1 + number), np.random.default_rng(number)
        noise = (symbol_counts + 1) / (symbol_counts.sum() + SYMBOLS)
        self.cumulated, self.log_noise = np.cumsum(noise), np.log(noise * NOISE).astype(np.float32)

    def learn(self, near: np.ndarray, far: np.ndarray, token: np.ndarray) -> None:
        m = self.model
        near_vectors, far_vectors = m.context[near], m.context[far]
        predicted = near_vectors @ m.near + far_vectors @ m.far
        drawn = np.minimum(np.searchsorted(self.cumulated, self.random.random(NOISE)), SYMBOLS - 1)
        true = m.target[token]
        wrong_true = 1 / (1 + np.exp(-((predicted * true).sum(1) + m.bias[token] - self.log_noise[token]))) - 1
        wrong_drawn = predicted @ -m.target[drawn].T
        wrong_drawn -= m.bias[drawn] - self.log_noise[drawn]
        np.exp(wrong_drawn, out=wrong_drawn)
        wrong_drawn += 1
        np.reciprocal(wrong_drawn, out=wrong_drawn)
        to_predicted = wrong_true[:, None] * true + wrong_drawn @ m.target[drawn]
        self.add("near", near_vectors.T @ to_predicted)
        self.add("far", far_vectors.T @ to_predicted)
        self.add_rows("context", np.concatenate([near, far]), np.concatenate([to_predicted @ m.near.T, to_predicted @ m.far.T]))
        self.add_rows("target", np.concatenate([token, drawn]), np.concatenate([wrong_true[:, None] * predicted, wrong_drawn.T @ predicted]))
        self.add("bias", np.bincount(np.concatenate([token, drawn]), np.concatenate([wrong_true, wrong_drawn.sum(0)]), SYMBOLS))

    def add_rows(self, name: str, rows: np.ndarray, gradient: np.ndarray) -> None:
        cells = (rows[:, None] * SIZE + np.arange(SIZE)).ravel()
        self.add(name, np.bincount(cells, gradient.ravel(), SYMBOLS * SIZE).reshape(SYMBOLS, SIZE))

    def add(self, name: str, gradient: np.ndarray) -> None:
        """A step of Adagrad: the more a parameter has moved, the smaller its steps."""
        gradient, steps = np.asarray(gradient, np.float32), getattr(self.steps, name)
        steps += gradient * gradient
        getattr(self.model, name)[:] -= self.rate * gradient / np.sqrt(steps)


def train(texts: DataFrame, words: Vocabulary) -> Model:
    """Train on every row of ``texts`` (text, part) once: in round r, on those with part r.
    Every task starts from the last round's average and counts by its number of tokens."""
    model = Model.untrained(words.symbol_counts)
    for number in range(ROUNDS):
        flat = model.flat

        def run(batches: Iterator[pa.RecordBatch], flat=flat, number=number) -> Iterator[pa.RecordBatch]:
            trainer, learned = Trainer(Model(flat.copy()), words.symbol_counts, number), 0
            for batch in batches:
                found = [tokens(t.as_py()) for t in batch.column(0)]
                symbols, _ = words.symbols_of([t for own in found for t in own])
                near, far = contexts(symbols, np.cumsum([len(own) for own in found]) - 1)
                order = trainer.random.permutation(len(symbols))
                for start in range(0, len(order), BATCH):
                    own = order[start : start + BATCH]
                    trainer.learn(near[own], far[own], symbols[own])
                learned += len(symbols)
            if learned:
                parts = trainer.model.flat.astype(np.float64).reshape(-1, CHUNK) * learned
                values = pa.FixedSizeListArray.from_arrays(pa.array(parts.ravel()), CHUNK).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array(np.full(len(parts), learned)), values], ["chunk", "learned", "v"])

        trained = texts.where(F.col("part") == number).select("text").mapInArrow(run, "chunk long, learned long, v array<double>")
        sums = trained.groupBy("chunk").agg(F.sum("learned"), *[F.sum(F.get("v", F.lit(i))) for i in range(CHUNK)])
        rows = np.array(sums.orderBy("chunk").collect(), np.float64)  # one row per chunk of parameters
        if len(rows):
            model = Model((rows[:, 2:] / rows[:, 1:2]).astype(np.float32).ravel())
    return model


@lru_cache(maxsize=1)
def _tables(flat: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return Model(np.frombuffer(flat, np.float32)).log_probabilities()


def score(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: Model) -> DataFrame:
    """Add ``n_tokens, n_known, train_tokens, base_score`` and ``score`` to the rows of
    ``docs`` (text and any other columns); ``text`` is dropped. ``base_score`` is the log10
    probability by smoothed token frequency, ``score`` the model's."""
    others = [c for c in docs.columns if c != "text"]
    flat, log_total = model.flat.tobytes(), float(np.log10(words.total + SMOOTHING * (words.distinct + 1)))
    log_counts, log_mass = np.log10(words.counts + SMOOTHING), np.log10(words.group_mass)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near_table, far_table, norm = _tables(flat)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = tokens(text.as_py())
                symbols, places = words.symbols_of(found)
                near, far = contexts(symbols, np.array([len(found) - 1]))
                logs = near_table[near, symbols].astype(np.float64) + far_table[far, symbols] - norm[near, far]
                grouped, known = symbols >= WORDS, places >= 0
                own = log_counts[places[known]]
                within = log_counts[places[known & grouped]].sum() - log_mass[symbols[grouped] - WORDS].sum()
                rare = Counter(found[i] for i in np.flatnonzero(~known))
                rows.append((len(found), int(known.sum()), own.sum() - len(found) * log_total, logs.sum() / np.log(10) + within, rare))
            n, n_known, base, total, rare = zip(*rows, strict=True) if rows else ((),) * 5
            lists = [pa.array([list(f(r)) for r in rare], kind) for f, kind in ((Counter.keys, pa.list_(pa.binary())), (Counter.values, pa.list_(pa.int64())))]
            numbers = [pa.array(n, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()), pa.array(total, pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *numbers, *lists], [*others, *names])

    names = ["n_tokens", "n_known", "base_score", "score", "rare", "times"]
    types = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    types += ["n_tokens long, n_known long, base_score double, score double, rare array<binary>, times array<long>"]
    scored = docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, ", ".join(types))
    hashes = F.transform("rare", lambda t: F.xxhash64(t))
    scored = stored(scored.select("*", hashes.alias("hashes"), F.monotonically_increasing_id().alias("_row")).drop("rare"), "scored-texts")

    # None of the other words holds many tokens, so the join is even.
    rare = scored.select("_row", F.explode(F.arrays_zip("hashes", "times")).alias("r")).select("_row", F.col("r.hashes").alias("hash"), F.col("r.times").alias("times"))
    rest = rare.join(counts.select(F.xxhash64("token").alias("hash"), "n"), "hash", "left").groupBy("_row")
    rest = rest.agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("log_rest"), F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("known_rest"))
    log_rest = F.coalesce("log_rest", F.lit(0.0))
    return scored.join(rest, "_row", "left").select(
        *others,
        "n_tokens",
        (F.col("n_known") + F.coalesce("known_rest", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + log_rest).alias("base_score"),
        (F.col("score") + log_rest).alias("score"),
    )


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the documents (doc_id, text) that aren't ``held_out`` and score them all.

    Null and empty texts consist of the end alone; rows with a null id are trained on.
    Repeated rows are scored, and learned from, each time. An empty table gives no rows."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    texts = docs.where("not held_out").select(F.col("text").cast("binary").alias("text"), F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(ROUNDS)).alias("part"))
    counts = stored(count_tokens(texts), "token-counts")
    words = vocabulary(counts)
    return score(docs, counts, words, train(texts, words))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(read_documents(spark, data_dir), held_out)
