"""Document quality by attention-based multiple-instance learning.

Labels are known for whole documents, but often a part of one gives it away. Every
passage is encoded; gated attention, learned from the document labels alone, decides
how much each passage counts, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.llm.common import read_documents

PASSAGE_WORDS = 64
SAMPLE_ROWS = 6000  # labelled documents to learn from, at most
SAMPLE_PASSAGES = 32  # passages to learn from in each of them, at most; scores use all
GOOD = 0.7  # score from which a document is predicted to be of good quality
HIDDEN, GATE, STEPS, RATE, DECAY = 16, 8, 300, 0.02, 1e-4
#: Kinds of characters whose share in a passage is a feature.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#$%&*+=<>@^_~\\/", b".,;:", b"()[]{}'\"`-", bytes(range(128, 256)))
SURFACE = len(KINDS) + 5
WORDS = 256  # words share so many features by their hash
FEATURES = SURFACE + WORDS


def passages(text: bytes | None, at_most: int | None = None) -> np.ndarray:
    """Features of each run of 64 words of a UTF-8 text: figures of its surface, and which
    words it has. ``at_most``: so many runs, spread evenly over the text. A text without
    words is one passage of zeros."""
    words = (text or b"").split()
    starts = range(0, len(words), PASSAGE_WORDS)
    if at_most and len(starts) > at_most:
        starts = [starts[i * len(starts) // at_most] for i in range(at_most)]
    rows = np.zeros((len(starts) or 1, FEATURES), np.float32)
    for row, start in zip(rows, starts):
        own = words[start : start + PASSAGE_WORDS]
        joined = b"".join(own)
        shares = [(len(joined) - len(joined.translate(None, kind))) / len(joined) for kind in KINDS]
        repeats = sum(map(eq, own, own[1:])) / len(own)
        row[:SURFACE] = [*shares, len(set(own)) / len(own), repeats, len(own) / PASSAGE_WORDS, min(len(joined) / len(own) / 10, 3), 1]
        row[SURFACE:] = np.bincount([crc32(w.lower()) % WORDS for w in own], minlength=WORDS) / len(own) ** 0.5
    return rows


class AttentionModel:
    """Gated attention over passage encodings, with one layer on either side."""

    shapes = {"encode": (FEATURES, HIDDEN), "attend": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "weigh": (GATE,), "score": (HIDDEN,), "bias": (1,)}

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.weights = {k: random.normal(0, s[0] ** -0.5, s) for k, s in self.shapes.items()}
        self.weights["encode"] *= (FEATURES / SURFACE) ** 0.5
        self.weights["encode"][SURFACE:] = 0  # words count for nothing until labels say so
        self.weights["bias"][:] = 0

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``x``: passages of all documents in a row; ``starts``: where each document begins."""
        w, sizes = self.weights, np.diff([*starts, len(x)])
        h = np.tanh(x @ w["encode"].astype(x.dtype)).astype(float)
        a, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = np.exp((a * g) @ w["weigh"])
        share = e / np.repeat(np.add.reduceat(e, starts), sizes)
        bag = np.add.reduceat(share[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["bias"], -30, 30)))
        return {"h": h, "a": a, "g": g, "share": share, "bag": bag, "p": p, "sizes": sizes}

    def gradients(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, starts)
        h, a, g, share = f["h"], f["a"], f["g"], f["share"]
        wrong = (f["p"] - label) / len(label)
        to_bag = np.repeat(wrong[:, None] * w["score"], f["sizes"], axis=0)
        value = (to_bag * h).sum(1)
        to_logit = share * (value - np.repeat(np.add.reduceat(share * value, starts), f["sizes"]))
        to_gated = to_logit[:, None] * w["weigh"]
        to_a, to_g = to_gated * g * (1 - a**2), to_gated * a * g * (1 - g)
        to_h = (share[:, None] * to_bag + to_a @ w["attend"].T + to_g @ w["gate"].T) * (1 - h**2)
        return {"encode": x.T @ to_h.astype(x.dtype), "attend": h.T @ to_a, "gate": h.T @ to_g, "weigh": to_logit @ (a * g), "score": f["bag"].T @ wrong, "bias": wrong.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], label: np.ndarray) -> AttentionModel:
        """Adam on all documents at once."""
        x, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])
        mean, square = ({k: np.zeros(s) for k, s in self.shapes.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            for k, gradient in self.gradients(x, starts, label).items():
                gradient = gradient + DECAY * self.weights[k]
                mean[k] += 0.1 * (gradient - mean[k])
                square[k] += 0.01 * (gradient**2 - square[k])
                self.weights[k] -= RATE * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``quality`` of ``SAMPLE_ROWS`` of the documents (doc_id, text) that ``labels``
    (doc_id, quality) covers, chosen by the hash of their id. Of rows with the same id, one is taken."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    rows = docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id")
    return rows.agg(F.max_by("text", F.xxhash64("text")).cast("binary").alias("text"), F.max("quality").cast("long").alias("quality")).drop("doc_id")


def train(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Learn from a :func:`labelled_sample`. Without any labels, every score is a half."""
    rows = labelled_sample(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([passages(t.as_py(), SAMPLE_PASSAGES).astype(np.float16).tobytes() for t in batch.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([features, batch.column(1)], ["features", "quality"])

    found = rows.mapInArrow(run, "features binary, quality long").collect()  # bounded by the sample's rows and passages
    model = AttentionModel()
    if not found:
        model.weights["score"][:] = 0
        return model
    found.sort(key=lambda r: (r["features"], r["quality"]))
    bags = [np.frombuffer(r["features"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in found]
    return model.fit(bags, np.array([r["quality"] for r in found], np.float64))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Replace ``text`` by ``score`` (0 to 1) and ``predicted`` (1: good) in every row. The
    text alone decides; null and empty ones are scored as a passage without words."""
    others = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.forward(passages(t.as_py()), np.array([0]))["p"][0] for t in batch.column("text")], float)
            new = [pa.array(scores, pa.float64()), pa.array((scores >= GOOD).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *new], [*others, "score", "predicted"])

    types = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, ", ".join([*types, "score double, predicted int"]))


def classify(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Learn from labelled documents that aren't ``held_out``, and score all of ``docs``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return score_quality(docs, train(docs.where("not held_out"), labels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return classify(read_documents(spark, data_dir), read_documents(spark, data_dir, "labels"), held_out)
