"""Mining hard negatives for anchors among labelled vectors.

An anchor's positives are the rows of its own label that score highest; its hard
negatives are rows of other labels that score nearly as high as a positive. A score is
the inner product of two vectors rounded down to whole steps, so equal scores are equal
everywhere.

Anchors are taken in blocks of bounded size. Those of a block form a spanning tree with
short edges, and each task walks it for its own rows: a row's score at the parent, plus
or minus the edge's length times the row's norm, bounds its score at the child. Only
rows whose bounds meet the range of scores still wanted there are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.operators.sinks import stored, work_dir

ANCHORS_PER_BLOCK = 4096
FOUND = "anchor_id long, vec_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_steps(vectors: pa.Array, steps: int, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``floor(steps * x)`` for every component, as a matrix of at least ``width`` columns,
    and which rows have finite components only. Missing components at the end are 0, and
    those past ``width``, if it is given, are left out."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(steps * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    width = width or int(lengths.max(initial=0))
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    finite = np.ones(len(lengths), bool)
    finite[row[~np.isfinite(values)]] = False
    used = column < width
    out = np.zeros((len(lengths), width))
    out[row[used], column[used]] = values[used]
    out[~finite] = 0
    return out, finite


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent of each vector (-1 for the first) and the length of the edge to it, in a tree
    whose edges are as short as possible: the vector nearest to the tree joins it next."""
    parent = np.zeros(len(vectors), np.int64)
    parent[:1] = -1
    nearest = ((vectors - vectors[:1]) ** 2).sum(1)
    nearest[:1] = np.inf
    outside = np.ones(len(vectors), bool)
    outside[:1] = False
    while outside.any():
        new = int(nearest.argmin())
        outside[new], nearest[new] = False, np.inf
        squared = ((vectors - vectors[new]) ** 2).sum(1)
        closer = outside & (squared < nearest)
        parent[closer], nearest[closer] = new, squared[closer]
    return parent, np.where(parent < 0, 0, np.sqrt(((vectors - vectors[parent]) ** 2).sum(1)))


@dataclass
class Search:
    """For each anchor, the first ``count`` rows, by score and then id, in each of its
    ranges of scores from ``low`` to ``high``; of its own label or of all others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edges: np.ndarray
    low: np.ndarray
    high: np.ndarray
    count: int
    own_label: bool
    steps: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        children = [np.flatnonzero(self.parent == i) for i in range(len(self.ids))]
        # Rounding must not make a bound too narrow.
        edges = self.edges * (1 + 1e-9) + np.linalg.norm(self.vectors, axis=1) * 1e-12
        least = self.low.copy()
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(self.ids)
        for batch in batches:
            rows, finite = whole_steps(batch.column(2), self.steps, self.vectors.shape[1])
            ids, labels = (batch.column(i).to_numpy()[finite] for i in (0, 1))
            rows = rows[finite]
            norms = np.linalg.norm(rows, axis=1)
            start = rows @ self.vectors[0]
            todo = [(0, start, start)]
            while todo:
                node, low, high = todo.pop()
                if node:
                    low, high = low - edges[node] * norms, high + edges[node] * norms
                wanted = ((labels == self.labels[node]) == self.own_label) & (ids != self.ids[node])
                at = np.flatnonzero(wanted & (high >= least[node].min()) & (low <= self.high[node].max()))
                scores = (rows if len(at) == len(rows) else rows[at]) @ self.vectors[node]
                low[at] = high[at] = scores
                new = (scores >= least[node].min()) & (scores <= self.high[node].max())
                if new.any():
                    best[node], least[node] = self._first(node, np.append(best[node][0], scores[new]), np.append(best[node][1], ids[at[new]]))
                todo += [(int(child), low, high) for child in children[node]]
        counts = [len(own) for own, _ in best]
        scores, ids = (np.concatenate([b[i] for b in best]).astype(np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, counts)), pa.array(ids), pa.array(scores)], ["anchor_id", "vec_id", "score"])

    def _first(self, node: int, scores: np.ndarray, ids: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """The rows that are among the first in any range, and the score that each range
        asks for from now on."""
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        low, high = self.low[node][:, None], self.high[node][:, None]
        inside = (scores >= low) & (scores <= high)
        taken = inside & (inside.cumsum(1) <= self.count)
        lowest = np.where(taken, scores, np.inf).min(1)
        kept = taken.any(0)
        return (scores[kept], ids[kept]), np.where(taken.sum(1) == self.count, lowest, self.low[node])


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    steps: int = 256,
) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, label, both integers, and embedding) for
    the rows that ``anchor`` holds for.

    For each anchor and each of its first ``positives`` rows of the same label, the first
    ``negatives`` rows of other labels whose score is at least ``percent[0]`` and at most
    ``percent[1]`` per cent of the positive's. Higher scores come first, then smaller ids.
    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.

    Rows without id, label or vector, and those with a null or non-finite component, take
    no part. Missing components at the end of a short vector are 0. A repeated row counts
    each time, but is an anchor once. Scores are exact up to 2 ** 53. An anchor without
    positives, or none that leaves a range of scores, has no rows, nor has an empty table."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", anchor.alias("anchor"))
    rows = rows.where("vec_id is not null and label is not null and embedding is not null")
    anchors = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = stored(anchors.select("vec_id", "row.*"), "anchors")
    rows = rows.drop("anchor")
    blocks = -(-anchors.count() // ANCHORS_PER_BLOCK)
    path = work_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(path)
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        matrix, finite = whole_steps(own.column("embedding"), steps)
        if not finite.any():
            continue
        ids, labels = (own.column(c).to_numpy()[finite] for c in ("vec_id", "label"))
        matrix = matrix[finite]
        tree = spanning_tree(matrix)
        everything = np.full((len(ids), 1), np.inf)
        search = Search(ids, labels, matrix, *tree, -everything, everything, positives, True, steps)
        near = stored(_ranked(rows.mapInArrow(search, FOUND), ["anchor_id"], positives).withColumnRenamed("vec_id", "positive_id"), "positives")

        low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        place = {int(i): k for k, i in enumerate(ids)}
        for row in near.collect():  # a fixed number for each anchor of the block
            k = place[row.anchor_id], row.rank - 1
            low[k], high[k] = -(-percent[0] * row.score // 100), percent[1] * row.score // 100
        search = Search(ids, labels, matrix, *tree, low, high, negatives, False, steps)
        near = near.select("anchor_id", "positive_id", F.col("score").alias("positive_score"))
        both = rows.mapInArrow(search, FOUND).join(F.broadcast(near), "anchor_id")
        both = both.where((100 * F.col("score")).between(percent[0] * F.col("positive_score"), percent[1] * F.col("positive_score")))
        found = _ranked(both, ["anchor_id", "positive_id"], negatives)
        found.selectExpr("anchor_id", "positive_id", "rank", "vec_id AS negative_id", "positive_score", "score AS negative_score").write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)


def _ranked(found: DataFrame, by: list[str], count: int) -> DataFrame:
    """The first ``count`` of the rows that the tasks found for each ``by``."""
    rank = F.expr(f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY score DESC, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= count)
