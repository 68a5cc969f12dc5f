"""Hard negatives against a search over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftwell.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id string, score string"


def brute_force(rows, anchors, positives=5, negatives=10):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, v in whole:
        if i in anchors:
            scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, other, w in whole if j != i)
            for p, pid in [(-s, j) for s, j, other in scored if other == label][:positives]:
                found = [(-s, j) for s, j, other in scored if other != label and 30 * p <= -100 * s <= 90 * p][:negatives]
                out |= {(i, pid, rank, j, p, s) for rank, (s, j) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    """Close groups with mixed labels, ties, nulls and vectors of other lengths, made up for the test."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, int(rng.integers(4)), (0.4 * (centres[i % 12] + rng.normal(size=8) * rng.choice([0.02, 0.5]))).astype("f4").tolist()) for i in range(700)]
    rows += [(700 + i, i % 3, rows[5][2]) for i in range(60)]
    rows += [(800, None, rows[1][2]), (810, 1, None), (None, 1, rows[1][2]), (820, 1, [None] * 8), (830, 1, [float("nan")] + [0.1] * 7), (840, 2, [float("inf")] * 8)]
    return rows + [(850, 1, [0.5, 0.5]), (860, 1, []), (870, 2, [0.3] * 11), (880, 9, rows[2][2])]


@pytest.mark.parametrize("per_block", [4096, 20])
def test_all_pairs(spark, monkeypatch, vectors, per_block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", per_block)
    table = spark.createDataFrame([(*v, "clash", "clash") for v in vectors], SCHEMA).repartition(5)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == brute_force(vectors, range(0, 900, 10)) and len(found) > 1000
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_spanning_tree():
    points = np.random.default_rng(1).normal(size=(40, 3))
    parent, edges = hard_negatives.spanning_tree(points)
    distance = np.linalg.norm(points[:, None] - points[None], axis=2)
    joined, total = {0}, 0.0
    while len(joined) < 40:
        length, new = min((distance[a, b], b) for a in joined for b in range(40) if b not in joined)
        joined.add(new)
        total += length
    assert edges[0] == 0 and edges.sum() == pytest.approx(total) and parent[0] == -1 and (parent[1:] >= 0).all()
