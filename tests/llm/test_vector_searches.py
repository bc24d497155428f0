"""Hard negatives and vector clusters against plain Python versions."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docshred.llm import hard_negatives, pivot_clusters

VECTORS = "vec_id long, embedding array<float>, label int, clash string"


def made_up_vectors(n: int, dims: int) -> list[tuple]:
    """Clustered vectors, with repeats, ties and every kind of unusable row."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, dims))
    rows = [(i, [float(x) for x in (centres[i % 6] + rng.normal(size=dims) * 0.7) / 9], int(rng.integers(0, 4)), "x") for i in range(n)]
    rows += [(n + i, rows[3 * i][1], rows[i][2], None) for i in range(30)]
    bad = [None, [None] + [0.1] * (dims - 1), [math.nan] + [0.1] * (dims - 1), [math.inf] + [0.1] * (dims - 1)]
    return rows + [(5000 + i, v, 1, "x") for i, v in enumerate(bad)] + [(6000, rows[0][1], None, "x")]


def usable(rows: list[tuple], dims: int) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == dims and all(x is not None and math.isfinite(x) for x in r[1])]


def scaled(row: tuple, scale: int) -> list[int]:
    return [math.floor(scale * float(np.float32(x))) for x in row[1]]


@pytest.mark.parametrize("batch", [7, 1000])
def test_hard_negatives_match_a_full_comparison(spark, batch, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    rows = made_up_vectors(400, 20)
    kept = [(i, scaled(r, 256), r[2]) for r in usable(rows, 20) if r[2] is not None for i in [r[0]]]
    want = set()
    for anchor, a, label in kept:
        if anchor % 10:
            continue
        scores = sorted((-sum(map(int.__mul__, a, v)), i, other == label) for i, v, other in kept if i != anchor)
        for positive in [s for s in scores if s[2]][:5]:
            window = [s for s in scores if not s[2] and -80 * positive[0] <= -100 * s[0] <= -100 * positive[0]]
            want |= {(anchor, positive[1], rank, s[1], -positive[0], -s[0]) for rank, s in enumerate(window[:5], 1)}
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 10 == 0, batch=batch)
    rows = [tuple(r) for r in found.collect()]
    assert len(want) > 300 and len(rows) == len(want) and set(rows) == want


def test_clusters_match_plain_k_means(spark):
    rows = made_up_vectors(300, 12) + [(7000, [0.5] * 11, 1, "x"), (7001, [], 1, "x")]
    points = {r[0]: scaled(r, 1024) for r in usable(rows, 12)}
    order = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:8]]
    square = lambda p, c: sum((x - y) ** 2 for x, y in zip(p, c))
    place = lambda: {i: min((square(p, c), k) for k, c in enumerate(centroids)) for i, p in points.items()}
    for _ in range(10):
        found = place()
        for k in range(8):
            mine = [points[i] for i, (_, c) in found.items() if c == k]
            centroids[k] = [sum(x) // len(mine) for x in zip(*mine)] if mine else centroids[k]
    found = place()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for d, c in found.values() if c == k) for k in range(8)]
    want = {(i, c, d, inertia[c], sum(inertia), digests[c]) for i, (d, c) in found.items()}
    got = pivot_clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), size=12).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_nothing_from_empty_tables_and_few_clusters_from_few_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 100 == 0).count() == 0
    assert pivot_clusters.cluster_vectors(none).count() == 0
    few = spark.createDataFrame([(1, [0.5, 1.0], 1, "x"), (2, [0.5, 1.0], 1, "x"), (None, [9.0, 1.0], 2, "x")], VECTORS)
    assert {(r.vec_id, r.distance) for r in pivot_clusters.cluster_vectors(few, size=2).collect()} == {(1, 0), (2, 0), (None, 0)}
    assert hard_negatives.mine_hard_negatives(few, F.col("vec_id") == 1).count() == 0
