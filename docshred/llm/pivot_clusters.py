"""Exact k-means on integer vectors, pruned by a table of distances to fixed pivots.

Every vector's distances to a few pivots are computed and stored once.  By the triangle inequality
the difference of two distances to a pivot bounds the distance between the two points from below.
Each round measures the centroids' distances to the pivots and, for every vector, the exact integer
distance to the centroid with the smallest bound; other centroids are measured only where
their bound is not above it.  Rounds send out the centroids and bring back one sum per centroid and
component, added up on the executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshred.session import stage

#: Rows from which the pivots are chosen, those whose id has the smallest hash.
PIVOT_SAMPLE = 256
#: Components must stay below this, so that sums of squares are exact.
MOST = 1 << 26


def integers(vectors: Iterable[np.ndarray], scale: int) -> np.ndarray:
    """One row per vector with every component as ``floor(scale * x)``."""
    rows = np.floor(np.stack([np.asarray(v, dtype=np.float64) for v in vectors]) * scale)
    if (np.abs(rows) >= MOST).any():
        raise ValueError(f"components must be below {MOST // scale} for exact integer arithmetic")
    return rows.astype(np.int64)


def squared(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances, row by row."""
    apart = points - other
    return np.einsum("ij,ij->i", apart, apart)


def choose_pivots(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows far from each other, beginning with the first."""
    chosen, least = [0], squared(points, points[0])
    while len(chosen) < n and least.max() > 0:
        chosen.append(int(least.argmax()))
        least = np.minimum(least, squared(points, points[chosen[-1]]))
    return points[chosen]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(points, p) for p in pivots], axis=1).astype(np.float64))


def nearest(points: np.ndarray, far: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every point (ties: the smaller number) and its squared distance.
    ``far`` holds the points' distances to the pivots."""
    bound = np.abs(far[:, None, :] - pivot_distances(centroids, pivots)[None, :, :]).max(axis=2)
    cluster = bound.argmin(axis=1)
    best = squared(points, centroids[cluster])
    # The margin covers rounding in the roots: a centroid at the same distance is never ruled out.
    alive = bound * (1 - 1e-9) - 1e-6 <= np.sqrt(best.astype(np.float64))[:, None]
    alive[np.arange(len(points)), cluster] = False
    for c in range(len(centroids)):
        rows = np.flatnonzero(alive[:, c])
        found = squared(points[rows], centroids[c])
        nearer = (found < best[rows]) | ((found == best[rows]) & (c < cluster[rows]))
        cluster[rows[nearer]], best[rows[nearer]] = c, found[nearer]
    return cluster, best


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3, pivots: int = 8) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every row of
    ``vectors`` (``vec_id, embedding``) with exactly ``size`` components, none null or non-finite.

    Components are taken as ``floor(scale * x)``.  Centroids start as the ``clusters`` vectors whose
    ids have the smallest SHA-256 with the seed; each round assigns every vector to the nearest one
    and moves centroids to the floor of their vectors' mean.  Centroids without vectors stay.
    ``distance`` is squared, the inertias sum it over the cluster and over all, and
    ``centroid_sha256`` is the digest of the final centroid's components, joined by commas.

    Fewer vectors than clusters give fewer clusters.  Repeated rows each count; ids that repeat are
    ordered by their vectors, a null id counts as an empty one.  An empty table gives no rows."""
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "embedding").filter((F.size("embedding") == size) & sound)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(digest, "embedding").limit(max(clusters, PIVOT_SAMPLE)).select("embedding").collect()
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], result)
    sample = integers([r["embedding"] for r in first], scale)
    centroids, anchors = sample[:clusters], choose_pivots(sample, pivots)

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = integers(batch["embedding"], scale)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "point": [p.tobytes() for p in points.astype("<i4")],
                                    "far": [f.tobytes() for f in pivot_distances(points, anchors)]})

    table = stage(kept.mapInPandas(measure, f"vec_id {id_type}, point binary, far binary"), "pivot-table")

    def assigned(batch: pd.DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = np.frombuffer(b"".join(batch["point"]), dtype="<i4").reshape(-1, size).astype(np.int64)
        return points, *nearest(points, np.frombuffer(b"".join(batch["far"])).reshape(len(points), -1), centroids, anchors)

    def sums(centroids: np.ndarray) -> DataFrame:
        """``cluster, at, total``: sums by component, and the number of vectors as the last one."""
        def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(centroids), size + 1), dtype=np.int64)
            for batch in batches:
                points, cluster, _ = assigned(batch, centroids)
                for c in np.unique(cluster):
                    mine = points[cluster == c]
                    total[c] += np.append(mine.sum(axis=0), len(mine))
            cluster, at = np.indices(total.shape)
            yield pd.DataFrame({"cluster": cluster.ravel(), "at": at.ravel(), "total": total.ravel()})

        return table.mapInPandas(run, "cluster int, at int, total long").groupBy("cluster", "at").agg(F.sum("total").alias("total"))

    for _ in range(rounds):
        total = np.zeros((len(centroids), size + 1), dtype=np.int64)
        for cluster, at, n in sums(centroids).collect():
            total[cluster, at] = n
        filled = total[:, -1] > 0
        moved = centroids.copy()
        moved[filled] = total[filled, :-1] // total[filled, -1:]
        if (moved == centroids).all():  # every further round would repeat this one
            break
        centroids = moved

    def label(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})

    labelled = stage(table.mapInPandas(label, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = dict(labelled.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return labelled.select("vec_id", "cluster", "distance",
                           of_cluster([inertia.get(c, 0) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
