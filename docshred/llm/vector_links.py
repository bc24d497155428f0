"""Near-duplicate vectors through an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells; a vector lies in the cell
of its nearest code in either half.  A vector's search visits the cells nearest to it, up to the
distance that gives the target recall, and every link found is verified by its cosine.  Of two
cells only the one with the lower number is searched from, so a pair is compared once and
counts for both vectors or for neither.  Visited cells are compared in blocks of bounded size; a
block returns counts and the components of its links, never pairs.  Copies of one vector are
compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshred.operators.graph import linked_components
from docshred.session import stage

#: Vectors that the codebooks are fitted on, those with the smallest hash of their id.
SAMPLE = 20_000
#: Vectors aimed at in a cell, and compared at most in one block on either side.
CELL, BLOCK = 64, 1024


def fit_codes(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k-means codes, starting from evenly spaced rows."""
    codes = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        near = (rows @ codes.T - (codes ** 2).sum(axis=1) / 2).argmax(axis=1)
        for i in np.unique(near):
            codes[i] = rows[near == i].mean(axis=0)
    return np.unique(codes, axis=0)


def least_distances(half: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest code of each row, and the squared distance from the row to the region of every
    code: to the plane that separates it from the nearest one's."""
    square = ((half[:, None, :] - codes[None, :, :]) ** 2).sum(axis=2)
    near = square.argmin(axis=1)
    apart = np.sqrt(((codes[near][:, None, :] - codes[None, :, :]) ** 2).sum(axis=2))
    plane = (square - square[np.arange(len(half)), near][:, None]) / (2 * np.where(apart > 0, apart, 1))
    return near, np.where(apart > 0, np.maximum(plane, 0), 0) ** 2


def search_reach(similar: float, recall: float, size: int) -> float:
    """Squared distance to a cell up to which a search visits it.

    Unit vectors with a cosine of ``similar`` are ``2 - 2 * similar`` apart (squared).  To lie in
    another cell, a vector must have moved past one plane in either half.  The share of a random
    direction that falls on two given axes follows a Beta(1, size / 2 - 1) distribution, whose
    quantile at ``recall`` is therefore the share of the distance that a search must cover."""
    share = 1 - (1 - recall) ** (2 / (size - 2)) if size > 2 else 1.0
    return (2 - 2 * similar) * share + 1e-9


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare_block(block: pd.DataFrame, similar: float) -> pd.DataFrame:
    """Links between the visitors and the members of one block: for every linked vector the number
    of its links and the smallest id of its component in the block.  Members visit their own cell
    too, so a link counts for the member only if the visitor is a guest from another cell."""
    visitor = block["visits"].to_numpy(dtype=bool)
    if visitor.all() or not visitor.any():
        return pd.DataFrame({"id": [], "links": [], "root": []})
    ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
    rows = unit(block["vector"])
    a, b = np.flatnonzero(visitor), np.flatnonzero(~visitor)
    linked = rows[a] @ rows[b].T >= similar
    left, right = np.nonzero(linked)
    left, right = a[left], b[right]
    names, place = np.unique(ids, return_inverse=True)
    left, right, root = place[left], place[right], np.arange(len(names))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    links = np.zeros(len(names), dtype=np.int64)
    links[place[a]] += linked @ copies[b]
    guest = block["guest"].to_numpy(dtype=bool)[a]
    links[place[b]] += copies[a[guest]] @ linked[guest]
    found = np.flatnonzero((links > 0) | (root != np.arange(len(names))))
    return pd.DataFrame({"id": names[found], "links": links[found], "root": names[root[found]]})


def linked_vectors(vectors: DataFrame, similar: float = 0.93, recall: float = 0.999) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding,
    label``; integer ids, vectors of one length).

    Rows with equal labels and a cosine of at least ``similar`` are linked; a link at just that
    cosine is found with probability ``recall``, closer ones more surely, and 1 finds all at the
    cost of visiting most cells.  Null labels, null or
    zero vectors and vectors with a null, infinite or undefined component link with nothing.
    ``component_id`` is the smallest id reachable by links and ``kept`` marks the row that has it.
    Repeated vectors each give a row; an empty table gives none."""
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    distinct = stage(vectors.filter(usable).groupBy("label", F.col("embedding").alias("vector"))
                     .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    total = distinct.agg(F.count("*"), F.approx_count_distinct("label")).first()
    if not total[0]:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    sample = unit(distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"])
    half = sample.shape[1] // 2
    k = min(256, max(2, math.ceil(math.sqrt(total[0] / total[1] / CELL))))
    sent = vectors.sparkSession.sparkContext.broadcast((fit_codes(sample[:, :half], k), fit_codes(sample[:, half:], k)))
    reach = search_reach(similar, recall, sample.shape[1])
    label_type = vectors.schema["label"].dataType.simpleString()

    def visit(batches):
        first, second = sent.value
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.iloc[at:at + 128]
                rows = unit(part["vector"])
                near1, far1 = least_distances(rows[:, :half], first)
                near2, far2 = least_distances(rows[:, half:], second)
                reached = (far1[:, :, None] + far2[:, None, :] <= reach).reshape(len(part), -1)
                home = near1 * len(second) + near2
                yield part.assign(home=home, cells=[h + np.flatnonzero(r[h:]) for h, r in zip(home, reached)])

    indexed = stage(distinct.mapInPandas(visit, f"label {label_type}, vector array<float>, id long, copies long, "
                                                "home long, cells array<long>"), "vector-cells")
    visits = (indexed.select("label", "vector", "id", "copies", "home", F.explode("cells").alias("cell"))
              .select("label", "vector", "id", "copies", "cell", F.lit(True).alias("visits"), (F.col("cell") != F.col("home")).alias("guest")))
    members = indexed.select("label", "vector", "id", "copies", F.col("home").alias("cell"), F.lit(False).alias("visits"), F.lit(False).alias("guest"))
    rows = visits.union(members)
    # A full cell is cut into blocks: visitors meet every part of the members, and members every part of the visitors.
    # Written first, so a short list joins without a shuffle by cell, which would keep a cell's blocks together.
    blocks = (rows.groupBy("label", "cell").agg(*[F.ceil(F.count_if(F.col("visits") == v) / (BLOCK / 2)).cast("int").alias(n)
                                                  for v, n in ((True, "parts_v"), (False, "parts_m"))])
              .filter("parts_m > 0"))
    blocks = stage(blocks, "cell-blocks")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    spread = (rows.join(blocks, ["label", "cell"])
              .withColumn("v", F.explode(F.when(F.col("visits"), F.array(own("parts_v"))).otherwise(every("parts_v"))))
              .withColumn("m", F.explode(F.when(F.col("visits"), every("parts_m")).otherwise(F.array(own("parts_m"))))))
    found = stage(spread.select("label", "cell", "v", "m", "visits", "guest", "id", "copies", "vector").groupBy("label", "cell", "v", "m")
                  .applyInPandas(lambda block: compare_block(block, similar), "id long, links long, root long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = linked_components(found, "id", "root")
    result = (distinct.join(links, "id", "left").join(parts, F.col("id") == F.col("node"), "left")
              .select("label", "vector", (F.coalesce("links", "copies") - 1).alias("n"), F.coalesce("component", "id").alias("part")))
    return (vectors.withColumn("vector", F.when(usable, F.col("embedding"))).join(result, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("part", "vec_id").alias("component_id"),
                    (F.col("vec_id") == F.coalesce("part", "vec_id")).alias("kept")))
