"""Hard negatives for contrastive training, by a vertical scan of the vectors.

The table is stored in blocks of columns: per block one array for each dimension, with its smallest
and largest value.  For an anchor the dimensions are read by descending magnitude of its own
components.  What the dimensions still unread can add to a score lies between two sums of those extremes; rows
whose score can then reach no window any more leave the candidate bitmap, so later dimensions are
read for few rows.

One scan finds each anchor's best rows of its own label, a second one the best rows of other labels in
the score window below each of them.  Anchors go to the tasks in batches of bounded size; tasks keep
only the best few rows for each window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshred.session import stage

#: Rows in a block, dimensions read between two looks at the bitmap, and anchors sent to tasks at once.
BLOCK, STEP, ANCHORS = 8192, 8, 32_768
#: Components must stay below this, so that scores are exact in double precision.
MOST = 1 << 22
NONE = -(1 << 62)


def integers(vectors: Iterable[np.ndarray], scale: int) -> np.ndarray:
    """One row per vector with every component as ``floor(scale * x)``."""
    rows = np.floor(np.stack([np.asarray(v, dtype=np.float64) for v in vectors]) * scale)
    if (np.abs(rows) >= MOST).any():
        raise ValueError(f"components must be below {MOST // scale} for exact integer scores")
    return rows


def column_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """The table (``vec_id, label, embedding``) as blocks: ``ids, labels`` and ``columns``, one
    dimension after the other."""
    def turn(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "labels": [rows["label"].to_numpy("<i8").tobytes()],
                                 "columns": [np.ascontiguousarray(integers(rows["embedding"], scale).T, dtype="<i4").tobytes()]})

        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                yield block(pd.concat(held))
                held = []
        if sum(map(len, held)):
            yield block(pd.concat(held))

    return stage(vectors.mapInPandas(turn, "ids binary, labels binary, columns binary"), "column-blocks")


class Block:
    """The columns of one block and their extremes."""

    def __init__(self, ids: bytes, labels: bytes, columns: bytes) -> None:
        self.ids, self.labels = np.frombuffer(ids, dtype="<i8"), np.frombuffer(labels, dtype="<i8")
        self.columns = np.frombuffer(columns, dtype="<i4").reshape(-1, len(self.ids)).astype(np.float64)
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def search(self, anchor: np.ndarray, alive: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Among the rows ``alive``, those that can be one of the ``keep`` best in a window from ``low`` to
        ``high``, with their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.most], axis=0)[:, order]
        # What the dimensions from a place of the order on add at least and at most.
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        score, low = np.zeros(len(alive)), low.copy()
        for at in range(0, len(order), STEP):
            dims = order[at:at + STEP]
            score += anchor[dims] @ self.columns[dims[:, None], alive]
            left = rest[:, min(at + STEP, len(order))]
            least, most = score + left[0], score + left[1]
            for w in range(len(low)):
                sure = least[(least >= low[w]) & (most <= high[w])]
                if len(sure) >= keep:
                    low[w] = np.partition(sure, len(sure) - keep)[len(sure) - keep]
            reach = ((most[:, None] >= low) & (least[:, None] <= high)).any(axis=1)
            alive, score = alive[reach], score[reach]
            if not len(alive):
                break
        return alive, score


def best_in_windows(blocks: DataFrame, anchors: pd.DataFrame, same_label: bool, keep: int) -> DataFrame:
    """``anchor_id, place, id, score, rank``: for each anchor and each of its windows the ``keep`` best rows, of
    its own label or of others.  ``anchors`` holds ``vec_id, label, vector, low, high``; the last two are
    lists with an entry for each window."""
    sent = blocks.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = sent.value
        width = max(map(len, anchors["low"]))
        scores = np.full((len(anchors), width, keep), NONE, dtype=np.int64)
        ids = np.zeros_like(scores)
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = Block(row.ids, row.labels, row.columns)
                for i, a in enumerate(anchors.itertuples(index=False)):
                    alive = np.flatnonzero((block.labels == a.label) == same_label)
                    alive = alive[block.ids[alive] != a.vec_id]
                    floor = np.maximum(a.low, scores[i, :len(a.low), -1])
                    found, score = block.search(a.vector, alive, floor, a.high, keep)
                    for w in range(len(a.low)):
                        inside = (score >= floor[w]) & (score <= a.high[w])
                        if inside.any():
                            s = np.append(scores[i, w], score[inside].astype(np.int64))
                            d = np.append(ids[i, w], block.ids[found[inside]])
                            first = np.lexsort((d, -s))[:keep]
                            scores[i, w], ids[i, w] = s[first], d[first]
        i, w, k = np.nonzero(scores > NONE)
        yield pd.DataFrame({"anchor_id": anchors["vec_id"].to_numpy()[i], "place": w + 1, "id": ids[i, w, k], "score": scores[i, w, k]})

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    found = stage(blocks.mapInPandas(scan, "anchor_id long, place int, id long, score long")
                  .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep), "best-rows")
    sent.destroy()
    return found


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        low: int = 80, high: int = 100, scale: int = 256, batch: int = ANCHORS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vectors``
    (``vec_id, label``, integers, and ``embedding``, all of one length).

    Scores are inner products of components taken as ``floor(scale * x)``; the higher one comes first, then the
    smaller id.  For the rows where ``is_anchor`` holds and each of their first ``positives`` other rows of the
    same label, the result has the first ``negatives`` rows of other labels whose score lies between ``low``
    and ``high`` percent of the positive's.  Anchors without positives, and positives without such rows,
    give none.

    Rows with a null id, label, vector or component, or a non-finite one, take no part.  Repeated rows each
    take a place of their own, but never one beside an anchor with their id; a repeated anchor counts once.
    An empty table gives no rows."""
    spark = vectors.sparkSession
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = (vectors.filter(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding",
                    is_anchor.alias("is_anchor")))
    blocks = column_blocks(rows, scale)
    chosen = stage(rows.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a"))
                   .select("vec_id", "a.*"), "anchors")
    batches = math.ceil(chosen.count() / batch)
    result = []
    for number in range(batches):
        anchors = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == number).toPandas()
        if anchors.empty:
            continue
        anchors["vector"] = list(integers(anchors.pop("embedding"), scale))
        every = anchors.assign(low=[np.array([NONE + 1])] * len(anchors), high=[np.array([1 << 62])] * len(anchors))
        near = best_in_windows(blocks, every, True, positives)
        windows = near.toPandas().sort_values(["anchor_id", "rank"]).groupby("anchor_id")["score"].agg(list)
        anchors = anchors.join(windows, "vec_id", how="inner")
        if anchors.empty:
            continue
        anchors["low"] = [-(-low * np.array(s) // 100) for s in anchors["score"]]
        anchors["high"] = [high * np.array(s) // 100 for s in anchors.pop("score")]
        hard = best_in_windows(blocks, anchors, False, negatives)
        near = near.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        result.append(hard.join(near, ["anchor_id", "place"])
                      .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    nothing = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.union, result) if result else spark.createDataFrame([], nothing)
