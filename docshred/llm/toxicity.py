"""Toxicity by two class-conditional language models over overlapping character n-grams.

An n-gram's count is the number of distinct documents it occurs in, the Kneser-Ney kind of
count, so one document that repeats a word says no more than one that uses it once.  Each
class's count is split into what the shared (both classes') count leads one to expect and an
excess; the excess is discounted, and what the discount takes goes back to the shared share.
Rare n-grams are therefore equally likely under both models and cannot tip a document; n-grams
that one class clearly prefers keep their difference.  A document's value is the difference of
its two log-likelihoods per character, and a one-variable logistic regression fitted on the
same training documents turns that into a score.

Counting covers every labelled training document; counts are summed per task before the
shuffle.  N-grams are told apart by 64-bit hashes, however many there are.  Scoring tasks receive
those with a difference, which are few.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshred.llm.chargrams import gram_buckets
from docshred.llm.common import fold
from docshred.session import stage

GRAM, BITS = 5, 64
#: N-grams a task holds before it sums them, and sums it holds before it passes them on.
HELD = 4_000_000
#: Labels that travel to the documents at most, about 40 bytes each.  More labels than that are joined by
#: shuffling the texts.
SENT_LABELS = 4_000_000


def class_counts(labelled: DataFrame) -> DataFrame:
    """``gram, toxic, ordinary``: documents of each class with the n-gram; the null n-gram counts
    all.  Input: ``text, label`` (1 is toxic)."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, dtype=np.int64)
        total, held, size, sums = [0, 0], ([none], [none]), 0, (none, none, none)

        def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """``sums`` and the held n-grams of both classes."""
            (ordinary, n), (toxic, m) = (np.unique(np.concatenate(h), return_counts=True) for h in held)
            grams, at = np.unique(np.concatenate([sums[0], toxic, ordinary]), return_inverse=True)
            add = lambda *parts: np.bincount(at, np.concatenate(parts), len(grams)).astype(np.int64)
            return grams, add(sums[1], m, 0 * n), add(sums[2], 0 * m, n)

        def rows() -> Iterator[pd.DataFrame]:
            for i in range(0, len(sums[0]), 100_000):
                yield pd.DataFrame(dict(zip(("gram", "toxic", "ordinary"), (x[i:i + 100_000] for x in sums))))

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                total[label] += 1
                parts = list(gram_buckets(text, GRAM, BITS))
                if parts:
                    held[label].append(np.unique(np.concatenate(parts)))
                    size += len(held[label][-1])
                if size > HELD:
                    sums, held, size = summed(), ([none], [none]), 0
                    if len(sums[0]) > HELD:
                        yield from rows()
                        sums = (none, none, none)
        sums = summed()
        yield from rows()
        yield pd.DataFrame({"gram": pd.array([None], dtype="Int64"), "toxic": [total[1]], "ordinary": [total[0]]})

    return (labelled.mapInPandas(count, "gram long, toxic long, ordinary long")
            .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def likelihood_ratios(counts: DataFrame, discount: float = 5.0) -> tuple[np.ndarray, np.ndarray]:
    """N-grams, sorted, and their log P(n-gram | toxic) - log P(n-gram | ordinary), from
    :func:`class_counts`.

    ``discount`` is in standard deviations of the expected count.  Only n-grams with a difference
    leave the executors; that of all others is 0."""
    total = counts.filter("gram IS NULL").first()
    if total is None or not total["toxic"] or not total["ordinary"]:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32)
    nt, no = float(total["toxic"]), float(total["ordinary"])
    both = F.col("toxic") + F.col("ordinary")
    shared = both * (nt / (nt + no))
    excess = F.signum(F.col("toxic") - shared) * F.greatest(
        F.lit(0.0), F.abs(F.col("toxic") - shared) - discount * F.sqrt(shared) - 1)
    ratio = (F.log((shared + F.col("excess") + 0.5) / nt)
             - F.log((F.greatest(F.lit(0.0), both - shared - F.col("excess")) + 0.5) / no))
    found = (counts.filter("gram IS NOT NULL").withColumn("excess", excess).filter("excess != 0")
             .select("gram", ratio.cast("float").alias("ratio")).toArrow())
    grams, ratios = found["gram"].to_numpy(), found["ratio"].to_numpy()
    order = np.argsort(grams)
    return grams[order], ratios[order]


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_fold: int = 0,
                   threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted, ratio`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` holds ``doc_id, toxic``; rows of documents in the held-out fold and null labels are
    not learned from.  Null and empty texts have ratio 0 and get the score that belongs to it.
    Equal texts get equal scores.  Without labels of both classes every score is 0."""
    docs = docs.select("doc_id", "text")
    learn = (labels.filter(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id"), folds) != held_fold))
             .select("doc_id", F.col("toxic").cast("int").alias("label")))
    sent_labels = F.broadcast(learn) if learn.count() <= SENT_LABELS else learn
    counts = stage(class_counts(docs.join(sent_labels, "doc_id").select("text", "label")), "toxicity-counts")
    sent = docs.sparkSession.sparkContext.broadcast(likelihood_ratios(counts))

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, ratios = sent.value

        def total(found: np.ndarray) -> float:
            if not len(grams):
                return 0.0
            at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
            return ratios[at[grams[at] == found]].sum(dtype=np.float64)

        def mean(text: str | None) -> float:
            parts = [(total(g), len(g)) for g in gram_buckets(text, GRAM, BITS)]
            return float(sum(s for s, _ in parts) / max(1, sum(n for _, n in parts)))

        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ratio": [mean(t) for t in batch["text"]]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ratios = stage(docs.mapInPandas(measure, f"doc_id {id_type}, ratio double"), "toxicity-ratios")
    held = fold(F.col("doc_id"), folds) == held_fold
    known = ratios.join(learn, "doc_id").select((F.col("ratio") * 100).alias("x"), F.col("label").cast("double"))
    if known.select("label").distinct().count() < 2:
        score = F.lit(0.0)
    else:
        inputs = VectorAssembler(inputCols=["x"], outputCol="features")
        fit = LogisticRegression(labelCol="label", regParam=1e-4).fit(inputs.transform(known))
        score = F.lit(1.0) / (1 + F.exp(-(F.lit(float(fit.intercept)) + F.lit(float(fit.coefficients[0])) * 100 * F.col("ratio"))))
    return ratios.select("doc_id", held.alias("held_out"), score.alias("score"),
                         (score >= threshold).cast("int").alias("predicted"), "ratio")
