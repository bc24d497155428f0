"""Language identification by nearest centroid.

A text is a vector of the hashed character trigrams of its words, weighted by TF-IDF and scaled to length one.
Each language has several centroids, found by clustering some of its documents, because one
language is written in several manners (prose, tables, capitals).  A text gets the language of
the centroid with the largest cosine and is rejected when it lies much farther from that
centroid than the documents that formed it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshred.llm.chargrams import gram_buckets
from docshred.llm.common import fold
from docshred.session import stage

GRAM, BITS = 3, 12
#: Documents per language that the centroids are clustered from.
SAMPLE = 600


def gram_counts(text: str | None) -> np.ndarray:
    counts = np.zeros(1 << BITS, dtype=np.float32)
    for grams in gram_buckets(text, GRAM, BITS, letters=True):
        counts += np.bincount(grams, minlength=1 << BITS)
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one; a row without n-grams stays zero."""
    rows = np.sqrt(counts) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """IDF by bucket over all rows of ``texts`` (``text``)."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((1 << BITS) + 1, dtype=np.int64)
        for batch in batches:
            seen[-1] += len(batch)
            for text in batch["text"]:
                seen[:-1] += gram_counts(text) > 0
        yield pd.DataFrame({"bucket": np.arange(len(seen)), "n": seen})

    rows = texts.mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros((1 << BITS) + 1)
    seen[rows["bucket"]] = rows["n"]
    return np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Spherical k-means: centroids of length one, and the smallest cosine of a row to its own.
    Starts from rows far from each other, beginning with the first."""
    chosen = [0]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(axis=1))))
    centres = rows[chosen]
    for _ in range(rounds):
        near = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[near == i].sum(axis=0) for i in range(len(centres))])
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-9), centres)
    return centres, float((rows @ centres.T).max(axis=1).min())


def fit_centroids(known: DataFrame, idf: np.ndarray, per_language: int, sample: int = SAMPLE) -> pd.DataFrame:
    """``lang, centre, least`` (the smallest cosine to its centroid of a document that formed the language), from
    ``doc_id, text, lang``.  Clusters at most ``sample`` documents of each language, those with
    the smallest hash of their id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # The ids are chosen first, so that no task reads the texts of a whole language.
    ids = (known.select("doc_id", "lang").withColumn("_at", F.row_number().over(order)).filter(F.col("_at") <= sample)
           .select("doc_id").distinct())
    few = known.join(F.broadcast(ids), "doc_id", "left_semi").select("lang", "text")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        rows = weigh(np.stack([gram_counts(t) for t in group["text"]]), idf)
        centres, least = cluster(rows, per_language)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres.astype(np.float32)), "least": least})

    return (few.groupBy("lang").applyInPandas(fit, "lang string, centre array<float>, least double")
            .toPandas().sort_values("lang", kind="stable"))


def identify_language(docs: DataFrame, folds: int = 4, held_fold: int = 2, per_language: int = 6,
                      slack: float = 0.4) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, rejected`` for every row of ``docs`` (``doc_id, text,
    lang``).

    Learns from documents outside the held-out fold with a text and a language.  ``score`` is the
    cosine to the nearest centroid.  ``rejected`` marks texts whose cosine is below ``slack``
    times the smallest one seen when the language's centroids were formed, and texts that are null or hold no
    letter, which get the language ``und`` and score 0.  Ties go to the first language by name;
    equal texts get equal results; with nothing to learn from every text is ``und``."""
    known = (docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()
                         & (fold(F.col("doc_id"), folds) != held_fold)).select("doc_id", "text", "lang"))
    idf = inverse_frequencies(known.select("text"))
    fitted = fit_centroids(known, idf, per_language)
    names = fitted["lang"].to_numpy()
    centres = np.stack(fitted["centre"]).astype(np.float32).T if len(fitted) else np.zeros((1 << BITS, 0), np.float32)
    sent = docs.sparkSession.sparkContext.broadcast((idf, names, centres, slack * fitted["least"].to_numpy()))

    def predict(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        idf, names, centres, least = sent.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                lettered = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in part["text"]]) & (len(names) > 0)
                out = pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": "und", "score": 0.0, "rejected": True})
                if lettered.any():
                    cosines = weigh(np.stack([gram_counts(t) for t in part["text"][lettered]]), idf) @ centres
                    near = cosines.argmax(axis=1)
                    best = cosines[np.arange(len(near)), near].astype(float)
                    out.loc[lettered, "lang_pred"] = names[near]
                    out.loc[lettered, "score"] = best.clip(0, 1)
                    out.loc[lettered, "rejected"] = best < least[near]
                yield out

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInPandas(
        predict, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")
    return scored.select("doc_id", (fold(F.col("doc_id"), folds) == held_fold).alias("held_out"),
                         "lang_pred", "score", "rejected")
