"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns what it keeps, with the same
columns; the last one returns packed sequences.  ``run`` writes every stage's result to the
session's checkpoint folder, so a lost executor never sends work back past one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.llm import language, mixing, packing, shingle_join, toxicity
from docshred.llm.common import table
from docshred.session import stage


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids of ``dropped``.  The ids are written first, so their size is known
    and a short list reaches the documents without shuffling their texts."""
    return docs.join(stage(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the corpus is known to hold."""
    return _without(docs, language.identify_language(docs).filter("rejected"))


def civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return _without(docs, toxicity.score_toxicity(docs, table(spark, sf_dir, "labels")).filter("predicted = 1"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return _without(docs, shingle_join.near_duplicates(docs).filter("component_id != doc_id"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to the sources' weights: left out, once or twice."""
    return mixing.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in packed token sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", civil),
    ("near_duplicates", distinct_texts),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
