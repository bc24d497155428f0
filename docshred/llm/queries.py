"""Corpus queries: each applies one operator to its whole table, as a function of the session
and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.llm import (html_text, language, line_dedup, mixing, packing, pivot_clusters, quality_model,
                           quality_rules, shingle_join, token_counts, toxicity, vector_links)
from docshred.llm.common import table


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition statistics of every document and the filter's verdict."""
    return quality_rules.judge_quality(table(spark, folder, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in packed token sequences."""
    return packing.pack_documents(table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    plan = mixing.plan_mix(table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identify_language(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def modelled_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The learned quality score of every document."""
    return quality_model.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return vector_links.linked_vectors(table(spark, folder, "embeddings"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The k-means cluster of every embedding, in exact integer arithmetic."""
    return pivot_clusters.cluster_vectors(table(spark, folder, "embeddings"))


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to earlier ones, and the digest of what it keeps."""
    found = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
