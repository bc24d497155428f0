"""Quality classifier: a sparse ensemble of readable rules.

Shallow trees are grown over text statistics; every path from a root is a conjunctive rule such
as ``symbol_ratio > 0.04 AND stop_ratio <= 0.1``.  A logistic regression with a lasso penalty
then weighs the rules and sets most weights to zero.  The few that remain are compiled into one
Spark column expression, so scoring runs no user function.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshred.llm.common import fold
from docshred.llm.quality_rules import text_statistics
from docshred.session import stage

FEATURES = ("n_words", "n_lines", "mean_word_chars", "symbol_ratio", "upper_ratio", "stop_ratio", "dup_line_ratio",
            "repeat_ratio", "words_per_line")
#: Labelled documents that trees and weights are fitted on, those with the smallest hash of their id.
SAMPLE = 50_000

Condition = tuple[str, str, float]


def tree_paths(description: str) -> set[frozenset[Condition]]:
    """All paths of Spark's printed trees, each a set of (feature, '<=' or '>', value)."""
    paths, open_ = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            open_ = [x for x in open_ if x[0] < depth] + [(depth, (FEATURES[int(found[2])], found[3], float(found[4])))]
            paths.add(frozenset(c for _, c in open_))
        elif re.match(r" *Tree \d+", line):
            open_ = []
    return paths


def holds(rule: frozenset[Condition]) -> Column:
    """1.0 where every condition of the rule holds, else 0.0."""
    tests = [F.col(f) <= v if sign == "<=" else F.col(f) > v for f, sign, v in sorted(rule)]
    return F.when(reduce(lambda a, b: a & b, tests), 1.0).otherwise(0.0)


def fit_rules(known: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001,
              seed: int = 5) -> tuple[list[tuple[frozenset[Condition], float]], float]:
    """Weighted rules and the intercept, from rows of :data:`FEATURES` and a 0/1 ``label``."""
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(rows)
    # A path and its sibling split the same rows, so a fixed order keeps the fit reproducible.
    rules = sorted(tree_paths(forest.toDebugString), key=sorted)
    if not rules:
        share = known.agg(F.avg("label")).first()[0]
        return [], 20.0 if share > 0.5 else -20.0
    marks = known.select("label", array_to_vector(F.array(*[holds(r) for r in rules])).alias("features"))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=30).fit(marks)
    weights = [(r, float(w)) for r, w in zip(rules, fit.coefficients) if w]
    return weights, float(fit.intercept)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_fold: int = 2,
                  threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``labels`` holds ``doc_id, quality`` (1 is good); documents of the held-out fold and null
    labels are not learned from.  Null and empty texts are scored by their statistics, which are
    all 0; equal texts get equal scores.  Without any label every score is 0.5; with labels of
    one class only, every score is near that class."""
    # The struct is written whole: picking its fields in the same plan would compute it once for each.
    stats = (stage(docs.select("doc_id", text_statistics(F.col("text")).alias("s")), "quality-statistics")
             .select("doc_id", *[F.col("s")[f].cast("double").alias(f) for f in FEATURES]))
    known = stage(stats.join(labels.filter(F.col("quality").isin(0, 1) & (fold(F.col("doc_id"), folds) != held_fold))
                             .select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).coalesce(2), "quality-known")
    if known.isEmpty():
        score = F.lit(0.5)
    else:
        weights, base = fit_rules(known)
        total = reduce(lambda a, b: a + b, [w * holds(r) for r, w in weights], F.lit(base))
        score = 1 / (1 + F.exp(-total))
    return (stats.withColumn("score", score)
            .select("doc_id", (fold(F.col("doc_id"), folds) == held_fold).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
