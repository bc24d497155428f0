"""Mixing sources to target weights with DataFrame functions only.

Each document gets a hash-random key.  Keys range-sort the documents inside their source: the
leading bits of the key name a bucket, sums per bucket give every bucket its offset, and a
running sum inside the bucket places the document on its source's line of words.  A source's
budget then cuts that line at one point.  No task ever sees a whole source, only one bucket
of about ``BUCKET_ROWS`` documents, so a source holding a third of all rows is spread too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshred.llm.common import NOT_SPACE
from docshred.session import stage

BUCKET_ROWS = 4096


def targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
            most_epochs: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` (one row per source).

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times
    all words by them.  A target stops at ``most_epochs`` times its source's size, and what it
    would have had beyond that goes to the others by weight, until none is above.  That fixed
    point is found in one pass: ordered by size for their weight, the sources that stop are the
    first ones.  Input and output hold one row per source, which one task handles."""
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("w", weight).withColumn("cap", F.col("source_size") * most_epochs)
            .withColumn("ratio", F.col("cap") / F.col("w")))
    every = Window.partitionBy()
    before = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("w").over(every) - F.coalesce(F.sum("w").over(before), F.lit(0.0))))
    rows = rows.withColumn("level", level).withColumn("stops", F.col("ratio") <= F.col("level"))
    free = F.min(F.when(~F.col("stops"), F.struct("ratio", "level"))).over(every)["level"]
    return rows.select("source", "source_size",
                       F.when(F.col("stops"), F.col("cap")).otherwise(free * F.col("w")).alias("target"))


def _key(doc_id: str, seed: int) -> Column:
    """63 random bits, never negative, so that buckets of leading bits are in the order of the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 1)


def plan_mix(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, source``): ``doc_id, source, size, key,
    source_size, target, whole`` (full passes over the source), ``taken`` (words the mix takes,
    repeats counted).

    The document at the cut is taken in part, so a source's taken words equal its target up to
    rounding.  Null texts have size 0 and are taken with 0 words; null sources form one source;
    repeated rows each have their own place; an empty table gives an empty plan.  The same
    rows and seed give the same plan."""
    narrow = stage(docs.select(
        F.col("doc_id"), F.col("source"), _key("doc_id", seed).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(NOT_SPACE + "+")), F.lit(0)).cast("long").alias("size")), "mix")
    bits = min(30, max(0, math.ceil(math.log2(max(1, narrow.count()) / BUCKET_ROWS))))
    placed = narrow.withColumn("bucket", F.shiftright("key", 63 - bits))
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    budget = targets(sums.groupBy("source").agg(F.sum("n").alias("source_size")), **shares)
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                          F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("offset"))
    inside = (Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long")
    rest = words - F.col("whole") * F.col("source_size") - F.col("offset") - F.col("ahead")
    return (placed.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
            .drop("s", "b")
            .join(budget.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .withColumn("whole", whole)
            .select("doc_id", "source", "size", "key", "source_size", "target", "whole",
                    (F.col("whole") * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).alias("taken")))


def mix_documents(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it, columns unchanged.

    Documents stay whole, so a source may run over its target by less than one document.  Only
    the cut point of each source travels to the documents (one row per source), their texts are
    not shuffled.  Documents without words are left out: a mix of words takes none of them."""
    plan = plan_mix(docs, seed, **shares)
    # Written first: its size is then known, and the join need not shuffle the documents.
    cuts = stage(plan.groupBy("source")
                 .agg(F.max("whole").alias("whole"),
                      F.max(F.when(F.col("taken") > F.col("whole") * F.col("size"), F.struct("key", "doc_id"))).alias("cut")), "cuts")
    # The documents travel as one column, so that none of theirs can have the name of a column of the cuts.
    rows = docs.filter(F.col("text").rlike(NOT_SPACE)).select(F.struct(*docs.columns).alias("doc"))
    place = F.struct(_key("doc.doc_id", seed).alias("key"), F.col("doc.doc_id").alias("doc_id"))
    again = F.col("whole") + F.when(F.col("cut").isNotNull() & (place <= F.col("cut")), 1).otherwise(0)
    return (rows.join(cuts, F.col("doc.source").eqNullSafe(cuts["source"]))
            .select("doc", F.explode(F.array_repeat(F.lit(0), again.cast("int"))).alias("time")).select("doc.*"))
