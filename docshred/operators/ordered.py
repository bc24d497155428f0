"""Per-key ordered computations (previous row, running totals) that stay parallel when one
key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  Here rows are
windowed by (key, bucket) instead, where the bucket is a coarse prefix of the ordering (a
calendar day, say), and a small per-(key, bucket) summary, windowed by key alone, carries
the boundary values between buckets: the last row of the previous bucket, or the totals of
all earlier buckets.  The result is exact; a hot key is spread over as many tasks as it has
buckets, and the summary has one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, key: str, bucket: Column, order: list[str],
                      carry: list[str], prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the row before, in the
    order of ``order`` within ``key`` (null for a key's first row).

    ``bucket`` must be non-decreasing along ``order`` within a key.  ``order`` columns must
    be non-null and, with the key, identify a row.
    """
    df = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    out = df.withColumn("_rn", F.row_number().over(inner))
    for c in carry:
        out = out.withColumn(prefix + c, F.lag(c).over(inner))
    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_c_{c}") for c in carry]))
    summary = (df.groupBy(key, "_bucket").agg(last.alias("_last"))
               .withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")))
               .select(key, "_bucket", "_prev_last"))
    out = out.join(summary, [key, "_bucket"], "left")
    for c in carry:
        out = out.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col(f"_prev_last._c_{c}"))
                             .otherwise(F.col(prefix + c)))
    return out.drop("_bucket", "_rn", "_prev_last")


def running_totals(df: DataFrame, key: str, bucket: Column, order: list[str], value: str,
                   total: str = "running_total", number: str = "row_number") -> DataFrame:
    """Add ``total``, the sum of non-null ``value`` over this and all earlier rows of the key
    (0 when all are null), and ``number``, the row's position 1, 2, ... in the key.

    ``bucket`` must be non-decreasing along ``order`` within a key.
    """
    df = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (df.withColumn("_in_sum", F.coalesce(F.sum(value).over(upto), F.lit(0)))
             .withColumn("_in_n", F.row_number().over(inner)))
    by_key = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = (df.groupBy(key, "_bucket")
               .agg(F.coalesce(F.sum(value), F.lit(0)).alias("_b_sum"), F.count(F.lit(1)).alias("_b_n"))
               .withColumn("_off_sum", F.sum("_b_sum").over(by_key))
               .withColumn("_off_n", F.sum("_b_n").over(by_key))
               .select(key, "_bucket", "_off_sum", "_off_n"))
    out = out.join(summary, [key, "_bucket"], "left")
    out = (out.withColumn(total, F.col("_in_sum") + F.coalesce(F.col("_off_sum"), F.lit(0)))
              .withColumn(number, (F.col("_in_n") + F.coalesce(F.col("_off_n"), F.lit(0))).cast("int")))
    return out.drop("_bucket", "_in_sum", "_in_n", "_off_sum", "_off_n")
