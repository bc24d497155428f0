"""Cent-exact money derivations: spreading a total over weighted rows and splitting a
payment into dated installments.  Arithmetic is done in integer cents, so half-cent ties
round half up (away from zero) exactly, and the last share absorbs the remainder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CENTS = "decimal(38,0)"
MONEY = "decimal(15,2)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_cents(amount) -> Column:
    """A money value taken to whole cents, half up; doubles are read by their shortest
    decimal text (so 2.675 is 268 cents)."""
    a = _c(amount)
    return (a.cast("decimal(38,2)") * 100).cast(CENTS)


def div_half_up(num: Column, den: Column) -> Column:
    """Integer ``num / den`` rounded half away from zero, for ``den > 0``."""
    x = (F.abs(num) * 2 + den).cast(CENTS)
    y = (den * 2).cast(CENTS)
    # (x - x mod y) is a multiple of y, so this division is exact at any decimal scale.
    mag = ((x - F.pmod(x, y)) / y).cast(CENTS)
    return F.when(num < 0, -mag).otherwise(mag).cast(CENTS)


def from_cents(cents: Column, dtype: str = MONEY) -> Column:
    return (cents / 100).cast(dtype)


def allocate_total(df: DataFrame, key: str | list[str], total: str, weight: str,
                   order_by: list[str], out: str = "share") -> DataFrame:
    """Spread each group's ``total`` over its rows in proportion to ``weight``.

    Rows are ordered by ``order_by`` (which should identify a row within its group); every
    row but the last gets ``total * w / sum(w)`` rounded half up to cents, the last gets the
    total minus the others, so shares sum to the total exactly and the last may be zero or
    negative.  If the group's total is null, or a weight is null or negative, or the weights
    sum to zero, every share of the group is null.

    Group figures (weight sum, validity, last row) are aggregates joined back to the rows,
    not a window: aggregation is partial per map task and Spark splits a skewed join, so a
    group holding a large share of all rows is not left to one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rows = (df.withColumn("_t", to_cents(total)).withColumn("_w", to_cents(weight))
              .withColumn("_pos", F.struct(*[F.col(c) for c in order_by])))
    per_group = rows.groupBy(*keys).agg(
        F.sum("_w").alias("_wsum"),
        F.max(F.when(F.col("_w").isNull() | (F.col("_w") < 0), 1).otherwise(0)).alias("_bad"),
        F.max(F.when(F.col("_t").isNull(), 1).otherwise(0)).alias("_tnull"),
        F.max("_pos").alias("_last"))
    rows = rows.join(per_group, keys)
    valid = (F.col("_bad") == 0) & (F.col("_tnull") == 0) & (F.col("_wsum") != 0)
    rows = (rows.withColumn("_is_last", F.col("_pos").eqNullSafe(F.col("_last")))
                .withColumn("_share", F.when(valid, div_half_up(F.col("_t") * F.col("_w"), F.col("_wsum")))))
    others = (rows.filter(~F.col("_is_last")).groupBy(*keys)
              .agg(F.sum("_share").alias("_others")))
    rows = rows.join(others, keys, "left")
    last = (F.col("_t") - F.coalesce(F.col("_others"), F.lit(0).cast(CENTS))).cast(CENTS)
    rows = rows.withColumn(out, F.when(valid, from_cents(F.when(F.col("_is_last"), last)
                                                         .otherwise(F.col("_share")))))
    return rows.drop("_t", "_w", "_pos", "_wsum", "_bad", "_tnull", "_last", "_is_last",
                     "_share", "_others")


def tranche_array(amount, count, start_date) -> Column:
    """Array of ``struct(installment_number, value, due_date)`` for i = 1..count.

    Each value is ``amount / count`` rounded half up to cents, except the last, which is the
    amount minus the others; tranche i falls due ``30 * i`` days after ``start_date`` (null
    without a start).  ``count`` must be at least 1.
    """
    cents = to_cents(amount)
    n = _c(count)
    base = div_half_up(cents, n.cast(CENTS))
    last = (cents - base * (n - 1).cast(CENTS)).cast(CENTS)
    start = _c(start_date)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(
        i.alias("installment_number"),
        from_cents(F.when(i == n, last).otherwise(base)).alias("value"),
        F.date_add(start, i * 30).alias("due_date")))


def normalize_method(method) -> Column:
    """Payment methods compare lower-cased (not trimmed)."""
    return F.lower(_c(method))


def schedule_installments(df: DataFrame, method: str = "method", amount: str = "amount",
                          count: str = "installments", start: str = "start_date") -> DataFrame:
    """Apply the payment-method rules and expand credit-card payments into tranches.

    The method is lower-cased.  ``credit_card`` payments with a count of at least 1 give one
    row per tranche (``installment_number``, ``tranche_value``, ``due_date``); other methods
    get ``installments = 1`` and one row with null tranche columns.  Credit payments whose
    count is null or below 1 are not valid: see :func:`rejected_installments`.
    """
    m = normalize_method(F.col(method))
    credit = m == "credit_card"
    n = F.col(count)
    df = df.filter(~credit | (n.isNotNull() & (n >= 1)) | m.isNull())
    tranches = F.when(credit, tranche_array(F.col(amount), n, F.col(start)))
    out = (df.withColumn(method, m)
             .withColumn(count, F.when(credit, n).otherwise(F.lit(1)))
             .select("*", F.explode_outer(tranches).alias("_tranche")))
    return (out.withColumn("installment_number", F.col("_tranche.installment_number"))
               .withColumn("tranche_value", F.col("_tranche.value"))
               .withColumn("due_date", F.col("_tranche.due_date"))
               .drop("_tranche"))


def rejected_installments(df: DataFrame, method: str = "method",
                          count: str = "installments") -> DataFrame:
    """Credit-card payments whose installment count is missing or below 1."""
    m = normalize_method(F.col(method))
    n = F.col(count)
    return df.filter((m == "credit_card") & (n.isNull() | (n < 1)))
