"""Synthetic order documents of any size, generated on the executors for load tests.

Every value is derived from a hash of (seed, field name, row number, element number), so
the output is the same at any partitioning and after task retries.  Each document is built
inside its own row with array functions (items, cent-exact item prices, installment
schedule), so generation needs no shuffle and scales with the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.operators.money import div_half_up, tranche_array
from docshred.operators.names import derive_email

# Syllables that names and words are made of; a few carry accents so that generated
# names exercise accent folding.
SYLLABLES = ["ba", "be", "ca", "da", "do", "fe", "ga", "jo", "lu", "ma", "na", "pe", "ri",
             "sa", "ta", "vi", "ção", "ão", "é", "lí"]
# Mail domains under reserved top-level names, so no address can be real.
DOMAINS = ["example.com", "example.org", "example.net", "mail.example", "post.test", "box.invalid"]
# Separators between the first and last name in a derived address.
SEPARATORS = ["", ".", "-", "_"]
METHODS = ["cash", "credit_card", "debit_card"]
EPOCH = dt.datetime(2015, 1, 1)


def _u(seed: int, field: str, *cols: Column) -> Column:
    """A uniform value in [0, 1) from (seed, field, cols)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *cols)
    return F.pmod(h, F.lit(1 << 53)) / float(1 << 53)


def _pick(seed: int, field: str, n: int, *cols: Column) -> Column:
    """A whole number in [0, n) from (seed, field, cols)."""
    return F.floor(_u(seed, field, *cols) * n).cast("long")


def _word(seed: int, field: str, *cols: Column) -> Column:
    """A word of two or three syllables."""
    syl = F.array(*[F.lit(s) for s in SYLLABLES])
    n = 2 + _pick(seed, field + "#n", 2, *cols)
    return F.array_join(F.transform(F.sequence(F.lit(1), n.cast("int")), lambda j: F.element_at(
        syl, (_pick(seed, field, len(SYLLABLES), *cols, j) + 1).cast("int"))), "")


def _words(seed: int, field: str, lo: int, hi: int, *cols: Column) -> Column:
    n = lo + _pick(seed, field + "#count", hi - lo + 1, *cols)
    return F.array_join(F.transform(F.sequence(F.lit(1), n.cast("int")),
                                    lambda j: _word(seed, field, *cols, j)), " ")


def _digits(seed: int, field: str, count: int, *cols: Column) -> Column:
    return F.lpad(_pick(seed, field, 10 ** count, *cols).cast("string"), count, "0")


def synthesize_orders(spark: SparkSession, n: int, seed: int = 0,
                      as_of: str | dt.datetime = "2026-12-31 23:59:59",
                      partitions: int | None = None) -> DataFrame:
    """``n`` order documents as ``(order_id, doc)``, ``doc`` shaped like the order schema.

    Order ids are 1..n.  Times fall between 2015-01-01 and ``as_of``; prices have at most
    five integer digits; each order has 1 to 100 items whose prices are random shares of
    the order price, exact to the cent; a third of payments each are cash, credit and
    debit; credit payments have 1 to 48 tranches due every 30 days, split to the cent.
    """
    end = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    span = int((end - EPOCH).total_seconds())
    rows = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    k = F.col("id")
    ts = F.timestamp_seconds(F.lit(int(EPOCH.replace(tzinfo=dt.timezone.utc).timestamp()))
                             + _pick(seed, "order_date", span, k))
    cents = 1 + _pick(seed, "order_price", 9_999_999, k)
    df = rows.select(
        k, k.alias("order_id"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("order_date"),
        (cents.cast("decimal(38,0)") / 100).cast("decimal(15,2)").alias("order_price"),
        cents.cast("decimal(38,0)").alias("_cents"),
        (1 + _pick(seed, "items", 100, k)).cast("int").alias("_k"),
        F.element_at(F.array(*[F.lit(m) for m in METHODS]), (_pick(seed, "method", 3, k) + 1).cast("int"))
        .alias("_method"),
        (1 + _pick(seed, "installments", 48, k)).cast("int").alias("_n"),
        F.to_date(ts).alias("_day"))

    first = F.initcap(_words(seed, "first_name", 1, 2, k))
    last = F.initcap(_words(seed, "last_name", 1, 2, k))
    domain = F.element_at(F.array(*[F.lit(d) for d in DOMAINS]),
                          (_pick(seed, "domain", len(DOMAINS), k) + 1).cast("int"))
    sep = F.element_at(F.array(*[F.lit(s) for s in SEPARATORS]),
                       (_pick(seed, "separator", len(SEPARATORS), k) + 1).cast("int"))
    cpf = _digits(seed, "cpf", 11, k)
    age_days = 18 * 366 + _pick(seed, "age", (95 - 18) * 365, k)
    client = F.struct(
        (1 + _pick(seed, "client_id", 1_000_000, k)).cast("int").alias("id"),
        first.alias("first_name"), last.alias("last_name"),
        F.concat(cpf.substr(1, 3), F.lit("."), cpf.substr(4, 3), F.lit("."), cpf.substr(7, 3),
                 F.lit("-"), cpf.substr(10, 2)).alias("cpf"),
        _digits(seed, "rg", 9, k).alias("rg"),
        F.lit(None).cast("string").alias("email"),
        F.date_format(F.date_sub(F.col("_day"), age_days.cast("int")), "yyyy-MM-dd").alias("birth_date"))
    df = df.withColumn("client", client)
    df = df.withColumn("client", F.col("client").withField(
        "email", derive_email(F.col("client.first_name"), F.col("client.last_name"), domain, sep)))

    idx = F.sequence(F.lit(1), F.col("_k"))
    weights = F.transform(idx, lambda i: (1 + _pick(seed, "weight", 1000, k, i)).cast("decimal(38,0)"))
    df = df.withColumn("_w", weights).withColumn(
        "_wsum", F.aggregate("_w", F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x).cast("decimal(38,0)")))
    shares = F.transform("_w", lambda w: div_half_up(F.col("_cents") * w, F.col("_wsum")))
    df = df.withColumn("_shares", shares)
    head = F.aggregate(F.slice("_shares", 1, F.col("_k") - 1), F.lit(0).cast("decimal(38,0)"),
                       lambda a, x: (a + x).cast("decimal(38,0)"))
    items = F.transform(idx, lambda i: F.struct(
        (1 + _pick(seed, "item_id", 1_000_000_000, k, i)).cast("int").alias("id"),
        _word(seed, "item_name", k, i).alias("item_name"),
        (F.when(i == F.col("_k"), F.col("_cents") - head).otherwise(F.element_at("_shares", i))
         .cast("decimal(38,0)") / 100).cast("decimal(15,2)").alias("item_price"),
        _words(seed, "item_description", 1, 6, k, i).alias("item_description")))
    credit = F.col("_method") == "credit_card"
    tranches = F.transform(tranche_array(F.col("order_price"), F.col("_n"), F.col("_day")), lambda t: F.struct(
        t.value.alias("value"), F.date_format(t.due_date, "yyyy-MM-dd").alias("date_of_payment"),
        t.installment_number.alias("installment_number")))
    payment = F.struct(
        (1 + _pick(seed, "payment_id", 1_000_000_000, k)).cast("int").alias("id"),
        F.col("_method").alias("method"), F.col("order_price").alias("amount"),
        F.when(credit, F.col("_n")).otherwise(F.lit(1)).alias("installments"),
        F.when(credit, tranches).otherwise(F.array()).alias("tranches"))
    doc = F.struct(F.col("order_id").cast("int").alias("order_id"), "order_date", "order_price",
                   "client", items.alias("order_items"), payment.alias("payment"))
    return df.select("order_id", doc.alias("doc"))

