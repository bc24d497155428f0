"""Packing the flat order tables into compressed order documents, and checking that
unpacking gives the flat values back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshred.operators.money import rejected_installments, tranche_array
from docshred.operators.names import with_derived_email
from docshred.operators.nest import nest_children, pack_envelopes
from docshred.operators.payload import decode_envelopes
from docshred.operators.shred import shred
from docshred.orders import ORDER_DOCUMENT_SCHEMA, ORDER_TABLES
from docshred.plans.common import distinct_flat, flat
from docshred.plans.flat import _payments_with_start, priced_lines
from docshred.session import fresh_path, stage
from docshred.sources.envelopes import write_envelopes

MONEY = "decimal(15,2)"


def nest_order_documents(spark: SparkSession, base: str) -> DataFrame:
    """One order document per distinct shop order, as ``(order_id, doc)``.

    Items are the order's distinct lines in line order, priced by their exact share of the
    order total; the client comes from people (e-mail derived from the names when
    missing); the payment is the order's first valid payment plan by id, with its installment
    schedule built in place as the tranche array (``[]`` for other methods).
    """
    orders = distinct_flat(spark, base, "shop_orders")
    priced = priced_lines(spark, base)
    people = with_derived_email(flat(spark, base, "people"), flat(spark, base, "mail_domains"))
    clients = people.select("client_id", F.struct(
        F.col("client_id").cast("int").alias("id"), "first_name", "last_name", "cpf", "rg",
        F.coalesce("email", "derived_email").alias("email"), "birth_date").alias("client"))

    method = F.lower("method")
    n = F.col("installments")
    credit = (method == "credit_card") & n.isNotNull() & (n >= 1)
    first_payment = Window.partitionBy("order_id").orderBy("payment_id")
    plans = (_payments_with_start(spark, base).filter(~(method == "credit_card") | credit | method.isNull())
             .withColumn("_n", F.row_number().over(first_payment)).filter(F.col("_n") == 1))
    tranches = F.transform(tranche_array(F.col("amount"), n, F.col("start_date")), lambda t: F.struct(
        t.value.alias("value"), F.date_format(t.due_date, "yyyy-MM-dd").alias("date_of_payment"),
        t.installment_number.alias("installment_number")))
    payment = plans.select(
        "order_id", F.struct(
            F.col("payment_id").cast("int").alias("id"), method.alias("method"), "amount",
            F.when(credit, n).otherwise(F.lit(1)).cast("int").alias("installments"),
            F.when(credit, tranches).otherwise(F.array()).alias("tranches")).alias("payment"))

    slim = orders.select("order_id", "client_id", "order_date",
                         F.col("order_price").cast("decimal(38,2)").cast(MONEY).alias("order_price"))
    # Items come last, so the shuffle by client moves order rows and not whole documents.
    docs = nest_children(
        slim.join(clients, "client_id", "left").join(payment, "order_id", "left"),
        priced, "order_id", "order_items", ["line_number", "item_id"],
        [F.col("item_id").cast("int").alias("id"), "item_name", "item_price", "item_description"])
    doc = F.struct(F.col("order_id").cast("int").alias("order_id"), "order_date", "order_price",
                   "client", "order_items", "payment")
    return docs.select("order_id", doc.alias("doc"))


def pack_order_envelopes(spark: SparkSession, base: str, path: str | None = None,
                         docs: DataFrame | None = None) -> DataFrame:
    """Pack the nested order documents (built from the folder's flat tables unless given)
    into envelopes, write them as a Parquet folder and return the envelopes read back."""
    docs = docs if docs is not None else nest_order_documents(spark, base)
    d = F.col("doc")
    env = pack_envelopes(docs, keep=[
        F.col("order_id").cast("bigint").alias("order_id"), d.order_date.alias("order_date"),
        d.order_price.cast("double").alias("order_price"),
        d.client.id.cast("bigint").alias("client_id")])
    path = path or fresh_path(spark, "packed_envelopes")
    write_envelopes(env, path)
    return spark.read.parquet(path)


def _symmetric_difference(expected: DataFrame, extracted: DataFrame) -> DataFrame:
    """Counts of expected rows, extracted rows and rows in one multiset but not the other,
    grouping on every column (nulls compare equal) instead of joining."""
    tagged = (expected.withColumn("_side", F.lit(1))
              .unionByName(extracted.withColumn("_side", F.lit(-1))))
    cols = [c for c in tagged.columns if c != "_side"]
    per_row = tagged.groupBy(*cols).agg(F.sum(F.when(F.col("_side") == 1, 1).otherwise(0)).alias("e"),
                                        F.sum(F.when(F.col("_side") == -1, 1).otherwise(0)).alias("x"))
    return per_row.agg(F.sum("e").alias("expected_rows"), F.sum("x").alias("extracted_rows"),
                       F.sum(F.abs(F.col("e") - F.col("x"))).alias("mismatched_rows"))


def roundtrip_order_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per order table: rows expected from the nested documents, rows extracted from the
    packed envelopes, and rows in one but not the other (should be 0)."""
    docs = stage(nest_order_documents(spark, base), "nested_documents")
    packed = pack_order_envelopes(spark, base, docs=docs)
    decoded = decode_envelopes(packed.withColumn("extracted_at", F.current_timestamp()),
                               ORDER_DOCUMENT_SCHEMA).filter(F.col("payload_ok"))
    parts = []
    for spec in ORDER_TABLES:
        stats = _symmetric_difference(shred(docs, spec), shred(decoded, spec))
        parts.append(stats.select(F.lit(spec.name).alias("table_name"),
                                  *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("expected_rows", "extracted_rows", "mismatched_rows")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _left_over(flat_rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of either side without a partner on the other, each pairing with one row equal in ``keys``
    (nulls are equal): ``keys``, ``row_id`` and ``is_flat``.  Rows are paired in the order of ``row_id``."""
    both = flat_rows.select(*keys, "row_id", F.lit(True).alias("is_flat")).unionByName(
        found.select(*keys, "row_id", F.lit(False).alias("is_flat")))
    turn = Window.partitionBy(*keys, "is_flat").orderBy("row_id")
    return (both.withColumn("turn", F.row_number().over(turn)).groupBy(*keys, "turn")
            .agg(F.count("*").alias("sides"), F.first("row_id").alias("row_id"), F.first("is_flat").alias("is_flat"))
            .filter("sides = 1").drop("sides", "turn"))


def document_source_check(spark: SparkSession, base: str, docs: DataFrame | None = None) -> DataFrame:
    """Flat lines and payments that reached no order document, with the reason, and items and payments in
    documents that come from no flat row (``extra``).

    ``docs`` holds ``(order_id, doc)``, by default the documents of :func:`nest_order_documents`.  A payment
    that belongs to no order (``no_order``), that the payment rules reject (``rejected``) or whose order
    carries another one (``other_payment``) is rightly absent; ``lost`` rows should have been there."""
    docs = stage(docs if docs is not None else nest_order_documents(spark, base), "checked_documents")
    items = docs.select("order_id", F.posexplode("doc.order_items").alias("row_id", "item")).select(
        "order_id", F.col("row_id").cast("bigint").alias("row_id"), F.col("item.id").cast("bigint").alias("item_id"),
        "item.item_name", "item.item_description")
    lines = distinct_flat(spark, base, "order_lines").withColumn("row_id", F.col("line_number").cast("bigint"))
    payments = flat(spark, base, "payment_plans").withColumn("row_id", F.col("payment_id"))
    paid = docs.filter("doc.payment.id IS NOT NULL").select("order_id", F.col("doc.payment.id").cast("bigint").alias("payment_id"))

    lost_lines = _left_over(lines, items, ["order_id", "item_id", "item_name", "item_description"]).select(
        F.lit("order_lines").alias("source"), "order_id", F.when(F.col("is_flat"), F.col("row_id")).alias("row_id"), "item_id", "is_flat")
    lost_payments = _left_over(payments, paid.withColumn("row_id", F.col("payment_id")), ["order_id", "payment_id"]).select(
        F.lit("payment_plans").alias("source"), "order_id", "row_id", F.lit(None).cast("bigint").alias("item_id"), "is_flat")
    rejected = rejected_installments(payments).select("payment_id", F.lit(True).alias("rejected"))
    orders = (flat(spark, base, "shop_orders").select("order_id").distinct()
              .join(paid.groupBy("order_id").agg(F.lit(True).alias("has_payment")), "order_id", "left")
              .withColumn("known", F.lit(True)))
    of_payment = F.col("source") == "payment_plans"
    reason = (F.when(~F.col("is_flat"), "extra").when(F.col("known").isNull(), "no_order")
              .when(of_payment & F.col("rejected"), "rejected")
              .when(of_payment & F.col("has_payment"), "other_payment").otherwise("lost"))
    return (lost_lines.unionByName(lost_payments).join(orders, "order_id", "left")
            .join(rejected, of_payment & (F.col("row_id") == F.col("payment_id")), "left")
            .select("source", "order_id", "row_id", "item_id", reason.alias("reason")))
