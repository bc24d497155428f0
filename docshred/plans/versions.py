"""Reports on documents as they are and as they changed: their structure, the differences between
extractions of an order, and how reported revenue was restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshred.functions.text import strict_timestamp
from docshred.operators.changes import version_changes
from docshred.operators.payload import (current_documents, decode_envelopes, decode_text, decompress_column,
                                        spread_partitions)
from docshred.operators.relational import load_tables
from docshred.operators.structure import describe_documents
from docshred.orders import ORDER_DOCUMENT_SCHEMA
from docshred.plans.common import decoded, document_schema, envelopes
from docshred.session import fresh_path, stage

SUM = "decimal(25,2)"


def current_texts(spark: SparkSession, base: str) -> DataFrame:
    """``order_id, text``: the JSON text of each order's current document.  Versions are compared with
    their payloads still compressed, so little is shuffled."""
    current = current_documents(decoded(spark, base, ["order_id"])).select("order_id", "compressed_json")
    return decode_text(decompress_column(current), "inflated").select("order_id", "text")


def infer_document_schema(spark: SparkSession, base: str) -> DataFrame:
    """Every path of the current documents with the JSON types of its values and their numbers, found
    without a declared schema."""
    return describe_documents(current_texts(spark, base))


def load_undeclared_documents(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load the current documents into relational tables under ``root``, one per nested list, without a declared
    schema, so that new fields and new kinds of document need no change here.  Returns one row per
    column with its type, the table's rows and the column's values."""
    texts = stage(current_texts(spark, base), "current_texts")
    return (load_tables(texts, root or fresh_path(spark, "undeclared_tables"), "order_id")
            .select("table_name", "column_name", "column_type", "row_count", "filled"))


def order_change_log(spark: SparkSession, base: str) -> DataFrame:
    """What changed between consecutive extractions of an order: one row per field, with both values.

    Orders extracted once, nearly all, are left out before any payload is inflated."""
    env = envelopes(spark, base)
    again = (env.groupBy("order_id").agg(F.min("extracted_at").alias("first"), F.max("extracted_at").alias("last"))
             .filter("first < last").select("order_id"))
    docs = decode_envelopes(spread_partitions(env.join(again, "order_id", "left_semi")), ORDER_DOCUMENT_SCHEMA)
    return version_changes(docs.filter("is_object"), ORDER_DOCUMENT_SCHEMA)


def revenue_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Orders and revenue per order month as known at the end of each calendar month in which they changed.

    Within a closing month only an order's last version counts.  It adds its own order and price to its order
    month and takes back those of the version before; running totals of these differences are the figures at
    each closing, so no month is computed again from all its orders."""
    docs = decode_envelopes(envelopes(spark, base, spread=True), document_schema(["order_date", "order_price"]))
    closing = F.date_format("extracted_at", "yyyy-MM")
    row = F.struct(F.date_format(strict_timestamp(F.col("doc.order_date")), "yyyy-MM").alias("order_month"),
                   F.col("doc.order_price").alias("price"))
    known = docs.filter("is_object").groupBy("order_id", closing.alias("closing_month")).agg(F.max_by(row, "extracted_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("closing_month"))
    parts = F.array(F.struct("now", F.lit(1).alias("sign")), F.struct(F.col("before").alias("now"), F.lit(-1).alias("sign")))
    moves = (known.withColumn("before", before).select("closing_month", F.explode(parts).alias("m"))
             .filter(F.col("m.now").isNotNull())
             .groupBy(F.col("m.now.order_month").alias("order_month"), "closing_month")
             .agg(F.sum(F.col("m.sign")).alias("orders_change"),
                  F.coalesce(F.sum(F.col("m.sign") * F.col("m.now.price")), F.lit(0)).cast(SUM).alias("revenue_change"))
             .filter("orders_change != 0 OR revenue_change != 0"))
    so_far = Window.partitionBy("order_month").orderBy("closing_month")
    return moves.select("order_month", "closing_month", F.sum("orders_change").over(so_far).alias("orders"),
                        F.sum("revenue_change").over(so_far).cast(SUM).alias("revenue"), "orders_change", "revenue_change")
