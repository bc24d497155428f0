"""A reporting warehouse of order documents: client, item and calendar dimensions around a sales fact
table with one row per item sold.

Keys of clients and items are digests of the whole record.  They need no numbering step, which would
sort a dimension in one place, and a record keeps its key in every load, so a rerun leaves the same
rows.  Days have their date as a number, such as 20240229.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.functions.text import strict_date, strict_timestamp
from docshred.session import stage

CLIENT = ("client_id", "first_name", "last_name", "cpf", "rg", "email", "birth_date")
KEYS = {"dim_client": "client_key", "dim_item": "item_key", "dim_date": "date_key"}


def record_key(*columns: str) -> Column:
    """A 128-bit key of a record; nulls are values like any other."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


@dataclass
class Warehouse:
    """The warehouse's tables under ``path``, one Parquet folder each."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def load(self, docs: DataFrame) -> None:
        """Replace all tables with those of ``docs``: ``order_id`` and the current document ``doc`` of each order.

        Raises before anything is replaced if a key isn't unique or a fact has a key that its dimension
        lacks."""
        client = F.col("doc.client")
        record = [client.getField("id" if c == "client_id" else c).alias(c) for c in CLIENT[:-1]]
        rows = stage(docs.select("order_id", F.to_date(strict_timestamp(F.col("doc.order_date"))).alias("order_day"),
                                 *record, strict_date(client.birth_date).alias("birth_date"), "doc.order_items")
                     .withColumn("client_key", record_key(*CLIENT))
                     .withColumn("date_key", F.date_format("order_day", "yyyyMMdd").cast("int")), "warehouse_documents")
        sales = (rows.select("order_id", "date_key", "client_key", F.posexplode("order_items").alias("item_position", "item"))
                 .select("order_id", "item_position", "date_key", "client_key", record_key("item.item_name").alias("item_key"),
                         F.col("item.item_price").alias("item_price"), F.col("item.item_name").alias("item_name")))
        sales = stage(sales, "warehouse_sales")
        span = rows.agg(F.min("order_day").alias("first"), F.max("order_day").alias("last")).filter("first IS NOT NULL")
        days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
        tables = {
            "dim_client": rows.groupBy("client_key", *CLIENT).agg(F.lit(1)).select("client_key", *CLIENT),
            "dim_item": sales.select("item_key", "item_name").distinct(),
            "dim_date": days.select(F.date_format("day", "yyyyMMdd").cast("int").alias("date_key"), "day", F.year("day").alias("year"),
                                    F.quarter("day").alias("quarter"), F.month("day").alias("month"), F.dayofweek("day").alias("day_of_week")),
            "fact_sales": sales.drop("item_name"),
        }
        tables = {name: stage(df, name) for name, df in tables.items()}
        faults = key_faults(tables)
        if faults:
            raise ValueError(f"warehouse keys are broken: {faults}")
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.path}/{name}")

    def sales(self) -> DataFrame:
        """Every sale with its day, client record and item name, read back through the keys."""
        facts = self.table("fact_sales")
        for name, key in KEYS.items():
            facts = facts.join(self.table(name), key, "left")
        return facts.select("order_id", "item_position", F.col("day").alias("order_day"), *CLIENT, "item_name", "item_price")


def key_faults(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Keys that occur twice in a dimension, and fact keys that a dimension lacks, by dimension; empty if
    all is well."""
    parts = []
    for name, key in KEYS.items():
        used = tables["fact_sales"].filter(F.col(key).isNotNull()).groupBy(key).agg(F.lit(0).alias("n"))
        held = tables[name].groupBy(key).agg(F.count("*").alias("n"))
        parts.append(used.union(held).groupBy(key).agg(F.max("n").alias("n")).filter("n != 1").select(F.lit(name).alias("name")))
    return {r["name"]: r["count"] for r in reduce(DataFrame.union, parts).groupBy("name").count().collect()}
