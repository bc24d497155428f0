"""Structured Streaming over envelope folders.

Every job reads new envelope files as they land, keeps its progress in a checkpoint folder,
and writes with exactly-once effect: either through the file sink (its commit log), or
through ``foreachBatch`` writes that overwrite a folder named by the micro-batch id, so a
batch replayed after a failure replaces its own earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshred.functions.text import strict_timestamp, trim_white
from docshred.operators.payload import decode_envelopes, spread_partitions
from docshred.operators.shred import document_schema_for, prune_schema, shred
from docshred.orders import ENVELOPE_SCHEMA, ORDER_DOCUMENT_SCHEMA, ORDER_TABLES

DAY_SECONDS = 86400


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob
    that matches only itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_envelope_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Envelope files under ``path`` as a stream, with the declared envelope schema.  Files copied
    in with an old modification time count too; Spark would ignore those older than a week."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path(spark, path))


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", strict_timestamp(F.col("order_date")))


def _delay() -> Column:
    """Microseconds from the order to its extraction."""
    return F.unix_micros("extracted_at") - F.unix_micros("event_time")


def late_envelopes(stream: DataFrame, lateness_seconds: int = DAY_SECONDS) -> DataFrame:
    """Stateless side stream: envelopes arriving more than ``lateness_seconds`` after their
    order time, with the delay."""
    df = _event_time(stream)
    return (df.filter(_delay() > lateness_seconds * 1_000_000)
            .withColumn("delay_seconds", F.unix_timestamp("extracted_at") - F.unix_timestamp("event_time"))
            .select("order_id", F.col("event_time").alias("order_date"), "extracted_at",
                    "delay_seconds"))


def hourly_order_counts(stream: DataFrame, lateness_seconds: int = DAY_SECONDS) -> DataFrame:
    """Envelopes and order value per hour of order time, counting only envelopes that
    arrive within ``lateness_seconds`` of their order.

    Lateness is decided per row from its own two times.  A watermark would follow the latest
    order time seen, so one order dated in the future would drop rows that are on time.  Without
    one the state is a row per hour of order time, however many envelopes are read.
    """
    df = _event_time(stream).filter(_delay() <= lateness_seconds * 1_000_000)
    return (df.groupBy(F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("envelopes"), F.sum("order_price").alias("value")))


# --- per-order state ---------------------------------------------------------------------

def first_extractions(stream: DataFrame) -> DataFrame:
    """Per order id, its earliest extraction in the micro-batch that first holds the order.

    To be written in update mode.  The state keeps when an order was first seen, so later
    micro-batches emit nothing for it, also after a restart.  A replayed micro-batch has the time
    of its first run and emits the same rows.
    """
    row = F.struct(F.col("extracted_at").alias("first_extracted_at"), "order_date", "order_price",
                   "client_id")
    return (stream.withColumn("_batch_time", F.current_timestamp()).groupBy("order_id")
            .agg(F.min_by(row, "extracted_at").alias("v"), F.min("_batch_time").alias("_first"),
                 F.max("_batch_time").alias("_last"))
            .filter("_first = _last").select("order_id", "v.*"))


def current_versions(stream: DataFrame) -> DataFrame:
    """Per order id, its newest decodable version (method trimmed and lower-cased, price),
    kept in the streaming state store; a re-extraction replaces the order's earlier version.

    Each micro-batch emits the orders it touched (update mode).  Merged into a table with a row per order,
    they give totals (:func:`totals_by_method`) that count each order once, in its current version.
    """
    schema = prune_schema(ORDER_DOCUMENT_SCHEMA, ["order_price", "payment.method"])
    docs = decode_envelopes(stream, schema).filter(F.col("is_object"))
    row = F.struct(F.col("extracted_at").alias("version"),
                   F.lower(trim_white(F.col("doc.payment.method"))).alias("method"),
                   F.col("doc.order_price").alias("order_price"))
    return (docs.groupBy("order_id").agg(F.max_by(row, "extracted_at").alias("v"))
            .select("order_id", "v.*"))


def keyed_batch_writer(out_dir: str):
    """A ``foreachBatch`` function writing each micro-batch's updated keys under
    ``<out_dir>/batch_id=<id>``, overwriting, so a replayed batch is written once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def totals_by_method(current: DataFrame) -> DataFrame:
    """Orders and revenue per method over one current version per order."""
    return (current.groupBy("method")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_price").cast("decimal(25,2)").alias("revenue")))


# --- shredding into tables ---------------------------------------------------------------

def shred_batch_writer(tables_dir: str, specs=ORDER_TABLES):
    """A ``foreachBatch`` function writing each micro-batch's rows of every table in
    ``specs`` (plus the quarantine of null and damaged payloads) to
    ``<tables_dir>/<table>/batch_id=<id>``, overwriting, so a replayed batch is written once."""
    schema = document_schema_for(list(specs), ORDER_DOCUMENT_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_envelopes(spread_partitions(batch), schema).persist()
        try:
            good = decoded.filter(F.col("payload_ok"))
            for spec in specs:
                shred(good, spec).write.mode("overwrite").parquet(
                    f"{tables_dir}/{spec.name}/batch_id={batch_id}")
            reason = F.when(F.col("compressed_json").isNull(), "null_payload").otherwise("bad_gzip")
            (decoded.filter(~F.col("payload_ok"))
             .select("order_id", "order_date", "order_price", "client_id", "compressed_json",
                     "extracted_at", reason.alias("reason"))
             .write.mode("overwrite").parquet(f"{tables_dir}/envelope_quarantine/batch_id={batch_id}"))
        finally:
            decoded.unpersist()

    return write


def read_batched_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A table written by :func:`shred_batch_writer`, without its batch column."""
    return spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])) \
        .parquet(f"{tables_dir}/{name}").drop("batch_id")
