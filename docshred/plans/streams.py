"""Streaming reports over the envelope table: each runs its stream to completion over the
table's files (checkpoint and output under the session's checkpoint folder) and returns
the final result as a batch DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.orders import ORDER_TABLES
from docshred.plans.common import ENVELOPES
from docshred.session import fresh_path
from docshred.sources.envelopes import table_path
from docshred.sources.tables import row_counts
from docshred.sources.versioned import VersionedTable
from docshred.streaming import envelopes as st


def _file_sink(df: DataFrame, out: str, checkpoint: str) -> None:
    q = (df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(out))
    st.run_to_completion(q)


def stream_late_envelopes(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Envelopes arriving more than a day after their order time, with the delay."""
    work = work or fresh_path(spark, "late_envelopes")
    stream = st.read_envelope_stream(spark, table_path(base, ENVELOPES))
    _file_sink(st.late_envelopes(stream), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def _batch_sink(df: DataFrame, work: str, mode: str) -> DataFrame:
    """Run an aggregation stream into one folder per micro-batch; the rows with ``batch_id``."""
    q = (df.writeStream.outputMode(mode).option("checkpointLocation", f"{work}/checkpoint")
         .foreachBatch(st.keyed_batch_writer(f"{work}/out")).trigger(availableNow=True).start())
    st.run_to_completion(q)
    return df.sparkSession.read.parquet(f"{work}/out")


def stream_hourly_order_counts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Envelopes and value per hour of order time, late envelopes left out.

    Each micro-batch writes the whole table of hours, so only the last one is read.
    """
    work = work or fresh_path(spark, "hourly_counts")
    stream = st.read_envelope_stream(spark, table_path(base, ENVELOPES))
    tables = _batch_sink(st.hourly_order_counts(stream), work, "complete")
    last = tables.agg(F.max("batch_id")).first()[0]
    return tables.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def stream_dedupe_envelopes(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each order's first extraction, written once per order; later envelopes of the order are
    absorbed by the per-order state, also across restarts."""
    work = work or fresh_path(spark, "first_extractions")
    stream = st.read_envelope_stream(spark, table_path(base, ENVELOPES))
    return _batch_sink(st.first_extractions(stream), work, "update").drop("batch_id")


def stream_running_revenue_by_method(spark: SparkSession, base: str,
                                     work: str | None = None) -> DataFrame:
    """Orders and revenue per payment method over current documents: per-order state holds
    each order's current version, so a re-extraction replaces its earlier contribution."""
    work = work or fresh_path(spark, "current_versions")
    versions = st.current_versions(st.read_envelope_stream(spark, table_path(base, ENVELOPES)))
    table = VersionedTable(spark, f"{work}/orders", versions.schema, "order_id", "version")
    q = (versions.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
         .foreachBatch(lambda rows, _: table.merge(rows)).trigger(availableNow=True).start())
    st.run_to_completion(q)
    return st.totals_by_method(table.rows())


def stream_envelopes_to_tables(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream envelopes into the four order tables (and the quarantine); row counts."""
    work = work or fresh_path(spark, "streamed_tables")
    stream = st.read_envelope_stream(spark, table_path(base, ENVELOPES))
    q = (stream.writeStream.option("checkpointLocation", f"{work}/checkpoint")
         .foreachBatch(st.shred_batch_writer(f"{work}/tables")).trigger(availableNow=True).start())
    st.run_to_completion(q)
    for spec in ORDER_TABLES:
        st.read_batched_table(spark, f"{work}/tables", spec.name, spec.schema) \
            .createOrReplaceTempView(f"streamed_{spec.name}")
    return row_counts(spark, [(s.name, f"streamed_{s.name}") for s in ORDER_TABLES])


# --- reference SQL (DuckDB dialect) of the final results, over the whole envelope table ---

_EVENT = (r"CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
          r"THEN try_strptime(order_date, '%Y-%m-%d %H:%M:%S') END")
_DELAY = f"CAST(floor(epoch(extracted_at)) AS BIGINT) - CAST(epoch({_EVENT}) AS BIGINT)"
_LATE = f"epoch_us(extracted_at) - epoch_us({_EVENT}) > 86400000000"

STREAM_LATE_ENVELOPES_SQL = f"""
SELECT order_id, CAST({_EVENT} AS TIMESTAMPTZ) AS order_date, extracted_at, {_DELAY} AS delay_seconds
FROM order_envelopes WHERE {_LATE}
"""

STREAM_HOURLY_ORDER_COUNTS_SQL = f"""
SELECT CAST(date_trunc('hour', {_EVENT}) AS TIMESTAMPTZ) AS hour, count(*) AS envelopes,
       sum(order_price) AS value
FROM order_envelopes WHERE {_EVENT} IS NOT NULL AND NOT ({_LATE}) GROUP BY 1
"""

STREAM_DEDUPE_ENVELOPES_SQL = """
SELECT order_id, extracted_at AS first_extracted_at, order_date, order_price, client_id
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at) AS rn
      FROM order_envelopes) WHERE rn = 1
"""
