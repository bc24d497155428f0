"""Full refresh of the order tables from an envelope folder.

The envelopes are read, inflated, decoded and parsed once, and the result is written to a
staging table in the session's checkpoint folder.  New tables are filled from it beside the old
ones, each with one narrow scan (no shuffle), and take their names only when all are complete: a
load that fails anywhere leaves the old tables as they were.

Command line::

    python -m docshred.pipeline --input_path /data/envelopes [--namespace ns]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.operators.payload import decode_envelopes, spread_partitions
from docshred.operators.shred import ColumnSpec, TableSpec, shred
from docshred.orders import ORDER_DOCUMENT_SCHEMA, ORDER_TABLES
from docshred.session import build_session, fresh_path
from docshred.sources.envelopes import scan_envelopes
from docshred.sources.tables import qualified, recreate_tables, replace_table, row_counts

# Envelope rows whose payload is null or does not inflate, kept whole for inspection.
QUARANTINE_TABLE = TableSpec("envelope_quarantine", (
    ColumnSpec("order_id", "order_id", "bigint", source="envelope"),
    ColumnSpec("order_date", "order_date", "string", source="envelope"),
    ColumnSpec("order_price", "order_price", "double", source="envelope"),
    ColumnSpec("client_id", "client_id", "bigint", source="envelope"),
    ColumnSpec("compressed_json", "compressed_json", "binary", source="envelope"),
    ColumnSpec("extracted_at", "extracted_at", "timestamp", source="envelope"),
    ColumnSpec("reason", "reason", "string", source="envelope"),
))


def stage_documents(spark: SparkSession, envelopes: DataFrame, engine: str = "auto") -> DataFrame:
    """Decode every payload once and write the result to a staging table; return it read
    back.  Damaged rows keep their payload (for the quarantine), good rows drop it."""
    decoded = decode_envelopes(spread_partitions(envelopes), ORDER_DOCUMENT_SCHEMA, engine=engine)
    staged = decoded.select(
        "order_id", "order_date", "order_price", "client_id", "extracted_at", "payload_ok", "doc",
        F.when(~F.col("payload_ok"), F.col("compressed_json")).alias("compressed_json"))
    path = fresh_path(spark, "staged_documents")
    staged.write.parquet(path)
    return spark.read.parquet(path)


def load_order_tables(spark: SparkSession, input_path: str, namespace: str | None = None,
                      provider: str = "parquet", location: str | None = None,
                      engine: str = "auto") -> DataFrame:
    """The full refresh of the four order tables (see :func:`run_pipeline`)."""
    return run_pipeline(spark, input_path, ORDER_TABLES, namespace, provider, location, engine)


def quarantine_rows(staged: DataFrame) -> DataFrame:
    """Staged rows whose payload is null or does not inflate, with the reason."""
    reason = F.when(F.col("compressed_json").isNull(), F.lit("null_payload")).otherwise(F.lit("bad_gzip"))
    return (staged.filter(~F.col("payload_ok"))
            .select("order_id", "order_date", "order_price", "client_id", "compressed_json",
                    "extracted_at", reason.alias("reason")))


def run_pipeline(spark: SparkSession, input_path: str, specs=ORDER_TABLES,
                 namespace: str | None = None, provider: str = "parquet",
                 location: str | None = None, engine: str = "auto") -> DataFrame:
    """Replace the tables of ``specs`` (by default order, client, order_items and payment,
    loaded in that order) with the rows extracted from the envelopes at ``input_path``,
    quarantine null and damaged payloads, and return ``(table_name, row_count)`` per
    loaded table.  A rerun over the same input leaves the same contents."""
    staged = stage_documents(spark, scan_envelopes(spark, input_path), engine)
    docs = staged.filter(F.col("payload_ok"))
    with recreate_tables(spark, [*specs, QUARANTINE_TABLE], namespace, provider, location) as tables:
        for spec in specs:
            try:
                replace_table(spark, shred(docs, spec), tables[spec.name])
            except Exception:
                print(f"loading table {spec.name} failed")
                raise
        replace_table(spark, quarantine_rows(staged), tables[QUARANTINE_TABLE.name])
    return row_counts(spark, [(spec.name, qualified(spec.name, namespace)) for spec in specs])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--input_path", required=True, help="envelope Parquet file or folder")
    parser.add_argument("--namespace", default=None, help="catalog namespace of the tables")
    parser.add_argument("--provider", default="parquet", help="table format (parquet, iceberg, ...)")
    parser.add_argument("--location", default=None, help="root folder for the table files")
    args = parser.parse_args(argv)
    spark = build_session("docshred-load")
    run_pipeline(spark, args.input_path, ORDER_TABLES, args.namespace, args.provider,
                 args.location).show()


if __name__ == "__main__":
    main()
