"""Jobs that write tables: the full refresh, appends by position and folder copies, each
run against a scratch area of the session's checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from docshred.orders import PAYMENT_TABLE
from docshred.pipeline import load_order_tables as _load
from docshred.plans.common import ENVELOPES, current
from docshred.plans.payloads import extract_payment_table
from docshred.session import fresh_path, work_dir
from docshred.sources.envelopes import copy_envelope_folder as _copy
from docshred.sources.envelopes import table_path
from docshred.sources.tables import append_table, create_table
from docshred.warehouse import Warehouse

NAMESPACE = "docshred_orders"
# Appends go to their own namespace so they never touch the loaded order tables.
APPEND_NAMESPACE = "docshred_appends"


def load_order_tables(spark: SparkSession, base: str) -> DataFrame:
    """Full refresh of the four order tables from the folder's envelopes; row counts."""
    location = os.path.join(work_dir(spark), "order_tables")
    return _load(spark, table_path(base, ENVELOPES), NAMESPACE, location=location)


def append_rows_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Create an empty payment table, append the extracted payment rows twice by column
    position, and return the table's contents."""
    location = fresh_path(spark, "append_tables")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{APPEND_NAMESPACE}`")
    table = create_table(spark, PAYMENT_TABLE, APPEND_NAMESPACE, location=location, replace=True)
    rows = extract_payment_table(spark, base)
    append_table(spark, rows, table)
    append_table(spark, rows, table)
    return spark.table(table)


def copy_envelope_folder(spark: SparkSession, base: str) -> DataFrame:
    """Copy the envelope table to a new folder and return the rows read back from it."""
    return _copy(spark, table_path(base, ENVELOPES), fresh_path(spark, "envelope_copy"))


def load_order_warehouse(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Load the current documents into client, item and calendar dimensions and a sales fact table under
    ``path``, and return every sale read back through its keys."""
    warehouse = Warehouse(spark, path or fresh_path(spark, "order_warehouse"))
    warehouse.load(current(spark, base, ["order_date", "client", "order_items.item_name", "order_items.item_price"]))
    return warehouse.sales()
