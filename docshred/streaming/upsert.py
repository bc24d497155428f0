"""Keeping only the newest decodable version of each order across the order tables.

The store is one table of current documents, ``(envelope_order_id, extracted_at, doc)``, kept as a
:class:`~docshred.sources.versioned.VersionedTable`.  The order, client, order_items and payment tables are
views that shred it by their specs, so an order's rows in all four are replaced together, as a
unit, when its document is.

A merge decodes the batch, keeps per order id its newest version that parses to an object, and adds those
that are newer than the stored ones.  It writes about as much as the batch holds, however large the
store is.  Merging a batch twice, or batches in any order, ends in the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshred.operators.payload import current_documents, decode_envelopes, spread_partitions
from docshred.operators.shred import ColumnSpec, TableSpec, shred
from docshred.orders import ORDER_DOCUMENT_SCHEMA, ORDER_TABLES
from docshred.sources.versioned import VersionedTable

KEY = "envelope_order_id"
DOCUMENTS = "documents"


def _keyed(spec: TableSpec) -> TableSpec:
    """The spec with the envelope's order id as its first column."""
    return TableSpec(spec.name, (ColumnSpec(KEY, KEY, "bigint", source="envelope"),
                                 *spec.columns), spec.unnest, spec.outer, spec.properties)


class OrderVersionStore:
    """Current order documents under ``root``, with the order tables as views."""

    SCHEMA = T.StructType([T.StructField(KEY, T.LongType()),
                           T.StructField("extracted_at", T.TimestampType()),
                           T.StructField("doc", ORDER_DOCUMENT_SCHEMA)])

    def __init__(self, spark: SparkSession, root: str, specs=ORDER_TABLES):
        self.store = VersionedTable(spark, f"{root}/{DOCUMENTS}", self.SCHEMA, KEY, "extracted_at")
        self.specs = {s.name: _keyed(s) for s in specs}

    def documents(self) -> DataFrame:
        """The stored current documents, one row per envelope order id."""
        return self.store.rows()

    def table(self, name: str) -> DataFrame:
        """An order table (a spec name) over the current documents, keyed by
        ``envelope_order_id``."""
        return shred(self.documents(), self.specs[name])

    def merge(self, envelopes: DataFrame) -> int:
        """Merge a batch of envelopes; return the number of orders whose version changed."""
        decoded = decode_envelopes(spread_partitions(envelopes), ORDER_DOCUMENT_SCHEMA)
        return self.store.merge(current_documents(decoded).select(F.col("order_id").alias(KEY), "extracted_at", "doc"))

    def current_versions(self) -> DataFrame:
        """Per stored order: its version time, its order row and its number of item rows."""
        docs = self.documents()
        items = F.col("doc.order_items")
        return shred(docs.withColumn("item_rows", F.when(items.isNotNull(), F.size(items))
                                     .otherwise(0).cast("int")),
                     TableSpec("current_versions", (
                         ColumnSpec(KEY, "order_id", "bigint", source="envelope"),
                         ColumnSpec("extracted_at", "extracted_at", "timestamp", source="envelope"),
                         *[ColumnSpec(c.path, "doc_order_id" if c.name == "order_id" else c.name,
                                      c.type, c.source, c.format)
                           for c in self.specs["order"].columns[1:]],
                         ColumnSpec("item_rows", "item_rows", "int", source="envelope"))))
