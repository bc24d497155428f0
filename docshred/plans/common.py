"""Shared inputs of the order reports: envelope scans, decoded envelopes and current
documents, each parsed with only the document fields a report reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from docshred.operators.payload import current_documents, decode_envelopes, spread_partitions
from docshred.operators.shred import prune_schema
from docshred.orders import ORDER_DOCUMENT_SCHEMA
from docshred.sources.envelopes import read_table, scan_envelopes, table_path

ENVELOPES = "order_envelopes"


def envelopes(spark: SparkSession, base: str, spread: bool = False) -> DataFrame:
    """The envelope table of a folder of tables.  ``spread`` is for jobs that inflate the
    payloads: a scan with fewer splits than cores is spread over all of them first."""
    env = scan_envelopes(spark, table_path(base, ENVELOPES))
    return spread_partitions(env) if spread else env


def document_schema(fields: list[str] | None = None) -> T.StructType:
    """The order schema, narrowed to dotted ``fields`` when given."""
    return ORDER_DOCUMENT_SCHEMA if not fields else prune_schema(ORDER_DOCUMENT_SCHEMA, fields)


def decoded(spark: SparkSession, base: str, fields: list[str] | None = None,
            keep_text: bool = False, keys: bool = False) -> DataFrame:
    """Every envelope row with its payload inflated, decoded and parsed (see
    :func:`docshred.operators.payload.decode_envelopes`)."""
    return decode_envelopes(envelopes(spark, base, spread=True), document_schema(fields),
                            keep_text=keep_text, keys=keys)


def current(spark: SparkSession, base: str, fields: list[str] | None = None,
            keep_text: bool = False, keys: bool = False, derive: dict[str, Column] | None = None) -> DataFrame:
    """Current documents: for each envelope order_id, its newest version whose payload
    parses to a JSON object.

    ``derive`` names expressions over ``doc`` that replace it.  They are computed before versions
    are compared, so the shuffle carries their values and not, say, whole item arrays."""
    docs = decoded(spark, base, fields, keep_text=keep_text, keys=keys)
    if derive:
        docs = docs.filter("is_object").select("order_id", "extracted_at", "is_object", "inflated_bytes",
                                               *[e.alias(n) for n, e in derive.items()])
    return current_documents(docs)


def flat(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A flat source table of the folder."""
    return read_table(spark, base, name)


def distinct_flat(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A flat source table with identical repeated rows counted once."""
    return read_table(spark, base, name).distinct()

