"""The order document: its envelope table, its JSON schema and the four relational tables
cut from it (order, client, order_items, payment)."""

from __future__ import annotations

from pyspark.sql import types as T

from docshred.operators.shred import ColumnSpec as C
from docshred.operators.shred import TableSpec, shred

MONEY = T.DecimalType(15, 2)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# One row per extracted document; the payload is GZIP of the document's UTF-8 JSON text.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_price", T.DoubleType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("compressed_json", T.BinaryType()),
    T.StructField("extracted_at", T.TimestampType()),
])

CLIENT_TYPE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("cpf", T.StringType()),
    T.StructField("rg", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("birth_date", T.StringType()),
])
ITEM_TYPE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_price", MONEY),
    T.StructField("item_description", T.StringType()),
])
TRANCHE_TYPE = T.StructType([
    T.StructField("value", MONEY),
    T.StructField("date_of_payment", T.StringType()),
    T.StructField("installment_number", T.IntegerType()),
])
PAYMENT_TYPE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("method", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("installments", T.IntegerType()),
    T.StructField("tranches", T.ArrayType(TRANCHE_TYPE)),
])

# The order document, every field nullable.  Keys are matched exactly.
ORDER_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("order_id", T.IntegerType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_price", MONEY),
    T.StructField("client", CLIENT_TYPE),
    T.StructField("order_items", T.ArrayType(ITEM_TYPE)),
    T.StructField("payment", PAYMENT_TYPE),
])

DOCUMENT_KEYS = tuple(f.name for f in ORDER_DOCUMENT_SCHEMA.fields)

ORDER_TABLE = TableSpec("order", (
    C("order_id", "order_id", "int"),
    C("order_date", "order_date", "timestamp", format=TIME_FORMAT),
    C("order_price", "order_price", "decimal(15,2)"),
))

CLIENT_TABLE = TableSpec("client", (
    C("order_id", "order_id", "int"),
    C("client.id", "client_id", "int"),
    C("client.first_name", "first_name", "string"),
    C("client.last_name", "last_name", "string"),
    C("client.cpf", "cpf", "string"),
    C("client.rg", "rg", "string"),
    C("client.email", "email", "string"),
    C("client.birth_date", "birth_date", "date", format=DATE_FORMAT),
))

ORDER_ITEMS_TABLE = TableSpec("order_items", (
    C("order_id", "order_id", "int"),
    C("id", "id", "int", source="element"),
    C("item_name", "item_name", "string", source="element"),
    C("item_price", "item_price", "decimal(15,2)", source="element"),
    C("item_description", "item_description", "string", source="element"),
), unnest="order_items", outer=False)

PAYMENT_TABLE = TableSpec("payment", (
    C("order_id", "order_id", "int"),
    C("payment.id", "id", "int"),
    C("payment.method", "method", "string"),
    C("payment.amount", "amount", "decimal(15,2)"),
    C("value", "tranch_value", "decimal(15,2)", source="element"),
    C("date_of_payment", "tranch_payment_date", "date", source="element", format=DATE_FORMAT),
    C("installment_number", "tranch_installment_number", "smallint", source="element"),
), unnest="payment.tranches", outer=True)

# Load order of the full refresh.
ORDER_TABLES = (ORDER_TABLE, CLIENT_TABLE, ORDER_ITEMS_TABLE, PAYMENT_TABLE)


def extract_orders(docs, doc_col: str = "doc"):
    """Order rows: the document's id, its time parsed strictly, its price."""
    return shred(docs, ORDER_TABLE, doc_col)


def extract_clients(docs, doc_col: str = "doc"):
    """Client rows, one per document, with the birth date parsed strictly."""
    return shred(docs, CLIENT_TABLE, doc_col)


def extract_items(docs, doc_col: str = "doc"):
    """Item rows: an inner unnest of ``order_items`` carrying the order id."""
    return shred(docs, ORDER_ITEMS_TABLE, doc_col)


def extract_payments(docs, doc_col: str = "doc"):
    """Payment rows: an outer unnest of ``payment.tranches`` repeating the payment fields."""
    return shred(docs, PAYMENT_TABLE, doc_col)

# Items with their array position, for rebuilding documents in order.
ITEMS_WITH_POSITION = TableSpec("order_items_positioned", (
    C("order_id", "order_id", "bigint", source="envelope"),
    C("extracted_at", "extracted_at", "timestamp", source="envelope"),
    C("", "item_position", "int", source="position"),
    C("id", "item_id", "int", source="element"),
    C("item_name", "item_name", "string", source="element"),
    C("item_price", "item_price", "decimal(15,2)", source="element"),
    C("item_description", "item_description", "string", source="element"),
), unnest="order_items", outer=False)

# A caller-defined shape: one row per payment tranche with the client and method, keyed by
# the envelope.  Shows that a new relational view of the documents is a spec, not code.
TRANCHES_BY_CLIENT = TableSpec("tranches_by_client", (
    C("order_id", "order_id", "bigint", source="envelope"),
    C("extracted_at", "extracted_at", "timestamp", source="envelope"),
    C("client.id", "client_id", "int"),
    C("payment.method", "method", "string"),
    C("value", "tranche_value", "decimal(15,2)", source="element"),
    C("date_of_payment", "due_date", "date", source="element", format=DATE_FORMAT),
    C("installment_number", "installment_number", "smallint", source="element"),
), unnest="payment.tranches", outer=False)
