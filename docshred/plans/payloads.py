"""Reports over envelope payloads: the four extracted tables, payload diagnostics,
quarantine reasons, ad-hoc SQL over inflated payloads and envelope/document drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.functions.gzip import deflate
from docshred.functions.text import strict_timestamp
from docshred.operators.payload import (decode_envelopes, decode_text, decompress_column,
                                       is_json_object, parse_documents, sql_decompress)
from docshred.operators.recovery import recover_documents
from docshred.operators.shred import TableSpec, document_schema_for, shred
from docshred.orders import (CLIENT_TABLE, ENVELOPE_SCHEMA, ITEMS_WITH_POSITION, ORDER_DOCUMENT_SCHEMA,
                             ORDER_ITEMS_TABLE, ORDER_TABLE, PAYMENT_TABLE, TRANCHES_BY_CLIENT)
from docshred.plans.common import decoded, document_schema, envelopes
from docshred.session import fresh_path, stage
from docshred.sources.envelopes import write_envelopes

# Why a payload cannot become a document, in the order they are tested.
QUARANTINE_REASONS = ("null_payload", "bad_gzip", "bad_utf8", "bad_json")


def _extract(spark: SparkSession, base: str, spec) -> DataFrame:
    env = envelopes(spark, base, spread=True)
    docs = decode_envelopes(env, document_schema_for([spec], ORDER_DOCUMENT_SCHEMA))
    return shred(docs.filter(F.col("payload_ok")), spec)


def extract_order_table(spark: SparkSession, base: str) -> DataFrame:
    """One order row per envelope whose payload inflates."""
    return _extract(spark, base, ORDER_TABLE)


def extract_client_table(spark: SparkSession, base: str) -> DataFrame:
    """One client row per envelope whose payload inflates (per document, not per client)."""
    return _extract(spark, base, CLIENT_TABLE)


def extract_order_item_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per element of each document's order_items array."""
    return _extract(spark, base, ORDER_ITEMS_TABLE)


def extract_payment_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per payment tranche, or one row for a payment without tranches."""
    return _extract(spark, base, PAYMENT_TABLE)


def extract_items_with_position(spark: SparkSession, base: str) -> DataFrame:
    """Items with their index in the array, keyed by the envelope's order id and time."""
    return _extract(spark, base, ITEMS_WITH_POSITION)


def shred_by_spec(spark: SparkSession, base: str, spec: TableSpec = TRANCHES_BY_CLIENT) -> DataFrame:
    """Flatten the envelopes' documents into the table a caller's spec describes; only the
    fields the spec names are parsed."""
    return _extract(spark, base, spec)


def inflate_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Per non-null payload: its size, whether it inflates, and the inflated size and MD5."""
    env = envelopes(spark, base, spread=True).filter(F.col("compressed_json").isNotNull())
    df = decompress_column(env.select("order_id", "extracted_at", "compressed_json"),
                           "compressed_json", out="inflated")
    ok = F.col("inflated").isNotNull()
    return df.select(
        "order_id", "extracted_at",
        F.octet_length("compressed_json").cast("int").alias("compressed_bytes"),
        ok.alias("ok"),
        F.octet_length("inflated").cast("bigint").alias("inflated_bytes"),
        F.md5("inflated").alias("inflated_md5"))


def document_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per order month (envelope text): inflatable payloads, their compressed and inflated
    bytes, and the largest inflated document."""
    env = envelopes(spark, base, spread=True).select(F.substring("order_date", 1, 7).alias("month"),
                                        "compressed_json")
    df = decompress_column(env, "compressed_json", out="inflated")
    df = (df.select("month", F.octet_length("compressed_json").alias("compressed"),
                    F.octet_length("inflated").alias("inflated"))
            .filter(F.col("inflated").isNotNull()))
    return (df.groupBy("month")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.sum("compressed").cast("bigint").alias("compressed_bytes"),
                 F.sum("inflated").cast("bigint").alias("inflated_bytes"),
                 F.max("inflated").cast("bigint").alias("max_inflated_bytes")))


def decode_payload_text(spark: SparkSession, base: str) -> DataFrame:
    """Per inflatable payload: UTF-8 validity, decoded length in characters and MD5."""
    env = envelopes(spark, base, spread=True).select("order_id", "extracted_at", "compressed_json")
    df = decompress_column(env, "compressed_json", out="inflated").filter(F.col("inflated").isNotNull())
    df = decode_text(df, "inflated", out="text")
    return df.select(
        "order_id", "extracted_at",
        F.is_valid_utf8(F.col("inflated").cast("string")).alias("valid_utf8"),
        F.char_length("text").cast("int").alias("text_chars"),
        F.md5(F.col("text").cast("binary")).alias("text_md5"))


def parse_order_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per inflatable payload: whether it is a JSON object, its root fields and array sizes."""
    docs = decoded(spark, base, ["order_id", "order_date", "order_price", "client.id",
                                 "payment.method", "payment.installments",
                                 "order_items", "payment.tranches"])
    d = F.col("doc")
    items, tranches = d.order_items, d.payment.tranches
    return docs.filter(F.col("payload_ok")).select(
        "order_id", "extracted_at", "is_object",
        d.order_id.alias("doc_order_id"),
        d.order_date.alias("order_date_text"),
        d.order_price.alias("order_price"),
        d.client.id.alias("client_id"),
        d.payment.method.alias("method"),
        F.when(items.isNotNull(), F.size(items)).alias("item_count"),
        F.when(tranches.isNotNull(), F.size(tranches)).alias("tranche_count"),
        d.payment.installments.alias("installments"))


def quarantine_reasons(env: DataFrame, engine: str = "auto") -> DataFrame:
    """Envelope rows whose payload cannot become a document, with all columns kept and a
    ``reason``: the first of null_payload, bad_gzip, bad_utf8, bad_json that applies."""
    df = decompress_column(env, "compressed_json", out="_inflated", engine=engine)
    raw = F.col("_inflated").cast("string")
    reason = (F.when(F.col("compressed_json").isNull(), F.lit("null_payload"))
              .when(F.col("_inflated").isNull(), F.lit("bad_gzip"))
              .when(~F.is_valid_utf8(raw), F.lit("bad_utf8"))
              .when(~is_json_object(raw), F.lit("bad_json")))
    return (df.withColumn("reason", reason).drop("_inflated")
              .filter(F.col("reason").isNotNull()))


def quarantine_bad_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Envelope rows whose payload cannot become a document, with the first reason."""
    return quarantine_reasons(envelopes(spark, base, spread=True)).select("order_id", "extracted_at", "reason")


def recover_damaged_documents(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """What damaged payloads still hold, one row per quarantined envelope, so that fewer orders need extracting again.

    Writes three folders under ``root``: ``whole`` and ``part`` with the recovered documents as valid envelopes,
    ready for the table loads, and ``extract_again`` with the envelopes of which something is lost."""
    root = root or fresh_path(spark, "recovered")
    damaged = quarantine_reasons(envelopes(spark, base, spread=True)).dropDuplicates(["order_id", "extracted_at"])
    found = stage(recover_documents(damaged), "recovered_documents")
    payload = deflate(F.col("text").cast("binary"), spark=spark).alias("compressed_json")
    for status in ("whole", "part"):
        write_envelopes(found.filter(F.col("status") == status)
                        .select(*[payload if c == "compressed_json" else c for c in ENVELOPE_SCHEMA.names]), f"{root}/{status}")
    (found.filter("status != 'whole'").select("order_id", "extracted_at", "reason", "status")
     .write.parquet(f"{root}/extract_again"))
    schema = document_schema(["order_date", "order_price", "client.id", "client.first_name", "client.last_name", "order_items"])
    d = F.col("doc")
    # An element in which the document breaks off is in the list, but not complete.
    items = F.coalesce(F.size(d.order_items), F.lit(0)) - F.coalesce((F.col("broken_list") == "order_items").cast("int"), F.lit(0))
    return parse_documents(found, schema).select(
        "order_id", "extracted_at", "reason", "status", strict_timestamp(d.order_date).alias("order_date"),
        d.order_price.alias("order_price"), d.client.id.alias("client_id"), d.client.first_name.alias("first_name"),
        d.client.last_name.alias("last_name"), F.greatest(items, F.lit(0)).alias("items"))


def dedupe_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct envelope row once; re-extractions at other times all stay."""
    return envelopes(spark, base).distinct()


# Documents and order value per payment method, with payloads inflated inside the statement.
# `gunzip` is the registered GZIP function; the LATERAL VIEW evaluates it once per row.  The text
# is parsed as the first of two array elements, the second being a hash of the text, so that anything
# behind the document is noticed; VARIANT keeps the JSON types apart.
PAYLOAD_SQL_METHOD_COUNTS = r"""
SELECT CASE WHEN schema_of_variant(method) = 'STRING' THEN CAST(method AS STRING) END AS method,
       count(*) AS documents,
       CAST(sum(CASE WHEN schema_of_variant(price) = 'BOOLEAN' THEN NULL
                     WHEN schema_of_variant(price) <> 'STRING' THEN try_variant_get(price, '$', 'decimal(15,2)')
                     WHEN CAST(price AS STRING) RLIKE '^-?[0-9]+([.][0-9]+)?$' THEN try_cast(CAST(price AS STRING) AS DECIMAL(15,2))
                END) AS DECIMAL(25,2)) AS order_value
FROM (
  SELECT try_variant_get(parsed[0], '$.payment.method', 'variant') AS method,
         try_variant_get(parsed[0], '$.order_price', 'variant') AS price
  FROM (
    SELECT text, from_json(concat('[', text, ',', xxhash64(text), ']'), 'ARRAY<VARIANT>',
                           map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')) AS parsed
    FROM (
      SELECT make_valid_utf8(CAST(inflated AS STRING)) AS text
      FROM {envelopes}
      LATERAL VIEW OUTER explode(array(gunzip(compressed_json))) v AS inflated
    ) decoded
    WHERE text RLIKE '^[ \t\r\n]*[{{]'
  ) whole
  WHERE try_variant_get(get(parsed, 1), '$', 'bigint') = xxhash64(text)
) fields
GROUP BY 1
"""


def payload_sql_method_counts(spark: SparkSession, base: str) -> DataFrame:
    """Documents and order value per payment method, via SQL with inline inflating."""
    return sql_decompress(spark, PAYLOAD_SQL_METHOD_COUNTS, envelopes=envelopes(spark, base, spread=True))


def envelope_document_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """One row per field where an envelope's plain column disagrees with its document."""
    docs = decoded(spark, base, ["order_id", "order_date", "order_price", "client.id"])
    d = F.col("doc")
    docs = docs.filter(F.col("is_object"))
    env_price = F.col("order_price").cast("decimal(38,2)")

    def field(name, env_value, doc_value, same):
        return F.struct(F.lit(name).alias("field"), env_value.alias("envelope_value"),
                        doc_value.alias("document_value"),
                        F.coalesce(same, F.lit(False)).alias("same"))

    fields = F.array(
        field("order_id", F.col("order_id").cast("string"), d.order_id.cast("string"),
              F.col("order_id") == d.order_id),
        field("order_date", F.col("order_date"), d.order_date, F.col("order_date") == d.order_date),
        field("order_price", env_price.cast("string"), d.order_price.cast("string"),
              env_price == d.order_price),
        field("client_id", F.col("client_id").cast("string"), d.client.id.cast("string"),
              F.col("client_id") == d.client.id),
    )
    return (docs.select("order_id", "extracted_at", F.inline(fields))
            .filter(~F.col("same"))
            .select("order_id", "extracted_at", "field", "envelope_value", "document_value"))
