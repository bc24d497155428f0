"""Client reports over the people table: folded names, derived e-mail addresses, and
records that belong to one person; and clients' documents, found by identity number or made fit to share."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.functions.gzip import deflate
from docshred.functions.text import fold_latin, trim_white
from docshred.operators.graph import connected_components
from docshred.operators.names import derive_emails
from docshred.operators.payload import decode_envelopes, decode_text, decompress_column, is_json_object, spread_partitions
from docshred.operators.pseudonyms import pseudonymize_documents
from docshred.plans.common import ENVELOPES, distinct_flat, document_schema, envelopes, flat
from docshred.session import fresh_path
from docshred.sources.envelopes import scan_envelopes, table_path, write_envelopes
from docshred.sources.identity_index import IdentityIndex, identity_digits


def fold_name_accents(spark: SparkSession, base: str) -> DataFrame:
    """Client names with Latin diacritics folded to base letters."""
    people = flat(spark, base, "people")
    return people.select("client_id", fold_latin(F.col("first_name")).alias("first_name"),
                         fold_latin(F.col("last_name")).alias("last_name"))


def derive_client_emails(spark: SparkSession, base: str, separator: str = ".") -> DataFrame:
    """An e-mail address per client from folded names and a domain."""
    return derive_emails(flat(spark, base, "people"), flat(spark, base, "mail_domains"), separator)


def _shared(df: DataFrame, key: str, record: str = "client_id") -> DataFrame:
    """Values of ``key`` held by two or more records, with the sorted record ids."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("clients"),
                 F.sort_array(F.collect_list(record)).alias("client_ids"))
            .filter(F.col("clients") >= 2))


def derived_email_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Derived addresses that two or more clients would share."""
    return _shared(derive_client_emails(spark, base), "email").select("email", "clients", "client_ids")


def duplicate_cpf_clients(spark: SparkSession, base: str) -> DataFrame:
    """Identity numbers, however punctuated, held by two or more clients."""
    people = flat(spark, base, "people").select("client_id", identity_digits(F.col("cpf")).alias("cpf_digits"))
    return _shared(people, "cpf_digits").select("cpf_digits", "clients", "client_ids")


def client_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clients linked transitively through a shared identity number or e-mail address."""
    people = flat(spark, base, "people")
    email = F.lower(trim_white(F.col("email")))
    links = people.select(
        "client_id",
        F.explode(F.array(
            F.when(identity_digits(F.col("cpf")).isNotNull(), F.concat(F.lit("cpf:"), identity_digits(F.col("cpf")))),
            F.when(F.length(email) > 0, F.concat(F.lit("email:"), email)))).alias("key")
    ).filter(F.col("key").isNotNull())
    comps = connected_components(links, record="client_id", key="key")
    clusters = (people.select("client_id").join(comps, "client_id", "left")
                .select("client_id", F.coalesce("component", "client_id").alias("cluster_id")))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("client_id", "cluster_id", "cluster_size")


def merge_duplicate_clients(spark: SparkSession, base: str, map_path: str | None = None,
                            orders_path: str | None = None) -> DataFrame:
    """One record per person: each field from the person's earliest record that fills it, with the number of
    merged records, and the orders and spend of all of them.

    Also writes ``(client_id, merged_id)`` for every old id to ``map_path``, and the shop orders under the ids
    that stay to ``orders_path`` (both under the checkpoint folder by default)."""
    map_path, orders_path = map_path or fresh_path(spark, "client_map"), orders_path or fresh_path(spark, "merged_orders")
    (client_identity_clusters(spark, base).select("client_id", F.col("cluster_id").alias("merged_id")).write.parquet(map_path))
    merged = spark.read.parquet(map_path)
    (distinct_flat(spark, base, "shop_orders").join(merged, "client_id", "left")
     .select("order_id", F.coalesce("merged_id", "client_id").alias("client_id"), "order_date", "order_price").write.parquet(orders_path))
    spend = (spark.read.parquet(orders_path).dropDuplicates(["order_id"]).groupBy("client_id")
             .agg(F.count("*").alias("orders"), F.sum(F.col("order_price").cast("decimal(38,2)")).alias("spend")))
    people = flat(spark, base, "people").join(merged, "client_id")
    fields = [c for c in people.columns if c not in ("client_id", "merged_id")]
    first = lambda c: F.min(F.when(F.length(trim_white(F.col(c))) > 0, F.struct("client_id", c)))[c].alias(c)
    records = people.groupBy(F.col("merged_id").alias("client_id")).agg(*map(first, fields), F.count("*").alias("records"))
    return records.join(spend, "client_id", "left").select(
        "client_id", *fields, "records", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", F.lit(0)).cast("decimal(25,2)").alias("spend"))


TOKEN_FIELDS = ("first_name", "last_name", "cpf", "rg", "email")


def pseudonymize_envelopes(spark: SparkSession, base: str, secret: bytes | None = None, path: str | None = None,
                           rejected_path: str | None = None) -> DataFrame:
    """A copy of the envelopes to share: names, identity numbers and addresses in the documents become tokens
    and birth dates lose month and day.  Returns the envelopes written to ``path``.

    Equal values get equal tokens wherever the same ``secret`` is used; without one, a random secret makes
    tokens that match no other copy's.  Rows without a readable document can't be cleaned: they are left out
    and listed, without their payload, at ``rejected_path``."""
    text = decode_text(decompress_column(envelopes(spark, base, spread=True)), "inflated").drop("inflated")
    readable = is_json_object(F.col("text"))
    (text.filter(~readable).drop("text", "compressed_json").write.parquet(rejected_path or fresh_path(spark, "not_pseudonymized")))
    clean = pseudonymize_documents(F.col("text"), secret or secrets.token_bytes(32), "client", ("id",), TOKEN_FIELDS, ("birth_date",))
    columns = [c for c in text.columns if c != "text"]
    copy = text.filter(readable).withColumn("text", clean.cast("binary")).withColumn("compressed_json", deflate("text", spark=spark)).select(columns)
    path = path or fresh_path(spark, "pseudonymized_envelopes")
    write_envelopes(copy, path)
    return scan_envelopes(spark, path)


def find_client_documents(spark: SparkSession, base: str, numbers: DataFrame | None = None, days: int = 90,
                          index_path: str | None = None) -> DataFrame:
    """Every stored document of the clients with the given identity ``numbers``, by default those in documents
    extracted in the last ``days``, found through an index that is first brought up to date."""
    index = IdentityIndex(spark, table_path(base, ENVELOPES), index_path or fresh_path(spark, "identity_index"))
    index.update()
    if numbers is None:
        env = envelopes(spark, base)
        last = env.agg(F.max("extracted_at")).first()[0]
        recent = env.filter(F.col("extracted_at") >= F.lit(last) - F.make_dt_interval(F.lit(days)))
        numbers = decode_envelopes(spread_partitions(recent), document_schema(["client.cpf"])).select("doc.client.cpf")
    return index.search(numbers)


# Identity numbers shared by several clients, as plain SQL (DuckDB dialect) for tests.
DUPLICATE_CPF_CLIENTS_SQL = """
WITH p AS (SELECT client_id, regexp_replace(cpf, '[^0-9]', '', 'g') AS d FROM people)
SELECT d AS cpf_digits, count(*) AS clients, list_sort(list(client_id)) AS client_ids
FROM p WHERE d <> '' GROUP BY d HAVING count(*) >= 2
"""
