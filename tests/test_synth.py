"""Synthetic orders: the same at any partitioning, exact sums, and loadable end to end."""

from pyspark.sql import functions as F

from docshred.operators.nest import pack_envelopes
from docshred.operators.synth import synthesize_orders
from docshred.pipeline import run_pipeline
from docshred.session import fresh_path
from docshred.sources.envelopes import write_envelopes


def test_same_documents_at_any_partitioning(spark):
    a = synthesize_orders(spark, 300, seed=1, partitions=1).select("order_id", F.to_json("doc").alias("j"))
    b = synthesize_orders(spark, 300, seed=1, partitions=7).select("order_id", F.to_json("doc").alias("j"))
    assert sorted(a.collect()) == sorted(b.collect())
    c = synthesize_orders(spark, 300, seed=2).select("order_id", F.to_json("doc").alias("j"))
    assert sorted(a.collect()) != sorted(c.collect())


def test_shares_and_schedules_add_up(spark):
    docs = synthesize_orders(spark, 500, seed=4)
    d = F.col("doc")
    items_total = F.aggregate(d.order_items.item_price, F.lit(0).cast("decimal(25,2)"),
                              lambda a, x: (a + x).cast("decimal(25,2)"))
    tr_total = F.aggregate(d.payment.tranches.value, F.lit(0).cast("decimal(25,2)"),
                           lambda a, x: (a + x).cast("decimal(25,2)"))
    rows = docs.select(
        d.order_price.alias("price"), items_total.alias("items_total"), F.size(d.order_items).alias("k"),
        d.payment.method.alias("method"), d.payment.installments.alias("n"),
        F.size(d.payment.tranches).alias("t"), tr_total.alias("tr_total"), d.payment.amount.alias("amount"),
        d.client.email.alias("email")).collect()
    assert len(rows) == 500
    for r in rows:
        assert 1 <= r.k <= 100 and r.items_total == r.price
        if r.method == "credit_card":
            assert 1 <= r.n <= 48 and r.t == r.n and r.tr_total == r.amount
        else:
            assert r.n == 1 and r.t == 0
        assert r.email and "@" in r.email and r.email == r.email.lower()
    assert {r.method for r in rows} == {"cash", "credit_card", "debit_card"}


def test_synthetic_orders_load_through_the_pipeline(spark):
    docs = synthesize_orders(spark, 200, seed=9)
    d = F.col("doc")
    env = pack_envelopes(docs, keep=[F.col("order_id"), d.order_date.alias("order_date"),
                                     d.order_price.cast("double").alias("order_price"),
                                     d.client.id.cast("bigint").alias("client_id")]) \
        .withColumn("extracted_at", F.current_timestamp())
    path = fresh_path(spark, "synthetic_envelopes")
    write_envelopes(env, path)
    counts = {r.table_name: r.row_count for r in
              run_pipeline(spark, path, namespace="synthetic", location=fresh_path(spark, "synthetic_tables")).collect()}
    expect = docs.select(F.size(d.order_items).alias("k"),
                         F.greatest(F.size(d.payment.tranches), F.lit(1)).alias("p")) \
        .agg(F.sum("k"), F.sum("p")).first()
    assert counts == {"order": 200, "client": 200, "order_items": expect[0], "payment": expect[1]}
