"""The sales warehouse, and the check of documents against the flat rows that they came from."""

import datetime as dt
from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F

from docshred import warehouse
from docshred.plans import documents, loads, packing


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_sale_is_found_through_its_keys(spark, request, tmp_path, folder):
    base, path = request.getfixturevalue(folder), str(tmp_path / "warehouse")
    sales = loads.load_order_warehouse(spark, base, path)
    got = Counter(tuple(r) for r in sales.collect())
    want = Counter()
    for env in brute.current_documents(brute.decoded_envelopes(base)):
        doc, at = env["doc"], brute.as_time(env["doc"].get("order_date"))
        client = brute.client_rows([{"inflated": b"", "doc": doc}])[0][1:]
        for i, item in enumerate(doc["order_items"] if isinstance(doc.get("order_items"), list) else []):
            want[env["order_id"], i, at and at.date(), *client, brute.as_str(brute.get(item, "item_name")),
                 brute.as_money(brute.get(item, "item_price"))] += 1
    assert got == want
    by_name = sales.groupBy("item_name").agg(F.count("*").alias("line_count"), F.sum("item_price").cast("decimal(25,2)").alias("revenue"))
    assert by_name.exceptAll(documents.revenue_by_item_name(spark, base)).count() == 0
    days = [r.day for r in warehouse.Warehouse(spark, path).table("dim_date").orderBy("day").collect()]
    assert days == [days[0] + dt.timedelta(i) for i in range(len(days))]
    before = {name: spark.read.parquet(f"{path}/{name}").collect() for name in [*warehouse.KEYS, "fact_sales"]}
    loads.load_order_warehouse(spark, base, path)
    assert all(Counter(before[name]) == Counter(spark.read.parquet(f"{path}/{name}").collect()) for name in before)


def test_broken_keys_are_reported(spark):
    dims = {"dim_client": "SELECT 'a' AS client_key UNION ALL SELECT 'a'", "dim_item": "SELECT 'i' AS item_key",
            "dim_date": "SELECT 20200101 AS date_key", "fact_sales": "SELECT 'a' AS client_key, 'other' AS item_key, CAST(NULL AS INT) AS date_key"}
    assert warehouse.key_faults({k: spark.sql(v) for k, v in dims.items()}) == {"dim_client": 1, "dim_item": 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_correct_documents_lose_nothing(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = packing.document_source_check(spark, base).collect()
    reasons = Counter((r.source, r.reason) for r in found)
    orders = {r["order_id"] for r in brute.rows(base, "shop_orders")}
    lines = {tuple(r.values()) for r in brute.rows(base, "order_lines")}
    plans = brute.rows(base, "payment_plans")
    credit = lambda p: (p["method"] or "").lower() == "credit_card" and not (p["installments"] or 0) >= 1
    valid = [p for p in plans if p["order_id"] in orders and not credit(p)]
    assert reasons == +Counter({
        ("order_lines", "no_order"): sum(x[0] not in orders for x in lines),
        ("payment_plans", "no_order"): sum(p["order_id"] not in orders for p in plans),
        ("payment_plans", "rejected"): sum(p["order_id"] in orders and credit(p) for p in plans),
        ("payment_plans", "other_payment"): len(valid) - len({p["order_id"] for p in valid})})


def test_planted_losses_and_extras_are_listed(spark, sf001):
    docs = packing.nest_order_documents(spark, sf001).cache()
    rows = docs.filter("size(doc.order_items) > 2 AND doc.payment.id IS NOT NULL").orderBy("order_id").limit(3).collect()
    short, double, unpaid = (r.order_id for r in rows)
    items, is_ = F.col("doc.order_items"), lambda i: F.col("order_id") == i
    changed = docs.withColumn("doc", F.col("doc").withField("order_items", F.when(is_(short), F.slice(items, 2, 9999))
                                                            .when(is_(double), F.concat(items, F.slice(items, 1, 1))).otherwise(items))
                              .withField("payment", F.when(~is_(unpaid), F.col("doc.payment"))))
    found = {(r.source, r.order_id, r.item_id, r.reason) for r in packing.document_source_check(spark, sf001, changed).collect()
             if r.reason in ("lost", "extra")}
    first = {r.order_id: r.doc.order_items[0].id for r in rows}
    assert {f for f in found if f[0] == "order_lines"} == {("order_lines", short, first[short], "lost"), ("order_lines", double, first[double], "extra")}
    assert {f[1:] for f in found if f[0] == "payment_plans"} == {(unpaid, None, "lost")}
