"""Approximate statistics within their allowed error, and the jobs that write tables."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from compare import diff, duckdb_rows, spark_rows
from docshred.operators.shred import ColumnSpec, TableSpec
from docshred.orders import CLIENT_TABLE, ORDER_TABLE, PAYMENT_TABLE
from docshred.pipeline import load_order_tables, run_pipeline
from docshred.plans import documents, flat, loads, packing, payloads
from docshred.session import fresh_path
from docshred.sources.envelopes import copy_envelope_folder, table_path
from docshred.sources.tables import append_table, create_table

EXTRACTS = {"order": payloads.extract_order_table, "client": payloads.extract_client_table,
            "order_items": payloads.extract_order_item_table,
            "payment": payloads.extract_payment_table}


def _current(base):
    return brute.current_documents(brute.decoded_envelopes(base))


def test_approx_distinct_clients(spark, sf001):
    exact = defaultdict(set)
    for e in _current(sf001):
        t = brute.as_time(e["doc"].get("order_date"))
        cid = brute.as_int(brute.get(e["doc"], "client", "id"))
        if t is not None and cid is not None:
            exact[t.strftime("%Y-%m")].add(cid)
    got = {r.month: r.clients for r in documents.approx_distinct_clients(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - len(v)) <= 0.05 * len(v) for m, v in exact.items())


def test_approx_distinct_items(spark, sf001):
    exact = duckdb_rows(sf001, r"""
        WITH o AS (SELECT DISTINCT order_id, order_date FROM shop_orders
                   WHERE regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     AND try_strptime(order_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
        SELECT substr(o.order_date, 1, 7), count(DISTINCT l.item_id)
        FROM order_lines l JOIN o ON l.order_id = o.order_id GROUP BY 1""")
    want = {m: n for (m, n) in exact}
    got = {r.month: r.items for r in flat.approx_distinct_items_by_month(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(abs(got[m] - n) <= 0.05 * n for m, n in want.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_price_quantiles_within_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for e in _current(base):
        p = brute.as_money(e["doc"].get("order_price"))
        m = brute.get(e["doc"], "payment", "method")
        if p is not None:
            groups[m.strip().lower() if isinstance(m, str) else None].append(float(p))
    rows = documents.approx_order_price_quantiles(spark, base).collect()
    assert {r.method for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[r.method])
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0.5)


def test_sample_is_reproducible_and_stratified(spark, sf001):
    a = documents.sample_orders_by_method(spark, sf001, fraction=0.3, seed=5).collect()
    b = documents.sample_orders_by_method(spark, sf001, fraction=0.3, seed=5).collect()
    c = documents.sample_orders_by_method(spark, sf001, fraction=0.3, seed=6).collect()
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    cur = {e["order_id"]: e for e in _current(sf001)}
    sizes = Counter()
    for e in cur.values():
        m = brute.get(e["doc"], "payment", "method")
        sizes[m.strip().lower() if isinstance(m, str) else None] += 1
    assert len({r.order_id for r in a}) == len(a)
    drawn = Counter()
    for r in a:
        e = cur[r.order_id]
        assert r.order_price == brute.as_money(e["doc"].get("order_price"))
        drawn[r.method] += 1
    for m, n in sizes.items():
        assert abs(drawn[m] - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7) + 1


def test_full_refresh_load(spark, odd):
    ns, location = "load_test", fresh_path(spark, "tables")
    source = table_path(odd, "order_envelopes")
    first = {r.table_name: r.row_count for r in load_order_tables(spark, source, ns, location=location).collect()}
    again = {r.table_name: r.row_count for r in load_order_tables(spark, source, ns, location=location).collect()}
    assert first == again
    for name, extract in EXTRACTS.items():
        got = spark_rows(spark.table(f"`{ns}`.`{name}`"))
        want = spark_rows(extract(spark, odd))
        assert got == want, (name, diff(got, want))
        assert first[name] == sum(want.values())
    assert spark.table(f"`{ns}`.`payment`").schema["tranch_installment_number"].dataType.simpleString() == "smallint"
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{ns}`.`order`").collect()}
    assert props.get("format-version") == "2"
    bad = (payloads.quarantine_bad_payloads(spark, odd)
           .filter(F.col("reason").isin("null_payload", "bad_gzip")))
    quarantined = spark.table(f"`{ns}`.`envelope_quarantine`").select("order_id", "extracted_at", "reason")
    assert spark_rows(quarantined) == spark_rows(bad)
    with pytest.raises(Exception):
        load_order_tables(spark, os.path.join(odd, "no_such_folder"), ns, location=location)
    assert spark.table(f"`{ns}`.`order`").count() == first["order"]


@pytest.mark.parametrize("located", [True, False])
def test_a_load_that_fails_midway_leaves_the_old_tables(spark, odd, located):
    ns, location = f"failed_load_{located}", fresh_path(spark, "tables") if located else None
    source = table_path(odd, "order_envelopes")
    before = {r.table_name: r.row_count for r in run_pipeline(spark, source, namespace=ns, location=location).collect()}
    broken = TableSpec("order_items", (ColumnSpec("no_such_field", "x", "int"),))
    with pytest.raises(Exception):
        run_pipeline(spark, source, [ORDER_TABLE, CLIENT_TABLE, broken, PAYMENT_TABLE], ns, location=location)
    assert {name: spark.table(f"`{ns}`.`{name}`").count() for name in before} == before
    assert {r.tableName for r in spark.sql(f"SHOW TABLES IN `{ns}`").collect()} == {*before, "envelope_quarantine"}


def test_append_by_name_ignores_the_order_of_columns(spark):
    spec = TableSpec("named", (ColumnSpec("a", "a", "int"), ColumnSpec("b", "b", "string")))
    table = create_table(spark, spec, location=fresh_path(spark, "named_table"), replace=True)
    append_table(spark, spark.sql("SELECT 'x' AS b, 1 AS a"), table, by_name=True)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, "x")]


def test_append_by_position_twice(spark, sf001):
    got = spark_rows(loads.append_rows_by_position(spark, sf001))
    once = spark_rows(payloads.extract_payment_table(spark, sf001))
    assert got == Counter({k: 2 * v for k, v in once.items()})


def test_copy_refuses_existing_folder(spark, sf001):
    target = fresh_path(spark, "copy")
    source = table_path(sf001, "order_envelopes")
    copied = copy_envelope_folder(spark, source, target)
    assert spark_rows(copied) == spark_rows(spark.read.parquet(source))
    n = copied.count()
    with pytest.raises(Exception):
        copy_envelope_folder(spark, source, target)
    assert copy_envelope_folder(spark, source, target, overwrite=True).count() == n


def test_packed_envelopes_carry_document_fields(spark, sf001):
    env = packing.pack_order_envelopes(spark, sf001)
    orders = duckdb_rows(sf001, "SELECT DISTINCT order_id, order_date, client_id FROM shop_orders")
    got = spark_rows(env.select("order_id", "order_date", "client_id"))
    assert got == orders, diff(got, orders)
