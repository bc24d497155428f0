"""Documents built from flat tables, read by a caller's own spec, and repaired."""

import datetime as dt
import gzip
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docshred.operators.shred import ColumnSpec, TableSpec
from docshred.orders import ENVELOPE_SCHEMA
from docshred.plans import documents, flat, packing, payloads
from docshred.plans.common import current
from docshred.session import fresh_path


def test_packed_documents_give_every_row_back(spark, odd):
    for r in packing.roundtrip_order_documents(spark, odd).collect():
        assert r.expected_rows == r.extracted_rows > 0 and r.mismatched_rows == 0, r


def test_nested_items_and_payments_equal_the_flat_tables(spark, odd):
    docs = {r.order_id: r.doc for r in packing.nest_order_documents(spark, odd).collect()}
    lines, tranches = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in packing.priced_lines(spark, odd).orderBy("line_number", "item_id").collect():
        lines[r.order_id].append((r.item_id, r.item_price))
    for r in flat.schedule_payment_tranches(spark, odd).collect():
        tranches[r.order_id][r.payment_id].append((r.installment_number, r.tranche_value))
    for order_id, doc in docs.items():
        assert sorted((i.id, i.item_price or 0) for i in doc.order_items) == sorted((i, p or 0) for i, p in lines[order_id])
        if doc.payment:
            want = sorted(t for t in tranches[order_id][doc.payment.id] if t[0])
            assert [(t.installment_number, t.value) for t in doc.payment.tranches] == want


def test_a_callers_spec_describes_the_table(spark, odd):
    spec = TableSpec("names", (ColumnSpec("client.first_name", "name", "string"),
                               ColumnSpec("item_name", "item", "string", source="element")), unnest="order_items")
    got = payloads.shred_by_spec(spark, odd, spec)
    assert got.columns == ["name", "item"]
    assert got.filter("item IS NOT NULL").count() == payloads.extract_order_item_table(spark, odd).filter("item_name IS NOT NULL").count()


@pytest.mark.parametrize("report", [documents.items_per_order_histogram, documents.largest_documents,
                                    documents.orders_without_items, documents.order_total_check])
def test_no_item_array_is_shuffled(spark, odd, report):
    plan = report(spark, odd)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: hashpartitioning\(order_id", plan)
    assert inputs and all("doc" not in x and "order_items" not in x for x in inputs)


def test_repaired_documents_pass_the_total_check(spark, odd):
    side = fresh_path(spark, "unrepaired")
    rows = documents.order_total_repairs(spark, odd, side).collect()
    items = defaultdict(list)
    for r in rows:
        if r.part == "item":
            items[r.order_id].append(r)
    assert items
    docs = {r.order_id: r.doc for r in current(spark, odd, ["order_price", "order_items"]).collect()}
    unrepaired = {r.order_id for r in spark.read.parquet(side).collect()}
    for check in documents.order_total_check(spark, odd).collect():
        new = items[check.order_id]
        if not check.items_ok and check.order_price is not None and check.items_total:
            old = [(i + 1, x.item_price) for i, x in enumerate(docs[check.order_id].order_items) if x and x.item_price is not None]
            assert sum(r.value for r in new) == check.order_price
            assert sorted(r.number for r in new) == [i for i, _ in old]
            for r in new:
                if r.number != old[-1][0]:
                    assert abs(r.value - check.order_price * dict(old)[r.number] / check.items_total) <= Decimal("0.005")
        else:
            assert not new
            assert check.items_ok or check.order_id in unrepaired


def test_payments_are_scheduled_anew(spark):
    base, side = fresh_path(spark, "wrong_payments"), fresh_path(spark, "unrepaired")
    # Made-up documents: tranches a cent off, a method without installments, no count, no amount.
    payments = [("credit_card", "10.00", 3), ("debit_card", "10.00", 1), ("credit_card", "10.00", "null"), ("credit_card", "null", 2)]
    rows = [(i, "", 5.0, 1, gzip.compress(
        f'''{{"order_date": "2020-01-01 10:00:00", "order_price": 5, "order_items": [{{"item_price": 5}}], "payment": {{"id": {i},
        "method": "{method}", "amount": {amount}, "installments": {n}, "tranches": [{{"value": 9.99}}]}}}}'''.encode()),
        dt.datetime(2020, 1, 2)) for i, (method, amount, n) in enumerate(payments)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{base}/order_envelopes.parquet")
    got = [(r.order_id, r.part, r.id, r.number, r.value, r.due_date) for r in documents.order_total_repairs(spark, base, side).collect()]
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    assert sorted(got, key=str) == [
        (0, "tranche", 0, 1, Decimal("3.33"), day(30)), (0, "tranche", 0, 2, Decimal("3.33"), day(60)),
        (0, "tranche", 0, 3, Decimal("3.34"), day(90)), (1, "tranche", 1, None, None, None)]
    assert {r.order_id for r in spark.read.parquet(side).collect()} == {2, 3}
