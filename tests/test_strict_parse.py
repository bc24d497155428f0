"""Documents are read by strict rules: JSON types are kept apart and text must be one object."""

import datetime as dt
import gzip
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docshred.operators.money import schedule_installments
from docshred.operators.payload import decode_envelopes, sql_decompress
from docshred.operators.shred import shred
from docshred.orders import ENVELOPE_SCHEMA, ORDER_DOCUMENT_SCHEMA, ORDER_ITEMS_TABLE, PAYMENT_TABLE
from docshred.plans.documents import tranche_schedule_audit
from docshred.plans.payloads import PAYLOAD_SQL_METHOD_COUNTS, quarantine_reasons
from docshred.streaming.envelopes import hourly_order_counts, late_envelopes

# Made-up documents, one fault each.
TEXTS = {
    "types": '{"order_id":1,"client":{"id":5,"cpf":12345678900,"first_name":true,"last_name":"Lee"}}',
    "behind": '{"order_id":2} junk',
    "quotes": "{'order_id': 3}",
    "items": '{"order_id":4,"order_items":["x",{"id":9,"item_name":"cup","item_price":"3.10"},null,{"id":"7","item_name":8}]}',
    "power": '{"order_id":5,"order_price":"1E2"}',
    "marks": '{"order_id":6,"order_price":"1\\u2019000.50"}',
    "plain": '{"order_id":7,"order_price":"12.50","payment":{"method":"cash"}}',
    "number": '{"order_id":8,"order_price":12.345}',
    "large": '{"order_id":9,"payment":{"id":1,"method":"credit_card","tranches":[{"value":1,"installment_number":40000}]}}',
    "client": '{"order_id":10,"client":"nobody"}',
    "brace": '{"order_id":20}}', "brace and text": '{"order_id":21}} more', "key": '{"order_id":22},"x":{"a":1}',
    "nan": '{"order_id":23,"order_price":NaN}', "bracket": '{"order_id":24}]}', "element": '{"order_id":25},1]',
    "repeated": '{"order_id":26,"order_items":[{"id":1,"id":2}]}', "repeated unknown": '{"order_id":27,"u":1,"u":2}',
    "array": '[{"order_id":11}]', "null": "null", "two": '{"order_id":12}{}', "space": ' \n{"order_id":13} \n',
}
BAD = {"behind", "quotes", "array", "null", "two", "brace", "brace and text", "key", "nan", "bracket", "element"}


@pytest.fixture(scope="module")
def packed(spark):
    return spark.createDataFrame([(k, bytearray(gzip.compress(t.encode()))) for k, t in TEXTS.items()],
                                 "name string, compressed_json binary")


def test_fields_of_another_type_are_null(packed):
    docs = {r["name"]: r for r in decode_envelopes(packed, ORDER_DOCUMENT_SCHEMA).collect()}
    assert {k for k, r in docs.items() if not r.is_object} == BAD == {k for k, r in docs.items() if r.doc is None}
    client = docs["types"].doc.client
    assert (client.id, client.cpf, client.first_name, client.last_name) == (5, None, None, "Lee")
    assert docs["client"].doc.order_id == 10 and docs["client"].doc.client is None
    assert [x.id for x in docs["repeated"].doc.order_items] == [2] and docs["repeated unknown"].doc.order_id == 27
    prices = [docs[k].doc.order_price for k in ("power", "marks", "plain", "number")]
    assert prices == [None, None, Decimal("12.50"), Decimal("12.35")]


def test_elements_of_another_type_keep_their_row(packed):
    docs = decode_envelopes(packed, ORDER_DOCUMENT_SCHEMA)
    rows = shred(docs.filter("name = 'items'"), ORDER_ITEMS_TABLE).collect()
    assert sorted((r.id or 0, r.item_name or "", r.item_price or 0) for r in rows) == [
        (0, "", 0), (0, "", 0), (0, "", 0), (9, "cup", Decimal("3.10"))]
    large = shred(docs.filter("name = 'large'"), PAYMENT_TABLE).collect()
    assert len(large) == 1 and large[0].tranch_installment_number is None


def test_quarantine_and_sql_agree_with_the_parse(spark, packed):
    assert {r.name for r in quarantine_reasons(packed).filter(F.col("reason") == "bad_json").collect()} == BAD
    found = sql_decompress(spark, PAYLOAD_SQL_METHOD_COUNTS, envelopes=packed).collect()
    assert {r.method: (r.documents, r.order_value) for r in found} == {
        "cash": (1, Decimal("12.50")), "credit_card": (1, None), None: (len(TEXTS) - len(BAD) - 2, Decimal("12.35"))}


def test_schedule_audit_lists_every_missing_tranche_once(spark, tmp_path):
    head = '{"order_id":1,"order_date":"2020-01-01 00:00:00","payment":{"method":"credit_card","installments":2,"amount":10'
    extra = '{"installment_number":5,"value":1,"date_of_payment":"2020-01-01"}'
    texts = [head + "}}", head + f',"tranches":[{extra},{extra}]}}}}']
    rows = [(i, "", 0.0, 0, bytearray(gzip.compress(t.encode())), dt.datetime(2020, 1, 1)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/order_envelopes.parquet")
    found = tranche_schedule_audit(spark, str(tmp_path)).collect()
    assert sorted((r.order_id, r.installment_number) for r in found) == [(0, 1), (0, 2), (1, 1), (1, 2), (1, 5)]


def test_lateness_is_exact_and_long_schedules_keep_their_numbers(spark):
    rows = [(1, "2020-01-01 00:00:00", dt.datetime(2020, 1, 2)), (2, "2020-01-01 00:00:00", dt.datetime(2020, 1, 2, 0, 0, 0, 500_000))]
    env = spark.createDataFrame(rows, "order_id long, order_date string, extracted_at timestamp").withColumn("order_price", F.lit(1.0))
    assert [(r.order_id, r.delay_seconds) for r in late_envelopes(env).collect()] == [(2, 86400)]
    assert [r.envelopes for r in hourly_order_counts(env).collect()] == [1]
    payment = spark.sql("SELECT 'credit_card' AS method, 9.0 AS amount, 40000 AS installments, DATE'2020-01-01' AS start_date")
    assert schedule_installments(payment).agg(F.max("installment_number")).first()[0] == 40000
