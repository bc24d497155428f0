"""The four extracted tables against the plain-Python statement of the rules."""

from collections import Counter

import pytest

import brute
from docshred.plans import payloads


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,rule", [
    ("extract_order_table", brute.order_rows),
    ("extract_client_table", brute.client_rows),
    ("extract_order_item_table", brute.item_rows),
    ("extract_payment_table", brute.payment_rows),
])
def test_extract_matches_rules(spark, request, folder, query, rule):
    base = request.getfixturevalue(folder)
    got = _multiset(getattr(payloads, query)(spark, base))
    want = Counter(rule(brute.decoded_envelopes(base)))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_extract_schemas(spark, sf001):
    assert payloads.extract_payment_table(spark, sf001).schema.simpleString() == (
        "struct<order_id:int,id:int,method:string,amount:decimal(15,2),"
        "tranch_value:decimal(15,2),tranch_payment_date:date,tranch_installment_number:smallint>")
    assert payloads.extract_order_table(spark, sf001).schema.simpleString() == (
        "struct<order_id:int,order_date:timestamp,order_price:decimal(15,2)>")
