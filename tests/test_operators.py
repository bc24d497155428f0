"""Operators on small rows built here, including odd ones: GZIP payload cases, the golden
document and its variants, cent-exact splits, accent folding, e-mails, and plan shape."""

import datetime as dt
import gzip
import json
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docshred.functions.gzip import inflate_gzip
from docshred.functions.text import fold_latin
from docshred.operators.money import allocate_total, schedule_installments
from docshred.operators.names import derive_email
from docshred.operators.payload import decode_envelopes, decode_text, decompress_column
from docshred.operators.shred import shred
from docshred.orders import ENVELOPE_SCHEMA, ORDER_DOCUMENT_SCHEMA, ORDER_TABLES

# A made-up order for the tests: names, identity numbers and prices are invented.
GOLDEN = {
    "order_id": 1, "order_date": "2024-01-31 10:15:00", "order_price": 100.0,
    "client": {"id": 7, "first_name": "João Pedro", "last_name": "da Conceição",
               "cpf": "000.000.000-00", "rg": "000000000",
               "email": "joao.conceicao@example.com", "birth_date": "1992-02-29"},
    "order_items": [
        {"id": 11, "item_name": "café", "item_price": 60.5, "item_description": "grão torrado"},
        {"id": 12, "item_name": "pão", "item_price": 39.5, "item_description": "de queijo"}],
    "payment": {"id": 21, "method": "credit_card", "amount": 100.0, "installments": 3,
                "tranches": [
                    {"value": 33.33, "date_of_payment": "2024-03-01", "installment_number": 1},
                    {"value": 33.33, "date_of_payment": "2024-03-31", "installment_number": 2},
                    {"value": 33.34, "date_of_payment": "2024-04-30", "installment_number": 3}]}}


def _gz(data: bytes) -> bytes:
    return gzip.compress(data, mtime=0)


def test_inflate_cases():
    doc = b'{"a": 1}'
    assert inflate_gzip(None) is None
    assert inflate_gzip(b"") is None
    assert inflate_gzip(_gz(b"")) == b""
    assert inflate_gzip(_gz(b"ab") + _gz(b"cd")) == b"abcd"
    assert inflate_gzip(b"not gzip") is None
    assert inflate_gzip(_gz(doc)[:-3]) is None
    broken = bytearray(_gz(doc))
    broken[-8] ^= 0xFF  # wrong CRC
    assert inflate_gzip(bytes(broken)) is None
    assert inflate_gzip(_gz(doc) + b"\x00\x00") is None
    assert inflate_gzip(_gz(doc) + b"junk") is None
    big = ("x" * 900_000).encode()
    assert inflate_gzip(_gz(big)) == big


def test_engines_agree_and_decode_modes(spark):
    payloads = [None, b"", _gz(b""), _gz(b"ab") + _gz(b"cd"), b"zz", _gz(b"\xffA"), _gz("é".encode())]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p binary")
    a = decompress_column(df, "p", out="a", engine="arrow")
    j = decompress_column(a, "p", out="j", engine="jvm")
    b = decompress_column(j, "p", out="b", engine="python")
    rows = b.orderBy("i").collect()
    want = [None, None, b"", b"abcd", None, b"\xffA", "é".encode()]
    assert [r.a for r in rows] == [r.b for r in rows] == [r.j for r in rows] == want
    texts = decode_text(decode_text(b, "a", "rep"), "a", "nul", on_error="null").orderBy("i").collect()
    assert texts[5].rep == "�A" and texts[5].nul is None and texts[6].rep == "é"
    with pytest.raises(Exception):
        decompress_column(df, "p", out="x", on_error="raise").collect()


def _envelopes(spark, texts):
    rows = [(i, "2024-01-31 10:15:00", 1.0, 1, None if t is None else _gz(t.encode("utf-8")),
             dt.datetime(2024, 2, 1, i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _counts(spark, texts):
    docs = decode_envelopes(_envelopes(spark, texts), ORDER_DOCUMENT_SCHEMA).filter("payload_ok")
    return tuple(shred(docs, spec).count() for spec in ORDER_TABLES)


def _variant(**changes):
    d = json.loads(json.dumps(GOLDEN))
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d, ensure_ascii=False)


@pytest.mark.parametrize("texts,expected", [
    ([_variant()], (1, 1, 2, 3)),
    ([_variant(payment={**GOLDEN["payment"], "method": "cash", "tranches": []})], (1, 1, 2, 1)),
    ([_variant(order_items=[])], (1, 1, 0, 3)),
    ([_variant(order_items=...)], (1, 1, 0, 3)),
    ([_variant(order_items=[None])], (1, 1, 1, 3)),
    ([_variant(client=..., payment=...)], (1, 1, 2, 1)),
    ([_variant(order_date="2024-02-30 00:00:00")], (1, 1, 2, 3)),
    ([_variant(order_id=3000000000)], (1, 1, 2, 3)),
    ([_variant(), _variant()], (2, 2, 4, 6)),
    (["{bad"], (1, 1, 0, 1)),
    ([None], (0, 0, 0, 0)),
])
def test_golden_variants(spark, texts, expected):
    assert _counts(spark, texts) == expected


def test_golden_values(spark):
    docs = decode_envelopes(_envelopes(spark, [_variant(order_id=3000000000, order_price="12,50"),
                                              _variant(order_price="12.505")]),
                            ORDER_DOCUMENT_SCHEMA)
    order = shred(docs, ORDER_TABLES[0]).orderBy("order_price").collect()
    assert [tuple(r) for r in order] == [(None, dt.datetime(2024, 1, 31, 10, 15), None),
                                         (1, dt.datetime(2024, 1, 31, 10, 15), Decimal("12.51"))]
    pay = shred(docs, ORDER_TABLES[3]).filter(F.col("order_id") == 1).orderBy("tranch_installment_number").collect()
    assert [r.amount for r in pay] == [Decimal("100.00")] * 3
    assert [r.tranch_payment_date for r in pay] == [dt.date(2024, 3, 1), dt.date(2024, 3, 31), dt.date(2024, 4, 30)]
    client = shred(docs, ORDER_TABLES[1]).filter("order_id = 1").first()
    assert client.birth_date == dt.date(1992, 2, 29) and client.first_name == "João Pedro"


@pytest.mark.parametrize("engine,marker", [("arrow", "ArrowEvalPython"), ("jvm", "docshred_gunzip(")])
def test_parse_runs_once_per_row(spark, engine, marker):
    docs = decode_envelopes(_envelopes(spark, [_variant()]), ORDER_DOCUMENT_SCHEMA, engine=engine)
    items = shred(docs.filter(F.col("payload_ok") & (F.col("doc.order_price") > 0)), ORDER_TABLES[2])
    plan = items._jdf.queryExecution().executedPlan().toString()
    assert plan.count(marker) == 1
    # Both parse alternatives sit in the one Generate node; each row runs one of them.
    assert sum(1 for line in plan.splitlines() if "from_json" in line) == 1
    assert sum(1 for line in plan.splitlines() if "Generate" in line and "from_json" in line) == 1
    assert items.count() == 2


@pytest.mark.parametrize("total,weights,expected", [
    ("100.00", [1, 1, 1], ["33.33", "33.33", "33.34"]),
    ("10.00", [1, 2, 4], ["1.43", "2.86", "5.71"]),
    ("0.03", [1, 1, 1, 1, 1], ["0.01", "0.01", "0.01", "0.01", "-0.01"]),
    ("5.00", [1, None], [None, None]),
    ("5.00", [0, 0], [None, None]),
    (None, [1, 2], [None, None]),
])
def test_allocate_total(spark, total, weights, expected):
    rows = [(1, i, None if total is None else Decimal(total), None if w is None else Decimal(w))
            for i, w in enumerate(weights)]
    df = spark.createDataFrame(rows, "k int, i int, t decimal(15,2), w decimal(15,2)")
    out = allocate_total(df, "k", "t", "w", ["i"]).orderBy("i").collect()
    assert [None if r.share is None else str(r.share) for r in out] == expected


def _schedule(spark, method, amount, n):
    df = spark.createDataFrame([(1, method, Decimal(amount), n, dt.date(2024, 1, 31))],
                               "payment_id int, method string, amount decimal(15,2), installments int, start_date date")
    return schedule_installments(df).orderBy("installment_number").collect()


def test_schedule_installments(spark):
    rows = _schedule(spark, "CREDIT_CARD", "100.00", 3)
    assert [(r.installment_number, str(r.tranche_value), r.due_date) for r in rows] == [
        (1, "33.33", dt.date(2024, 3, 1)), (2, "33.33", dt.date(2024, 3, 31)), (3, "33.34", dt.date(2024, 4, 30))]
    assert [str(r.tranche_value) for r in _schedule(spark, "credit_card", "50.00", 1)] == ["50.00"]
    small = _schedule(spark, "credit_card", "0.30", 48)
    assert [str(r.tranche_value) for r in small] == ["0.01"] * 47 + ["-0.17"]
    assert [str(r.tranche_value) for r in _schedule(spark, "credit_card", "5.35", 2)] == ["2.68", "2.67"]
    assert _schedule(spark, "credit_card", "5.00", 0) == []
    assert _schedule(spark, "credit_card", "5.00", None) == []
    cash = _schedule(spark, "cash", "9.00", 12)
    assert len(cash) == 1 and cash[0].installments == 1 and cash[0].tranche_value is None


NAMES = ["Conceição", "Straße", None, "", "ÆSØP œuvre Łódź Đorđe ıi", "Ἀθῆναι", "Москва", "北京",
         unicodedata.normalize("NFD", "Conceição Ângela"), "ǿǣ", "  tab\tname "]


def _python_fold(s):
    if s is None:
        return None
    specials = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
                "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "ı": "i"}
    out = []
    for ch in unicodedata.normalize("NFD", s):
        if unicodedata.category(ch).startswith("M") and out and \
                unicodedata.name(out[-1][-1], "").startswith("LATIN"):
            continue
        out.append(specials.get(ch, ch))
    return unicodedata.normalize("NFC", "".join(out))


def test_fold_latin(spark):
    df = spark.createDataFrame([(n,) for n in NAMES], "s string")
    got = [r[0] for r in df.select(fold_latin(F.col("s"))).collect()]
    want = [_python_fold(n) for n in NAMES]
    assert [None if g is None else unicodedata.normalize("NFC", g) for g in got] == want
    assert got[0] == "Conceicao" and got[1] == "Strasse" and got[2] is None and got[3] == ""
    twice = [r[0] for r in spark.createDataFrame([(g,) for g in got], "s string")
             .select(fold_latin(F.col("s"))).collect()]
    assert twice == got


def test_derive_email(spark):
    rows = [("João Pedro", "da Conceição"), ("  Ana\tLuíza ", " de  Souza "), (None, "x"), ("   ", "y")]
    df = spark.createDataFrame(rows, "f string, l string")
    got = [r[0] for r in df.select(derive_email(F.col("f"), F.col("l"), F.lit("example.com"))).collect()]
    assert got == ["joao.conceicao@example.com", "ana.souza@example.com", None, None]


def test_jvm_engine_payload_cases(spark):
    doc = b'{"a": 1}'
    broken = bytearray(_gz(doc))
    broken[-8] ^= 0xFF  # wrong CRC
    named = gzip.compress(doc)  # header with a modification time
    cases = [None, b"", _gz(b""), _gz(b"ab") + _gz(b"cd"), b"not gzip", _gz(doc)[:-3], bytes(broken),
             _gz(doc) + b"\x00\x00", _gz(doc) + b"junk", named, _gz(("x" * 900_000).encode())]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, p binary")
    got = [r.x for r in decompress_column(df, "p", out="x", engine="jvm").orderBy("i").collect()]
    assert got == [inflate_gzip(c) for c in cases]


@pytest.mark.parametrize("engine", ["jvm", "arrow", "python"])
def test_deflate_round_trips(spark, engine):
    from docshred.functions.gzip import deflate
    values = [None, b"", "ação".encode(), ("y" * 300_000).encode()]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    packed = [r.z for r in df.select("i", deflate(F.col("v"), engine, spark).alias("z")).orderBy("i").collect()]
    assert packed[0] is None
    assert [inflate_gzip(z) for z in packed[1:]] == values[1:]
    assert all(z[4:8] == b"\x00\x00\x00\x00" for z in packed[1:])  # zero header time


def test_jvm_nfc_agrees_with_python(spark):
    from docshred.functions.text import nfc
    texts = [None, "", "Conceição", unicodedata.normalize("NFD", "Conceição Ângela"), "Å",
             "각", "ȩ́", "Ἀθῆναι", "ﬁ", "  tab\tname "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    jvm = [r.n for r in df.select("i", nfc(F.col("t"), spark).alias("n")).orderBy("i").collect()]
    arrow = [r.n for r in df.select("i", nfc(F.col("t")).alias("n")).orderBy("i").collect()]
    want = [None if t is None else unicodedata.normalize("NFC", t) for t in texts]
    assert jvm == arrow == want
