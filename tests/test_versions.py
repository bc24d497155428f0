"""Document structure, change logs and restated revenue against plain Python versions."""

import datetime as dt
import gzip
import json
from collections import Counter, defaultdict
from decimal import Decimal

import brute
import pytest
from pyspark.sql import types as T

from docshred.orders import ENVELOPE_SCHEMA, ORDER_DOCUMENT_SCHEMA
from docshred.plans import versions


def write_envelopes(spark, folder, rows):
    """Made-up envelopes of (order_id, text, extracted_at)."""
    rows = [(i, "", 0.0, 0, bytearray(gzip.compress(text.encode())), at) for i, text, at in rows]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{folder}/order_envelopes.parquet")
    return str(folder)


class Number(str):
    """A JSON number with fraction or exponent, as written."""


def paths(value, path=""):
    inner = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else [(path + "[]", v) for v in value]
    for p, v in inner:
        kind = ("decimal" if isinstance(v, Number) else "string" if isinstance(v, str) else "boolean" if isinstance(v, bool)
                else "integer" if isinstance(v, int) else "null" if v is None else "object" if isinstance(v, dict) else "array")
        yield p, kind
        if isinstance(v, (dict, list)):
            yield from paths(v, p)


def test_structure_of_all_current_documents(spark, sf001):
    documents, occurrences = Counter(), Counter()
    for env in brute.current_documents(brute.decoded_envelopes(sf001)):
        found = Counter(paths(json.loads(env["text"], parse_float=Number)))
        occurrences.update(found)
        documents.update(found.keys())
    got = versions.infer_document_schema(spark, sf001).collect()
    assert {(r.path, r.json_type): (r.documents, r.occurrences) for r in got} == {k: (documents[k], n) for k, n in occurrences.items()}
    assert len(got) == len(occurrences) > 30


def test_structure_at_any_depth(spark, tmp_path):
    deep = "[" * 300 + "1" + "]" * 300
    text = '{"a":[[1,2.0,1e2,[]],{"b.c":[null,true]}],"A":{"":{"x":12345678901234567890123}},"deep":' + deep + ',"k":1,"k":"last"}'
    base = write_envelopes(spark, tmp_path, [(1, text, dt.datetime(2020, 1, 1)), (2, "[1]", dt.datetime(2020, 1, 1))])
    got = {(r.path, r.json_type): r.occurrences for r in versions.infer_document_schema(spark, base).collect()}
    deeper = {k: n for k, n in got.items() if k[0].startswith("deep")}
    assert len(deeper) == 301 and deeper["deep" + "[]" * 300, "integer"] == 1
    assert {k: n for k, n in got.items() if k not in deeper} == {
        ("a", "array"): 1, ("a[]", "array"): 1, ("a[]", "object"): 1, ("a[][]", "integer"): 1, ("a[][]", "decimal"): 2,
        ("a[][]", "array"): 1, ("a[].b.c", "array"): 1, ("a[].b.c[]", "null"): 1, ("a[].b.c[]", "boolean"): 1,
        ("A", "object"): 1, ("A.", "object"): 1, ("A..x", "integer"): 1, ("k", "string"): 1}


def fields(value, schema, path=""):
    """Path to text of every non-null simple field that the schema declares."""
    if isinstance(schema, T.StructType):
        found = {}
        for f in schema.fields if isinstance(value, dict) else []:
            found |= fields(value.get(f.name), f.dataType, f"{path}.{f.name}" if path else f.name)
        return found
    if isinstance(schema, T.ArrayType):
        parts = [fields(v, schema.elementType, f"{path}[{i}]") for i, v in enumerate(value if isinstance(value, list) else [])]
        return {k: v for part in parts for k, v in part.items()}
    read = {T.IntegerType: brute.as_int, T.StringType: brute.as_str, T.DecimalType: brute.as_money}[type(schema)](value)
    return {} if read is None else {path: str(read)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changes_turn_the_first_version_into_the_current_one(spark, request, folder):
    base = request.getfixturevalue(folder)
    known = defaultdict(dict)
    for env in brute.decoded_envelopes(base):
        if env["doc"] is not None:
            known[env["order_id"]][env["extracted_at"].replace(tzinfo=None)] = fields(env["doc"], ORDER_DOCUMENT_SCHEMA)
    changes = defaultdict(list)
    for r in versions.order_change_log(spark, base).collect():
        assert r.old_value != r.new_value
        changes[r.order_id].append(r)
    assert changes
    for order_id, docs in known.items():
        state = dict(docs[min(docs)])
        for r in sorted(changes.pop(order_id, []), key=lambda r: r.extracted_at):
            assert state.pop(r.path, None) == r.old_value and r.extracted_at in docs
            if r.new_value is not None:
                state[r.path] = r.new_value
        assert state == docs[max(docs)]
    assert not changes


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restated_revenue_equals_a_count_at_every_closing(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = [e for e in brute.decoded_envelopes(base) if e["doc"] is not None]
    months = sorted({e["extracted_at"].strftime("%Y-%m") for e in docs})
    want, last = {}, defaultdict(lambda: (0, Decimal(0)))
    for month in months:
        figures = defaultdict(lambda: (0, Decimal(0)))
        for e in brute.current_documents([e for e in docs if e["extracted_at"].strftime("%Y-%m") <= month]):
            at = brute.as_time(e["doc"].get("order_date"))
            key = at and at.strftime("%Y-%m")
            figures[key] = figures[key][0] + 1, figures[key][1] + (brute.as_money(e["doc"].get("order_price")) or 0)
        for key in figures.keys() | last.keys():
            (n, total), (m, old) = figures[key], last[key]
            if (n, total) != (m, old):
                want[key, month] = n, total, n - m, total - old
        last = figures
    got = versions.revenue_restatements(spark, base).collect()
    assert {(r.order_month, r.closing_month): (r.orders, r.revenue, r.orders_change, r.revenue_change) for r in got} == want
    assert len(got) == len(want)
