"""Tables cut from undeclared documents: nothing is lost, and documents can be put together again."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from docshred.operators.relational import load_tables
from docshred.plans import versions
from docshred.session import fresh_path

TEXTS = {
    1: '{"id": 7, "Id": "seven", "a.b": true, "items": [{"n": 1, "tags": ["x", null, "y"]}, null, {"n": 2.50, "tags": []}]}',
    2: '{"id": 12345678901234567890123, "a": {"c": 1e400}, "items": [5, [6, [7]]], "none": null, "row_number": "own"}',
    3: '{"": {"": 1}, "odd": "\\ud800", "mixed": [1, "1", false], "nulls": [null, null], "empty": {}}',
    4: "{}",
}


def test_every_value_keeps_its_place_and_digits(spark):
    root = fresh_path(spark, "relational")
    documents = spark.createDataFrame(list(TEXTS.items()), "key long, text string")
    report = {(r.table_name, r.column_name): r for r in load_tables(documents, root, "key").collect()}
    assert {k: (r.column_type, r.row_count, r.filled) for k, r in report.items()} == {
        ("document", "id"): ("integer", 4, 2), ("document", "Id"): ("string", 4, 1), ("document", "a.b"): ("boolean", 4, 1),
        ("document", "a.c"): ("decimal", 4, 1), ("document", "row_number"): ("string", 4, 1), ("document", "."): ("integer", 4, 1),
        ("document", "odd"): ("string", 4, 1), ("items[]", "items[]"): ("integer", 5, 1), ("items[]", "items[].n"): ("decimal", 5, 2),
        ("items[].tags[]", "items[].tags[]"): ("string", 3, 2), ("items[][]", "items[][]"): ("integer", 2, 1),
        ("items[][][]", "items[][][]"): ("integer", 1, 1), ("mixed[]", "mixed[]"): ("string", 3, 3)}

    def cells(table, column):
        r = report[table, column]
        rows = spark.read.parquet(f"{root}/{r.stored_table}").select("document_key", "row_number", "parent_row", "place", r.stored_as)
        return {(r[0], r[3]) if table != "document" else r[0]: r[4] for r in rows.collect() if r[4] is not None}

    assert cells("document", "id") == {1: 7, 2: 12345678901234567890123}
    assert cells("document", "a.c") == {2: "1e400"} and cells("document", "odd") == {3: "?"}
    assert cells("items[]", "items[].n") == {(1, 0): Decimal(1), (1, 2): Decimal("2.5")}
    assert cells("items[].tags[]", "items[].tags[]") == {(1, 0): "x", (1, 2): "y"}
    assert cells("mixed[]", "mixed[]") == {(3, 0): "1", (3, 1): "1", (3, 2): "false"}
    tags, items = (spark.read.parquet(f"{root}/{report[t, c].stored_table}") for t, c in
                   [("items[].tags[]", "items[].tags[]"), ("items[]", "items[].n")])
    held = tags.alias("t").join(items.alias("i"), (tags.document_key == items.document_key) & (tags.parent_row == items.row_number))
    assert {r[0] for r in held.select("i.place").collect()} == {0} and held.count() == 3


def test_no_documents(spark):
    assert load_tables(spark.createDataFrame([], "key long, text string"), fresh_path(spark, "relational"), "key").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_nothing_is_lost(spark, request, folder):
    base, root = request.getfixturevalue(folder), fresh_path(spark, "undeclared")
    simple = Counter()
    for r in versions.infer_document_schema(spark, base).collect():
        if r.json_type in ("string", "integer", "decimal", "boolean"):
            simple[r.path] += r.occurrences
    report = versions.load_undeclared_documents(spark, base, root).collect()
    assert {r.column_name: r.filled for r in report} == simple and len(report) == len(simple) > 20

    texts = {r.order_id: json.loads(r.text, parse_float=Decimal) for r in versions.current_texts(spark, base).collect()}
    stored = spark.read.parquet(f"{root}/columns").filter("column_name = 'order_items[].item_name'").first()
    got = {(r[0], r[1]): r[2] for r in spark.read.parquet(f"{root}/{stored.stored_table}").select("document_key", "place", stored.stored_as).collect()}
    assert got == {(i, n): (item or {}).get("item_name") for i, d in texts.items() if isinstance(d.get("order_items"), list)
                   for n, item in enumerate(d["order_items"])}
