"""Relational tables from JSON documents that nobody declared: one table for the documents and one for each
nested list.

The documents are read twice.  The first pass adds up which values each table's columns hold and how wide
their numbers are; the second cuts the documents into rows.  Both walk a document in the same way, in Python,
since Spark's own JSON functions want a schema first.
"""

from __future__ import annotations

import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.session import fresh_path, stage

# Ship this module's functions to Python workers by value, so executors need only
# pyspark and pyarrow, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The table with one row per document.
DOCUMENTS = "document"
#: The folder that lists the columns of all tables.
COLUMNS = "columns"
#: Columns that every table has: the document's key, the row's number in its document, that of the row that
#: holds its list (none for documents), and its place in the list.
ROW_KEYS = ("document_key", "row_number", "parent_row", "place")
#: Columns in all tables together beyond which documents don't fit a relational form: their keys are data.
MAX_COLUMNS = 20_000
#: Columns found, or cells cut, that a task holds before it passes them on.
HELD = 200_000


class Whole(str):
    """A JSON number without fraction and exponent, as written."""


class Decimal(str):
    """Any other JSON number, as written."""


KINDS = {str: "string", Whole: "integer", Decimal: "decimal", bool: "boolean"}


class Column(NamedTuple):
    path: str
    kind: str  # string, integer, decimal or boolean
    stored_as: str
    sql_type: str


class Table(NamedTuple):
    stored_as: str
    columns: list[Column]


def _utf8(text: str) -> str:
    """The text with halves of surrogate pairs, which JSON can spell, replaced."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def document_rows(text: str) -> Iterator[tuple[str, int, int | None, int | None, dict[str, object]]]:
    """Table, row number, parent row, place and simple values by path, of each row that a JSON object gives.

    Paths join keys by dots, and ``[]`` marks the elements of a list.  An element that is a list itself gives a
    row without values, to which its own elements refer.  Of a repeated key the last value counts, also if
    it is spelled by another nesting (``{"a.b": 1, "a": {"b": 2}}``)."""
    lists = [(DOCUMENTS, None, [json.loads(text, parse_int=Whole, parse_float=Decimal)])]
    number = 0
    while lists:
        table, parent, elements = lists.pop()
        for place, element in enumerate(elements):
            values, left = {}, [(None if parent is None else table, element)]
            while left:
                path, value = left.pop()
                if isinstance(value, dict):
                    prefix = "" if path is None else f"{path}."
                    left.extend((prefix + _utf8(key), v) for key, v in reversed(value.items()))
                elif isinstance(value, list):
                    if value:
                        lists.append((f"{path}[]", number, value))
                elif value is not None:
                    values[path] = value
            yield table, number, parent, None if parent is None else place, values
            number += 1


def _digits(number: str) -> tuple[int, int]:
    """Digits that a decimal column needs before and after the point to hold a JSON number exactly."""
    whole, fraction, exponent = re.fullmatch(r"-?(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?", number).groups("")
    shift = int(exponent[:12] or 0)
    return max(len(whole) + shift, 0), max(len(fraction) - shift, 0)


def _find_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> pa.RecordBatch:
        rows = [(*key, *digits) for key, digits in seen.items()]
        return pa.RecordBatch.from_pylist([dict(zip(("table", "path", "kind", "before", "after"), r)) for r in rows],
                                          pa.schema([("table", pa.string()), ("path", pa.string()), ("kind", pa.string()),
                                                     ("before", pa.int64()), ("after", pa.int64())]))

    seen: dict[tuple, tuple[int, int]] = {}
    for batch in batches:
        for text in batch.column("text"):
            for table, _, _, _, values in document_rows(text.as_py()):
                seen.setdefault((table, None, None), (0, 0))
                for path, value in values.items():
                    key = table, path, KINDS[type(value)]
                    before, after = seen.get(key, (0, 0))
                    if isinstance(value, (Whole, Decimal)):
                        b, a = _digits(value)
                        before, after = max(before, b), max(after, a)
                    seen[key] = before, after
            if len(seen) > HELD:
                yield found()
                seen = {}
    yield found()


def _name(path: str, taken: set[str]) -> str:
    """A plain SQL name for a path, unlike all ``taken`` ones also when case doesn't count."""
    plain = re.sub(r"\W+", "_", path).strip("_").lower() or "value"
    name, n = plain, 2
    while name in taken:
        name, n = f"{plain}_{n}", n + 1
    taken.add(name)
    return name


def _sql_type(kinds: set[str], before: int, after: int) -> tuple[str, str]:
    """The JSON type of a column that holds values of ``kinds``, and the SQL type that keeps them exactly."""
    if kinds == {"boolean"}:
        return "boolean", "boolean"
    if not kinds <= {"integer", "decimal"}:
        return "string", "string"
    kind = "decimal" if "decimal" in kinds else "integer"
    if before + after > 38:
        return kind, "string"
    return kind, "bigint" if kind == "integer" and before <= 18 else f"decimal({max(before + after, 1)},{after})"


def infer_tables(documents: DataFrame, col: str = "text") -> dict[str, Table]:
    """The tables that JSON objects in ``col`` give, each with its columns.

    A column exists where some row has a string, number or boolean; nulls alone make none.  Values of one type
    keep it, integers among decimals become decimals, and any other mixture is text."""
    found = stage(documents.select(F.col(col).alias("text"))
                  .mapInArrow(_find_columns, "table string, path string, kind string, before long, after long")
                  .groupBy("table", "path", "kind").agg(F.max("before").alias("before"), F.max("after").alias("after")),
                  "columns_found")
    rows = found.orderBy("table", "path").limit(MAX_COLUMNS + 1).collect()
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"the documents have over {MAX_COLUMNS} columns; their keys seem to be data")
    found_in = defaultdict(lambda: defaultdict(list))
    for r in rows:
        found_in[r.table][r.path].append(r)
    tables, table_names = {}, {COLUMNS}
    for table in sorted(found_in, key=lambda t: (t != DOCUMENTS, t)):
        columns, taken = [], set(ROW_KEYS)
        for path in sorted(found_in[table].keys() - {None}):
            same = found_in[table][path]
            kind, sql_type = _sql_type({r.kind for r in same}, max(r.before for r in same), max(r.after for r in same))
            inner = path if table == DOCUMENTS else path.removeprefix(table)
            columns.append(Column(path, kind, _name(inner, taken), sql_type))
        tables[table] = Table(_name(table, table_names), columns)
    return tables


def load_tables(documents: DataFrame, root: str, key: str, col: str = "text") -> DataFrame:
    """Write the JSON objects in ``col`` as relational tables under ``root``, one Parquet folder each, and
    return one row per column: ``table_name, column_name, column_type, row_count, filled``, with
    ``stored_table`` and ``stored_as``, its names there.  This list is kept in the folder ``columns``.

    ``key`` identifies a document.  Every table starts with :data:`ROW_KEYS`, so a list's row joins the row that
    holds the list on ``document_key`` and ``parent_row = row_number``.  Numbers are kept exactly; those too
    wide for any decimal type stay text.  Lists without elements give no table, and no documents give no rows."""
    spark = documents.sparkSession
    tables = infer_tables(documents, col)
    numbers = {table: i for i, table in enumerate(tables)}
    slots = {table: {c.path: i for i, c in enumerate(t.columns)} for table, t in tables.items()}
    key_type = documents.schema[key].dataType

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys, arrow_key), *[pa.array(c, t) for c, t in zip(zip(*rows), types)]],
                                              names=["document_key", "row_number", "parent_row", "place", "cells", "table_number"])

        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int32()]
        keys, rows, cells_held = [], [], 0
        for batch in batches:
            arrow_key = batch.schema.field("document_key").type
            for document, text in zip(batch.column("document_key").to_pylist(), batch.column("text")):
                for table, number, parent, place, values in document_rows(text.as_py()):
                    cells = [None] * len(slots[table])
                    for path, value in values.items():
                        cells[slots[table][path]] = str(value).lower() if isinstance(value, bool) else _utf8(value)
                    keys.append(document)
                    rows.append((number, parent, place, cells, numbers[table]))
                    cells_held += len(cells) + len(ROW_KEYS)
                    if cells_held >= HELD:
                        yield held()
                        keys, rows, cells_held = [], [], 0
        if rows:
            yield held()

    staged = fresh_path(spark, "undeclared_rows")
    (documents.select(F.col(key).alias("document_key"), F.col(col).alias("text"))
     .mapInArrow(cut, f"document_key {key_type.simpleString()}, row_number long, parent_row long, place long, "
                      "cells array<string>, table_number int")
     .write.partitionBy("table_number").parquet(staged))
    result = spark.createDataFrame([], REPORT)
    for name, table in tables.items():
        path = f"{root}/{table.stored_as}"
        rows = spark.read.parquet(f"{staged}/table_number={numbers[name]}")
        cells = [F.get("cells", F.lit(i)).cast(c.sql_type).alias(c.stored_as) for i, c in enumerate(table.columns)]
        rows.select(*ROW_KEYS, *cells).write.parquet(path)
        if table.columns:
            result = result.unionByName(_report(spark.read.parquet(path), name, table))
    result.write.parquet(f"{root}/{COLUMNS}")
    return spark.read.parquet(f"{root}/{COLUMNS}")


REPORT = ("table_name string, column_name string, column_type string, row_count long, filled long, "
          "stored_table string, stored_as string")


def _report(rows: DataFrame, name: str, table: Table) -> DataFrame:
    """Rows and filled cells of a written table, one row per column."""
    columns = F.array(*[F.struct(F.lit(c.path).alias("column_name"), F.lit(c.kind).alias("column_type"),
                                 F.count(c.stored_as).alias("filled"), F.lit(c.stored_as).alias("stored_as")) for c in table.columns])
    return (rows.agg(F.count(F.lit(1)).alias("row_count"), columns.alias("columns"))
            .select(F.lit(name).alias("table_name"), "row_count", F.lit(table.stored_as).alias("stored_table"), F.inline("columns")))
