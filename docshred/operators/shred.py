"""Declarative flattening of nested documents into relational tables.

A :class:`TableSpec` names a table, its columns (each a path into the document, into the
unnested array element, into the envelope row, or the element's position) and at most one
array to unnest, inner or outer.  :func:`shred` turns a spec into one ``select`` over a
parsed document column, so new document shapes need a new spec, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshred.functions.text import strict_date, strict_timestamp

SOURCES = ("document", "element", "envelope", "position")


@dataclass(frozen=True)
class ColumnSpec:
    """One output column.

    ``path`` is dotted; it is relative to the document (``source='document'``), to the
    unnested element (``'element'``; empty for the element itself) or names an envelope
    column (``'envelope'``).  ``'position'`` is the element's index from 0.  ``type`` is a
    Spark SQL type; ``format`` makes a text value be parsed strictly as a date or timestamp.
    """

    path: str
    name: str
    type: str
    source: str = "document"
    format: str | None = None

    def __post_init__(self):
        if self.source not in SOURCES:
            raise ValueError(f"source must be one of {SOURCES}")


@dataclass(frozen=True)
class TableSpec:
    """A relational table cut from documents."""

    name: str
    columns: tuple[ColumnSpec, ...]
    unnest: str | None = None
    outer: bool = False
    properties: dict = field(default_factory=lambda: {"format-version": "2"})

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type.upper()}" for c in self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson({"type": "struct", "fields": [
            {"name": c.name, "type": _json_type(c.type), "nullable": True, "metadata": {}}
            for c in self.columns]})


def _json_type(type_name: str):
    t = type_name.strip().lower()
    simple = {"int": "integer", "integer": "integer", "bigint": "long", "long": "long",
              "smallint": "short", "short": "short", "tinyint": "byte", "string": "string",
              "date": "date", "timestamp": "timestamp", "boolean": "boolean",
              "double": "double", "float": "float", "binary": "binary"}
    if t in simple:
        return simple[t]
    if t.startswith("decimal"):
        return t.replace(" ", "")
    raise ValueError(f"unsupported column type {type_name!r}")


def path_of(col: Column, path: str) -> Column:
    """Field ``a.b.c`` of a struct column, tolerant of dots only as separators."""
    for part in [p for p in path.split(".") if p]:
        col = col.getField(part)
    return col


def _convert(value: Column, spec: ColumnSpec) -> Column:
    t = spec.type.strip().lower()
    if spec.format and t == "timestamp":
        return strict_timestamp(value.cast("string"), spec.format)
    if spec.format and t == "date":
        return strict_date(value.cast("string"), spec.format)
    return value.try_cast(spec.type)


def shred(docs: DataFrame, spec: TableSpec, doc_col: str = "doc") -> DataFrame:
    """Flatten ``docs`` by ``spec``: one row per document, or per element of the unnested
    array.  An inner unnest drops documents whose array is missing, null or empty; an outer
    one keeps them as one row with null element columns.  A null element gives one row."""
    doc = F.col(doc_col)
    first = []
    for i, c in enumerate(spec.columns):
        if c.source == "document":
            first.append(path_of(doc, c.path).alias(f"_s{i}"))
        elif c.source == "envelope":
            first.append(F.col(c.path).alias(f"_s{i}"))
    needs_pos = any(c.source == "position" for c in spec.columns)
    if spec.unnest:
        arr = path_of(doc, spec.unnest)
        if needs_pos:
            gen = (F.posexplode_outer(arr) if spec.outer else F.posexplode(arr)).alias("_pos", "_elem")
        else:
            gen = (F.explode_outer(arr) if spec.outer else F.explode(arr)).alias("_elem")
        base = docs.select(*first, gen)
    elif any(c.source in ("element", "position") for c in spec.columns):
        raise ValueError(f"table {spec.name!r} has element columns but no unnest path")
    else:
        base = docs.select(*first)
    out = []
    for i, c in enumerate(spec.columns):
        if c.source in ("document", "envelope"):
            v = F.col(f"_s{i}")
        elif c.source == "element":
            v = path_of(F.col("_elem"), c.path) if c.path else F.col("_elem")
        else:
            v = F.col("_pos")
        out.append(_convert(v, c).alias(c.name))
    return base.select(*out)


def document_schema_for(specs: list[TableSpec], full: T.StructType) -> T.StructType:
    """The part of ``full`` that ``specs`` read: parse only these fields for these tables."""
    paths = set()
    for spec in specs:
        for c in spec.columns:
            if c.source == "document":
                paths.add(c.path)
            elif c.source == "element":
                paths.add(f"{spec.unnest}.{c.path}" if c.path else spec.unnest)
        if spec.unnest:
            paths.add(spec.unnest)
    return prune_schema(full, sorted(paths))


def prune_schema(schema: T.StructType, paths: list[str]) -> T.StructType:
    """Keep only the fields on ``paths`` (dotted; arrays are stepped through)."""
    tree: dict = {}
    for p in paths:
        node = tree
        for part in p.split("."):
            node = node.setdefault(part, {})

    def keep(dt: T.DataType, node: dict) -> T.DataType:
        if not node:
            return dt
        if isinstance(dt, T.ArrayType):
            return T.ArrayType(keep(dt.elementType, node), dt.containsNull)
        if isinstance(dt, T.StructType):
            fields = [T.StructField(f.name, keep(f.dataType, node[f.name]), f.nullable)
                      for f in dt.fields if f.name in node]
            return T.StructType(fields)
        return dt

    return keep(schema, tree)
