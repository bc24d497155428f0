"""Differences between versions of nested documents, value by value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def document_values(doc: Column, schema: T.DataType, path: Column | None = None) -> Column:
    """An array with a ``struct(path, value)`` for every non-null simple field of a document, at any depth.

    Paths join keys with dots and give array places from 0 in brackets; values are text."""
    if isinstance(schema, T.StructType):
        inner = lambda f: F.lit(f.name) if path is None else F.concat(path, F.lit(f".{f.name}"))
        return F.concat(*[document_values(doc.getField(f.name), f.dataType, inner(f)) for f in schema.fields])
    if isinstance(schema, T.ArrayType):
        place = lambda i: F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))
        found = F.flatten(F.transform(doc, lambda x, i: document_values(x, schema.elementType, place(i))))
        return F.coalesce(found, F.array().cast("array<struct<path:string,value:string>>"))
    entry = F.struct(path.alias("path"), doc.cast("string").alias("value"))
    return F.filter(F.array(entry), lambda e: e.value.isNotNull())


def version_changes(versions: DataFrame, schema: T.StructType, key: str = "order_id",
                    version: str = "extracted_at", doc: str = "doc") -> DataFrame:
    """``key, version, path, old_value, new_value`` for every value that differs between a version and the
    one before, or that only one of them has.  Rows equal in ``key`` and ``version`` are copies.

    Each version's values are laid beside those of the version before by grouping on the path, so no
    document is compared whole and large documents spread over many tasks."""
    order = Window.partitionBy(key).orderBy(version)
    rows = (versions.dropDuplicates([key, version]).select(key, version, doc)
            .withColumn("_next", F.lead(version).over(order)).withColumn("_first", F.row_number().over(order) == 1))
    # A version is the new side at its own time and the old side at the next one's.
    sides = F.filter(F.array(F.struct(F.when(~F.col("_first"), F.col(version)).alias("at"), F.lit(True).alias("is_new")),
                             F.struct(F.col("_next").alias("at"), F.lit(False).alias("is_new"))), lambda s: s.at.isNotNull())
    values = (rows.select(key, sides.alias("_sides"), F.explode(document_values(F.col(doc), schema)).alias("_v"))
              .select(key, "_v.path", "_v.value", F.explode("_sides").alias("_side")))
    side = lambda new: F.max(F.when(F.col("_side.is_new") == new, F.col("value")))
    return (values.groupBy(key, F.col("_side.at").alias(version), "path")
            .agg(side(False).alias("old_value"), side(True).alias("new_value"))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))
