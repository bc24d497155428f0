"""Tables back to documents: nest child rows under their parent as ordered arrays, and pack
documents into GZIP envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshred.functions import gzip as gz


def nest_children(parent: DataFrame, child: DataFrame, key: str, name: str,
                  order_by: list[str], fields: list[Column]) -> DataFrame:
    """Add array column ``name`` to ``parent``: the ``fields`` structs of its ``child`` rows
    in ``order_by`` order, ``[]`` when it has none.

    Children are grouped by key before the join (one shuffle each side), and the array is
    sorted by struct ordering on the ``order_by`` prefix, so the result does not depend on
    partitioning.
    """
    keyed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    grouped = (child.groupBy(key)
               .agg(F.sort_array(F.collect_list(F.struct(keyed.alias("_k"),
                                                         F.struct(*fields).alias("_v"))))
                    .alias("_arr")))
    arr = F.transform(F.col("_arr"), lambda x: x.getField("_v"))
    out = parent.join(grouped, key, "left")
    return out.withColumn(name, F.coalesce(arr, F.array())).drop("_arr")


def nest_documents(parent: DataFrame, children: dict, key: str, doc: str = "doc",
                   fields: list[str] | None = None) -> DataFrame:
    """Build one nested document per ``parent`` row.

    ``children`` maps an array name to ``(child_df, order_by, child_fields)``; each becomes
    an ordered array (``[]`` when the parent has no children) beside the parent's
    ``fields`` (default: all but the key) in the struct column ``doc``.
    """
    out = parent
    for name, (child, order_by, child_fields) in children.items():
        out = nest_children(out, child, key, name, order_by, child_fields)
    keep = fields or [c for c in parent.columns if c != key]
    return out.select(key, F.struct(*keep, *children.keys()).alias(doc))


def pack_envelopes(docs: DataFrame, doc_col: str = "doc", keep: list[Column] | None = None,
                   engine: str = "auto") -> DataFrame:
    """Serialize each document as JSON (UTF-8, non-ASCII unescaped, null fields omitted),
    GZIP it, and return ``keep`` columns beside ``compressed_json``.

    The JSON bytes come out of a Generate, so the GZIP UDF reads a plain column however
    complex the expression that built the document.
    """
    keep = keep or []
    names = [f"_keep{i}" for i in range(len(keep))]
    text = docs.select(*[k.alias(n) for k, n in zip(keep, names)],
                       F.explode(F.array(F.encode(F.to_json(F.col(doc_col)), "UTF-8"))).alias("_json"))
    out_names = [docs.select(k).columns[0] for k in keep]
    return text.select(*[F.col(n).alias(o) for n, o in zip(names, out_names)],
                       gz.deflate(F.col("_json"), engine, docs.sparkSession).alias("compressed_json"))
