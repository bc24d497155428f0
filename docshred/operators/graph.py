"""Connected components over DataFrames, in a number of rounds that grows with the logarithm of
the longest chain.

Edges are rewritten until every node points at the smallest node of its component.  In each
round a node first hands its larger neighbours its smallest neighbour (large star), then its
smaller neighbours the smallest of them (small star).  The number of edges never grows, minima
are combined before each shuffle, and a node with a large share of all edges is split by
adaptive skew joins.  Every round is written to the session's checkpoint folder, so lineage stays
short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshred.session import stage


def _settled(edges: DataFrame) -> bool:
    """Whether every node has either one edge to a smaller node or only edges to larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 0 AND up + down > 1").count() == 0


def linked_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges`` that has a link to another node:
    component is the smallest node reachable.  Null ends link nothing."""
    now = stage(edges.filter(F.col(a) != F.col(b))
                .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    while not _settled(now):
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stage(small.union(least).distinct(), "edges")
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def connected_components(links: DataFrame, record: str = "record", key: str = "key") -> DataFrame:
    """``(record, component)``: component is the smallest record id reachable through shared keys.
    ``links`` holds (record, key) pairs; records without keys are absent."""
    pairs = links.select(F.col(record).alias("r"), F.col(key).alias("k")).distinct()
    first = pairs.groupBy("k").agg(F.min("r").alias("first"))
    found = linked_components(pairs.join(first, "k"), "r", "first")
    return (pairs.select("r").distinct().join(found, F.col("r") == F.col("node"), "left")
            .select(F.col("r").alias(record), F.coalesce("component", "r").alias("component")))
