"""Incremental and merging loads of the order tables from the envelope table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.orders import ORDER_TABLES
from docshred.plans.common import ENVELOPES
from docshred.session import fresh_path
from docshred.sources.envelopes import scan_envelopes, table_path
from docshred.sources.tables import row_counts
from docshred.streaming.incremental import IncrementalLoader, cut_points
from docshred.streaming.upsert import OrderVersionStore


def incremental_envelope_load(spark: SparkSession, base: str, files_per_batch: int | None = None,
                              state_dir: str | None = None) -> DataFrame:
    """Load the envelope files that ``state_dir`` doesn't hold yet, then report the row count of
    each committed table.  Called again with the same ``state_dir``, it adds only new files."""
    loader = IncrementalLoader(spark, state_dir or fresh_path(spark, "incremental_load"))
    loader.run(table_path(base, ENVELOPES), files_per_batch)
    for spec in ORDER_TABLES:
        loader.table(spec.name, spec.schema).createOrReplaceTempView(f"incremental_{spec.name}")
    return row_counts(spark, [(s.name, f"incremental_{s.name}") for s in ORDER_TABLES])


def upsert_latest_order_versions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge the envelope table into versioned order tables in two batches split by
    extraction time, the newer batch first (so the older one must leave newer versions in
    place), and return each order's current version."""
    env = scan_envelopes(spark, table_path(base, ENVELOPES))
    store = OrderVersionStore(spark, root or fresh_path(spark, "order_versions"))
    cuts = cut_points(env, 2)
    if cuts:
        newer = env.filter(F.col("extracted_at") >= F.lit(cuts[0]))
        older = env.filter(F.col("extracted_at") < F.lit(cuts[0]))
        for batch in (newer, older):
            store.merge(batch)
    else:
        store.merge(env)
    return store.current_versions()
