"""Incremental loads survive a stop inside a batch; merges keep each order's newest
version whatever the batch order."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from compare import diff, spark_rows
from docshred.orders import ORDER_TABLES
from docshred.plans import payloads
from docshred.session import fresh_path
from docshred.sources.envelopes import scan_envelopes, table_path
from docshred.streaming import incremental
from docshred.streaming.envelopes import shred_batch_writer
from docshred.streaming.incremental import IncrementalLoader, cut_points
from docshred.streaming.upsert import OrderVersionStore

EXTRACTS = {"order": payloads.extract_order_table, "client": payloads.extract_client_table,
            "order_items": payloads.extract_order_item_table,
            "payment": payloads.extract_payment_table}


def test_stops_and_late_rows_lose_and_repeat_nothing(spark, odd, tmp_path, monkeypatch):
    env = scan_envelopes(spark, table_path(odd, "order_envelopes"))
    part = F.pmod(F.xxhash64("order_id", "extracted_at", "client_id"), F.lit(3))  # rows of one time in several files
    source, state = f"{tmp_path}/source", f"{tmp_path}/state"
    arrive = lambda n: env.filter(part == n).coalesce(1).write.mode("append").parquet(source)
    arrive(0)
    assert IncrementalLoader(spark, state).run(source) == 0
    arrive(1)

    def stopping(tables_dir, specs):
        def write(batch, batch_id):
            shred_batch_writer(tables_dir, specs[:2])(batch, batch_id)
            raise RuntimeError("stopped inside the batch")
        return write

    with monkeypatch.context() as m:
        m.setattr(incremental, "shred_batch_writer", stopping)
        with pytest.raises(Exception):
            IncrementalLoader(spark, state).run(source)
    assert IncrementalLoader(spark, state).last_commit() == 0
    arrive(2)
    loader = IncrementalLoader(spark, state)
    assert loader.run(source, files_per_batch=1) == 2
    assert loader.run(source) == 2
    for spec in ORDER_TABLES:
        got = spark_rows(loader.table(spec.name, spec.schema))
        want = spark_rows(EXTRACTS[spec.name](spark, odd))
        assert got == want, (spec.name, diff(got, want))


def _expected_versions(base):
    out = Counter()
    for e in brute.current_documents(brute.decoded_envelopes(base)):
        d = e["doc"]
        items = d.get("order_items")
        out[(e["order_id"], e["extracted_at"].replace(tzinfo=None), brute.as_int(d.get("order_id")),
             brute.as_time(d.get("order_date")), brute.as_money(d.get("order_price")),
             len(items) if isinstance(items, list) else 0)] += 1
    return out


def test_merge_keeps_newest_version_in_any_order(spark, odd):
    env = scan_envelopes(spark, table_path(odd, "order_envelopes"))
    cut = cut_points(env, 2)[0]
    newer = env.filter(F.col("extracted_at") >= F.lit(cut))
    older = env.filter(F.col("extracted_at") < F.lit(cut))
    a = OrderVersionStore(spark, fresh_path(spark, "versions_a"))
    for batch in (older, newer):
        a.merge(batch)
    b = OrderVersionStore(spark, fresh_path(spark, "versions_b"))
    for batch in (newer, older, newer):
        b.merge(batch)
    got_a, got_b = spark_rows(a.current_versions()), spark_rows(b.current_versions())
    assert got_a == got_b, diff(got_a, got_b)
    want = _expected_versions(odd)
    assert got_a == want, diff(got_a, want)
    # Item rows of the store are exactly the items of the current versions.
    assert b.table("order_items").count() == sum(k[-1] for k in want.elements())
