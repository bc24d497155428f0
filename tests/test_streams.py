"""Streaming jobs: final results against SQL over the whole table, against the batch
extracts, and across a restart from the checkpoint."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows, spark_rows
from docshred.orders import ENVELOPE_SCHEMA
from docshred.plans import documents, payloads, streams
from docshred.session import fresh_path
from docshred.sources.envelopes import scan_envelopes, table_path
from docshred.streaming.incremental import cut_points


@pytest.mark.parametrize("query,sql", [
    (streams.stream_late_envelopes, streams.STREAM_LATE_ENVELOPES_SQL),
    (streams.stream_hourly_order_counts, streams.STREAM_HOURLY_ORDER_COUNTS_SQL),
    (streams.stream_dedupe_envelopes, streams.STREAM_DEDUPE_ENVELOPES_SQL),
])
def test_stream_matches_sql(spark, odd, query, sql):
    got = spark_rows(query(spark, odd))
    want = duckdb_rows(odd, sql)
    assert got == want, diff(got, want)


@pytest.fixture(scope="module")
def arriving(spark, odd):
    """Two folders of tables: the first third of the envelopes by extraction time, and all of them in three files."""
    env = scan_envelopes(spark, table_path(odd, "order_envelopes"))
    base = fresh_path(spark, "arriving")
    cuts = cut_points(env, 3)
    at = F.col("extracted_at")

    def add(low, high):
        rows = env.filter((at >= F.lit(low) if low else F.lit(True)) & (at < F.lit(high) if high else F.lit(True)))
        rows.coalesce(1).write.mode("append").parquet(table_path(base, "order_envelopes"))
    return base, [lambda a=a, b=b: add(a, b) for a, b in zip([None, *cuts], [*cuts, None])]


def test_streams_over_several_files_with_restarts(spark, odd, arriving):
    base, files = arriving
    jobs = {streams.stream_late_envelopes: streams.STREAM_LATE_ENVELOPES_SQL,
            streams.stream_hourly_order_counts: streams.STREAM_HOURLY_ORDER_COUNTS_SQL,
            streams.stream_dedupe_envelopes: streams.STREAM_DEDUPE_ENVELOPES_SQL,
            streams.stream_running_revenue_by_method: None, streams.stream_envelopes_to_tables: None}
    work = {job: fresh_path(spark, "several_files") for job in jobs}
    for add in files:  # every job starts anew from its checkpoint after each file
        add()
        found = {job: job(spark, base, work[job]) for job in jobs}
    for job, sql in jobs.items():
        got = spark_rows(found[job])
        want = duckdb_rows(odd, sql) if sql else spark_rows(job(spark, odd))
        assert got == want, (job.__name__, diff(got, want))


def test_an_order_from_the_future_drops_no_row(spark):
    base, work = fresh_path(spark, "future"), fresh_path(spark, "future_counts")
    # Made-up rows: one order time far ahead, then an ordinary one.
    for i, day in enumerate(["2099-01-01", "2020-01-01"]):
        row = (i, f"{day} 10:30:00", 1.0, 1, None, dt.datetime(2020, 1, 1, 11))
        spark.createDataFrame([row], ENVELOPE_SCHEMA).write.mode("append").parquet(table_path(base, "order_envelopes"))
        hours = streams.stream_hourly_order_counts(spark, base, work)
    assert sorted(r.hour.year for r in hours.collect()) == [2020, 2099]


def test_restart_adds_nothing(spark, odd):
    work = fresh_path(spark, "restart")
    first = streams.stream_dedupe_envelopes(spark, odd, work).count()
    again = streams.stream_dedupe_envelopes(spark, odd, work).count()
    assert first == again > 0


def test_streamed_tables_equal_extracts(spark, odd):
    counts = {r.table_name: r.row_count for r in streams.stream_envelopes_to_tables(spark, odd).collect()}
    assert counts["order"] == payloads.extract_order_table(spark, odd).count()
    assert counts["client"] == payloads.extract_client_table(spark, odd).count()
    assert counts["order_items"] == payloads.extract_order_item_table(spark, odd).count()
    assert counts["payment"] == payloads.extract_payment_table(spark, odd).count()


def test_running_revenue_equals_current_documents(spark, odd):
    got = spark_rows(streams.stream_running_revenue_by_method(spark, odd))
    monthly = documents.monthly_revenue_by_method(spark, odd)
    want = spark_rows(monthly.groupBy("method").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(25,2)").alias("revenue")))
    assert got == want, diff(got, want)
