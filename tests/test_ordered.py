"""Per-key ordered operators on a hot key: one key holds a third of the rows across many
day buckets; results must equal a plain sort-and-scan over each key."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from docshred.operators.money import allocate_total
from docshred.operators.ordered import previous_in_order, running_totals


def _rows():
    rng = random.Random(11)
    rows, oid = [], 0
    for key in range(60):
        n = 1200 if key == 0 else rng.randint(1, 40)  # key 0 holds about a third of the rows
        for _ in range(n):
            oid += 1
            t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 90))
            value = None if rng.random() < 0.05 else Decimal(rng.randint(0, 50_000)) / 100
            rows.append((key, oid, t, value))
    return rows


def test_previous_and_running_match_a_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, oid long, ts timestamp, v decimal(15,2)").repartition(8)
    day = F.to_date("ts")
    prev = previous_in_order(df, "k", day, ["ts", "oid"], ["oid"]).select("oid", "previous_oid").collect()
    run = running_totals(df, "k", day, ["ts", "oid"], "v", total="total", number="n") \
        .select("oid", "total", "n").collect()
    pdf = pd.DataFrame(rows, columns=["k", "oid", "ts", "v"]).sort_values(["k", "ts", "oid"])
    want_prev, want_run = {}, {}
    for _, g in pdf.groupby("k"):
        last, total = None, Decimal(0)
        for i, r in enumerate(g.itertuples(), start=1):
            want_prev[r.oid] = last
            last = r.oid
            total += r.v if r.v is not None and not pd.isna(r.v) else 0
            want_run[r.oid] = (total, i)
    assert {r.oid: r.previous_oid for r in prev} == want_prev
    assert {r.oid: (r.total, r.n) for r in run} == want_run


def test_allocation_on_a_hot_group(spark):
    rows = [(0, i, Decimal("12345.67"), Decimal(1 + i % 7)) for i in range(5000)]
    rows += [(g, i, Decimal("10.00"), Decimal(1)) for g in range(1, 50) for i in range(3)]
    df = spark.createDataFrame(rows, "g int, i int, t decimal(15,2), w decimal(15,2)").repartition(8)
    out = allocate_total(df, "g", "t", "w", ["i"])
    sums = {r.g: r.s for r in out.groupBy("g").agg(F.sum("share").alias("s")).collect()}
    assert sums[0] == Decimal("12345.67")
    assert all(sums[g] == Decimal("10.00") for g in range(1, 50))
    last = out.filter("g = 0 AND i = 4999").first().share
    others = out.filter("g = 0 AND i < 4999").agg(F.sum("share")).first()[0]
    assert last + others == Decimal("12345.67")
