"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("shop_orders", "order_lines", "payment_plans", "people", "mail_domains",
          "order_envelopes")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def duckdb_rows(base: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def diff(got: Counter, want: Counter, n: int = 3):
    return list((got - want).items())[:n], list((want - got).items())[:n]
