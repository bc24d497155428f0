"""Plain-Python statements of the document rules, used by the tests as a second,
independent implementation: Python's gzip and json modules instead of Spark's functions."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import re
import zlib
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

CENT = Decimal("0.01")
PLAIN_DECIMAL = re.compile(r"-?(\d+(\.\d*)?|\.\d+)")
TIME_RE = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
DATE_RE = re.compile(r"\d{4}-\d{2}-\d{2}")


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def inflate(data):
    """The gzip module's reading of a payload; None when it fails."""
    if data is None or len(data) == 0:
        return None
    try:
        out = gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None
    return out


def parse(text):
    try:
        obj = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -2**31 <= v < 2**31 else None


def as_str(v):
    return v if isinstance(v, str) else None


def as_money(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, float):
        d = Decimal(repr(v))
    elif isinstance(v, str) and PLAIN_DECIMAL.fullmatch(v):
        try:
            d = Decimal(v)
        except InvalidOperation:
            return None
    else:
        return None
    q = d.quantize(CENT, rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 13 else None


def as_time(v):
    if not isinstance(v, str) or not TIME_RE.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def as_date(v):
    if not isinstance(v, str) or not DATE_RE.fullmatch(v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%d").date()
    except ValueError:
        return None


def get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def decoded_envelopes(base: str) -> list[dict]:
    """Every envelope with ``inflated``, ``text`` and ``doc`` (None unless an object)."""
    out = []
    for r in rows(base, "order_envelopes"):
        raw = inflate(r["compressed_json"])
        text = None if raw is None else raw.decode("utf-8", "replace")
        doc = None if text is None else parse(text)
        out.append({**r, "inflated": raw, "text": text, "doc": doc})
    return out


def order_rows(envs):
    return [(as_int(get(e["doc"], "order_id")), as_time(get(e["doc"], "order_date")),
             as_money(get(e["doc"], "order_price"))) for e in envs if e["inflated"] is not None]


def client_rows(envs):
    out = []
    for e in envs:
        if e["inflated"] is None:
            continue
        d = e["doc"]
        out.append((as_int(get(d, "order_id")), as_int(get(d, "client", "id")),
                    *[as_str(get(d, "client", k)) for k in
                      ("first_name", "last_name", "cpf", "rg", "email")],
                    as_date(get(d, "client", "birth_date"))))
    return out


def item_rows(envs):
    out = []
    for e in envs:
        d = e["doc"]
        if e["inflated"] is None or d is None:
            continue
        items = d.get("order_items")
        if not isinstance(items, list):
            continue
        for it in items:
            out.append((as_int(d.get("order_id")), as_int(get(it, "id")),
                        as_str(get(it, "item_name")), as_money(get(it, "item_price")),
                        as_str(get(it, "item_description"))))
    return out


def payment_rows(envs):
    out = []
    for e in envs:
        if e["inflated"] is None:
            continue
        d = e["doc"]
        head = (as_int(get(d, "order_id")), as_int(get(d, "payment", "id")),
                as_str(get(d, "payment", "method")), as_money(get(d, "payment", "amount")))
        tranches = get(d, "payment", "tranches")
        if not isinstance(tranches, list) or not tranches:
            out.append(head + (None, None, None))
            continue
        for t in tranches:
            out.append(head + (as_money(get(t, "value")), as_date(get(t, "date_of_payment")),
                               as_int(get(t, "installment_number"))))
    return out


def current_documents(envs):
    """Newest object-parsing version per envelope order_id."""
    best = {}
    for e in envs:
        if e["doc"] is None:
            continue
        k = e["order_id"]
        if k not in best or e["extracted_at"] > best[k]["extracted_at"]:
            best[k] = e
    return list(best.values())
