"""Documents recovered from payloads that the tests damage on purpose."""

import datetime as dt
import gzip
import json
import random

import brute
from docshred.operators.recovery import readable_bytes, readable_object, readable_text
from docshred.orders import ENVELOPE_SCHEMA
from docshred.plans import payloads
from docshred.session import fresh_path
from docshred.sources.envelopes import scan_envelopes, table_path

# A made-up order.
ORDER = {"order_id": 12, "order_date": "2020-05-06 07:08:09", "order_price": 30.25, "client": {"id": 5, "first_name": "Zoë", "last_name": "\"Li\""},
         "order_items": [{"id": 1, "item_price": 10}, None, {"id": 2, "tags": [[], {}]}], "paid": True}


def leaves(value, path=()):
    """Simple values in the order in which they are written."""
    if isinstance(value, (dict, list)):
        for k, v in value.items() if isinstance(value, dict) else enumerate(value):
            yield from leaves(v, (*path, k))
    else:
        yield path, value


def test_a_text_cut_off_anywhere_keeps_every_complete_value():
    text, all_leaves = json.dumps(ORDER), list(leaves(ORDER))
    # A value is complete once its text is there and, for numbers, the character behind it.
    ends, at = [], 0
    for path, value in all_leaves:
        written = json.dumps(value)
        at = text.index(f'"{path[-1]}": ' if isinstance(path[-1], str) else written, at)
        at = text.index(written, at + (len(path[-1]) + 4 if isinstance(path[-1], str) else 0)) + len(written)
        ends.append(at + (type(value) in (int, float)))
    for n in range(len(text)):
        status, found, _ = readable_object(text[:n])
        complete = sum(end <= n for end in ends)
        assert status == ("part" if complete else "none")
        assert (list(leaves(json.loads(found))) if found else []) == all_leaves[:complete]
    assert readable_object(f" [ {text}] x") == ("whole", text, None)


def test_text_that_stops_being_json():
    assert readable_object('{"a": 1, "b": 12x') == ("part", '{"a": 1}', None)
    assert readable_object('{"a": [{"b": "c", \'d\'') == ("part", '{"a": [{"b": "c"}]}', "a")
    assert readable_object('{"a": "line\nbreak"}')[0] == readable_object("[[{}]]")[0] == readable_object('{"a": {}, ')[0] == "none"
    deep = '{"a":' + "[" * 100_000 + "1,"
    assert readable_object(deep)[1] == deep[:-1] + "]" * 100_000 + "}"


def test_bytes_up_to_the_flaw():
    rng = random.Random(1)
    content = bytes(rng.choice(b"abcdefgh") for _ in range(200_000))
    whole = gzip.compress(content)
    named = whole[:3] + b"\x08" + whole[4:10] + b"name\0" + whole[10:]
    assert readable_bytes(whole[:-8] + b"checksum") == readable_bytes(named) == content
    assert readable_bytes(whole + whole + b"rest") == content * 2
    half = readable_bytes(whole[:len(whole) // 2])
    assert content.startswith(half) and len(half) > 90_000
    flaw = bytearray(whole)
    flaw[len(whole) // 2:] = b"\xff" * 100
    assert readable_bytes(bytes(flaw))[:90_000] == content[:90_000]
    assert readable_bytes(b"{}") == b"{}" and readable_bytes(b"\x1f\x8b") == b""
    assert readable_text("aé".encode()[:-1]) == "a" and readable_text(b"a\xe9b") == "aéb"


def test_recovered_envelopes_load_again(spark, odd):
    root = fresh_path(spark, "recovered")
    got = {(r.order_id, r.extracted_at): r for r in payloads.recover_damaged_documents(spark, odd, root).collect()}
    listed = {(r.order_id, r.extracted_at): r.reason for r in payloads.quarantine_bad_payloads(spark, odd).collect()}
    assert {k: r.reason for k, r in got.items()} == listed
    assert {r.status for r in got.values()} == {"whole", "part", "none"}
    again = {(r[0], r[1]) for r in spark.read.parquet(f"{root}/extract_again").select("order_id", "extracted_at").collect()}
    assert again == {k for k, r in got.items() if r.status != "whole"}
    for status in ("whole", "part"):
        env = scan_envelopes(spark, f"{root}/{status}")
        assert payloads.quarantine_reasons(env).count() == 0
        assert {(r.order_id, r.extracted_at) for r in env.collect()} == {k for k, r in got.items() if r.status == status}


def test_a_wrong_checksum_loses_nothing(spark, tmp_path):
    packed = gzip.compress(json.dumps(ORDER).encode())
    cut = json.dumps(ORDER)[:json.dumps(ORDER).index('"tags"')].encode()
    at = dt.datetime(2020, 6, 1)
    rows = [(n, "", 0.0, 0, None if p is None else bytearray(p), at) for n, p in enumerate([packed[:-8] + b"\0" * 8, gzip.compress(cut), None, b""])]
    spark.createDataFrame(rows + rows, ENVELOPE_SCHEMA).write.parquet(table_path(str(tmp_path), "order_envelopes"))
    got = sorted(payloads.recover_damaged_documents(spark, str(tmp_path)).collect())
    values = brute.as_time(ORDER["order_date"]), brute.as_money(ORDER["order_price"]), 5, "Zoë", '"Li"'
    nothing = (None,) * 5
    assert [tuple(r)[2:] for r in got] == [("bad_gzip", "whole", *values, 3), ("bad_json", "part", *values, 2),
                                           ("null_payload", "none", *nothing, 0), ("bad_gzip", "none", *nothing, 0)]
