"""What can still be read from damaged payloads: GZIP data that is cut off or has a flaw, text in the wrong
encoding, and JSON that breaks off.

Spark's functions take a payload or a text as a whole or not at all, so damaged ones, which are few, are read
by Python on the executors.  The result is valid JSON again, so everything that reads sound documents
reads recovered ones too.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
import zlib

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need only
# pyspark and pyarrow, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_START = b"\x1f\x8b"
#: Bits of a GZIP header's flags: a checksum of the header, extra data, a file name and a comment follow it.
HEADER_SUM, EXTRA, NAME, COMMENT = 2, 4, 8, 16
#: Bytes inflated at a time.
STEP = 1 << 16

WHITE = r"[ \t\r\n]*"
STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
START = re.compile(rf"{WHITE}\[?{WHITE}(?={{)")
SPACE = re.compile(WHITE)
KEY = re.compile(rf"({STRING}){WHITE}:")
# A number that nothing follows may have lost digits.
SIMPLE = re.compile(rf"{STRING}|true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?(?=[ \t\r\n,\]}}])")


def _after_header(data: bytes) -> int:
    """Where the compressed data of a GZIP member starts."""
    flags, at = data[3] if len(data) > 3 else 0, 10
    if flags & EXTRA:
        at += 2 + int.from_bytes(data[at:at + 2], "little")
    for flag in (NAME, COMMENT):
        if flags & flag:
            at = data.find(b"\0", at) + 1 or len(data)
    return at + (2 if flags & HEADER_SUM else 0)


def readable_bytes(payload: bytes) -> bytes:
    """All that GZIP members decode to before the first flaw, whatever their checksums say.  Data that doesn't
    start as GZIP is returned as it is."""
    if not payload.startswith(GZIP_START):
        return payload
    found = []
    while payload.startswith(GZIP_START):
        member, rest, step = zlib.decompressobj(wbits=-15), payload[_after_header(payload):], STEP
        while not member.eof:
            before = member.copy()
            try:
                part = member.decompress(rest, step)
            except zlib.error:
                # Output of a failing call is lost: go back and read up to the flaw in ever smaller steps.
                if step == 1:
                    return b"".join(found)
                member, step = before, step // 2
                continue
            if not part and not member.eof:
                return b"".join(found)
            found.append(part)
            rest = member.unconsumed_tail
        payload = member.unused_data[8:]
    return b"".join(found)


def readable_text(content: bytes) -> str:
    """The content as UTF-8, without a character that is cut off at its end, or else as Latin-1."""
    try:
        return codecs.getincrementaldecoder("utf-8")().decode(content)
    except UnicodeDecodeError:
        return content.decode("latin-1")


def readable_object(text: str) -> tuple[str, str | None, str | None]:
    """The JSON object at the start of a text, after white space and at most one ``[``: its status, its text and
    the key of the list in which it breaks off inside an element.

    ``whole``: the object is complete; what follows it is ignored.  ``part``: it breaks off, or stops being JSON,
    after at least one complete simple value; the text holds everything complete, with open lists and objects
    closed.  ``none``: nothing can be read."""
    start = START.match(text)
    if not start:
        return "none", None, None
    at = begin = start.end()
    open_, expected, key, simple = [], "value", None, 0
    end, depth, broken_list = begin, 0, None
    while True:
        at = SPACE.match(text, at).end()
        c = text[at:at + 1]
        if open_ and c == open_[-1] and expected in ("first key", "first element", "next"):
            open_.pop()
            at += 1
            if not open_:
                return "whole", text[begin:at], None
        elif expected == "next":
            if c != ",":
                break
            at, expected = at + 1, "key" if open_[-1] == "}" else "value"
            continue
        elif expected in ("key", "first key"):
            found = KEY.match(text, at)
            if not found:
                break
            if len(open_) == 1:
                key = found[1]
            at, expected = found.end(), "value"
            continue
        elif c in ("{", "["):
            open_.append("}" if c == "{" else "]")
            at, expected = at + 1, "first key" if c == "{" else "first element"
            continue
        else:
            found = SIMPLE.match(text, at)
            if not found:
                break
            at, simple = found.end(), simple + 1
        # A value is complete.  Until the next one is, lists and objects can only be opened.
        end, depth, expected = at, len(open_), "next"
        broken_list = key if depth > 2 and open_[1] == "]" else None
    if not simple:
        return "none", None, None
    return "part", text[begin:end] + "".join(reversed(open_[:depth])), broken_list and json.loads(broken_list)


def _recover_batch(payloads: pa.Array) -> pa.Array:
    rows = [("none", None, None) if p is None else readable_object(readable_text(readable_bytes(p))) for p in payloads.to_pylist()]
    clean = [(s, t, k and k.encode("utf-8", "replace").decode()) for s, t, k in rows]
    return pa.array([dict(zip(("status", "text", "broken_list"), r)) for r in clean],
                    pa.struct([("status", pa.string()), ("text", pa.string()), ("broken_list", pa.string())]))


_recover = F.arrow_udf(_recover_batch, T.StructType([T.StructField(n, T.StringType()) for n in ("status", "text", "broken_list")]))


def recover_documents(damaged: DataFrame, payload: str = "compressed_json") -> DataFrame:
    """Add ``status``, ``text`` and ``broken_list`` (see :func:`readable_object`) for each damaged payload.  Nothing
    can be read from a null or empty one."""
    return damaged.select("*", F.explode(F.array(_recover(payload))).alias("_recovered")).select("*", "_recovered.*").drop("_recovered")
