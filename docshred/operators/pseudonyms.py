"""Replacing personal data inside JSON documents by stable tokens.

Only the text of the object with the personal fields is written anew; everything else in a document
keeps its characters, so unknown keys, long numbers and the order of keys survive.  A token is the HMAC of a
field's name and value: equal values get equal tokens in every run with the same secret, and without the
secret a guessed value can't be confirmed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import re
from collections.abc import Iterator
from json.decoder import scanstring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = re.compile(r"[ \t\n\r]*")


class Number(str):
    """A JSON number as written, however long."""

    __repr__ = str.__str__


_decoder = json.JSONDecoder(parse_int=Number, parse_float=Number, object_pairs_hook=lambda pairs: tuple(sorted(dict(pairs).items())))


def top_level_values(text: str) -> Iterator[tuple[str, int, int]]:
    """Key, start and end of each value of a text that is one JSON object."""
    at = SPACE.match(text, SPACE.match(text).end() + 1).end()
    while text[at] != "}":
        key, at = scanstring(text, at + 1)
        start = SPACE.match(text, SPACE.match(text, at).end() + 1).end()
        _, end = _decoder.raw_decode(text, start)
        yield key, start, end
        at = SPACE.match(text, end).end()
        if text[at] == ",":
            at = SPACE.match(text, at + 1).end()


def token(secret: bytes, field: str, value) -> str:
    """128 bits as text; values of different JSON types differ."""
    return hmac.new(secret, repr([field, value]).encode(), hashlib.sha256).hexdigest()[:32]


def year_start(value) -> str | None:
    """The first day of a ``yyyy-MM-dd`` date's year, null if it is no real date."""
    try:
        return f"{dt.datetime.strptime(value, '%Y-%m-%d').year:04}-01-01" if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value) else None
    except (TypeError, ValueError):
        return None


def pseudonymized(text: str, secret: bytes, holder: str, kept: tuple[str, ...], tokens: tuple[str, ...], dates: tuple[str, ...]) -> str:
    """The document with every value of ``holder`` cleaned, also where the key is repeated."""
    parts, done = [], 0
    for key, start, end in top_level_values(text):
        if key == holder:
            parts += [text[done:start], _clean(text[start:end], secret, kept, tokens, dates)]
            done = end
    return "".join([*parts, text[done:]])


def _clean(text: str, secret: bytes, kept: tuple[str, ...], tokens: tuple[str, ...], dates: tuple[str, ...]) -> str:
    if not text.startswith("{"):
        return "null"
    found = {}
    for key, start, end in top_level_values(text):
        if key in kept:
            found[key] = text[start:end]
        elif key in tokens or key in dates:
            value, _ = _decoder.raw_decode(text, start)
            new = None if value is None else token(secret, key, value) if key in tokens else year_start(value)
            found[key] = json.dumps(new)
    return "{" + ",".join(f"{json.dumps(key)}:{value}" for key, value in found.items()) + "}"


def pseudonymize_documents(text: Column, secret: bytes, holder: str, kept: tuple[str, ...], tokens: tuple[str, ...],
                           dates: tuple[str, ...] = ()) -> Column:
    """Column expression: the JSON objects in column ``text`` with the personal data in ``holder`` replaced.

    Of the object under the key ``holder``, fields ``kept`` stay, non-null ``tokens`` of any type become text
    tokens, ``dates`` the first day of their year, and all others go.  If it is no object it becomes null."""
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([t if t is None else pseudonymized(t, secret, holder, kept, tokens, dates) for t in texts.to_pylist()],
                        pa.string())

    return F.arrow_udf(clean, "string")(text)
