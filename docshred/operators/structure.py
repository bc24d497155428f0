"""The structure of JSON documents that nobody declared: every path, at any depth, with the types of
its values.

Spark's own JSON functions want a schema, and its VARIANT type no longer tells a large integer from a
decimal, so texts are read by a small Python walk.  Each task adds up what it saw; only these sums,
a few rows per task, are shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct (path, type) pairs a task holds before it passes them on; documents whose keys are data,
#: such as ids, have very many.
HELD_PATHS = 200_000
KINDS = {dict: "object", list: "array", str: "string", int: "integer", float: "decimal", bool: "boolean",
         type(None): "null"}


def read_json(text: str):
    """The value of a JSON text in which numbers are only told apart by type: 0 for those without fraction
    and exponent, 0.0 for others.  So no number is too long to read."""
    return json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0.0)


def typed_paths(document: dict) -> Iterator[tuple[str, str]]:
    """Path and type of every value below the top-level object.  Keys are joined by dots as written,
    and ``[]`` marks the elements of an array."""
    left = [(None, document)]
    while left:
        path, value = left.pop()
        if isinstance(value, dict):
            below = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        else:
            below = [(f"{path}[]", v) for v in value]
        for inner, v in below:
            yield inner, KINDS[type(v)]
            if v and isinstance(v, (dict, list)):
                left.append((inner, v))


def describe_documents(texts: DataFrame, col: str = "text") -> DataFrame:
    """``path, json_type, documents, occurrences``: for each path and type of value the number of documents
    with such a value, and the number of these values.

    ``col`` holds texts that are JSON objects (see :func:`docshred.operators.payload.is_json_object`).  Of a key
    that an object repeats, the last value counts."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            return pd.DataFrame([(path.encode("utf-8", "replace").decode(), kind, documents[path, kind], n)
                                 for (path, kind), n in occurrences.items()],
                                columns=["path", "json_type", "documents", "occurrences"])

        documents, occurrences = Counter(), Counter()
        for batch in batches:
            for text in batch["text"]:
                found = Counter(typed_paths(read_json(text)))
                occurrences.update(found)
                documents.update(found.keys())
            if len(occurrences) > HELD_PATHS:
                yield rows()
                documents, occurrences = Counter(), Counter()
        yield rows()

    return (texts.select(F.col(col).alias("text"))
            .mapInPandas(count, "path string, json_type string, documents long, occurrences long")
            .groupBy("path", "json_type")
            .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")))
