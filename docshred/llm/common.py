"""Small pieces the corpus operators share: reading a table, binding a value inside an
expression, splitting texts into words and the held-out fold of a document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: the space and the ASCII control characters tab to return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used twice inside higher-order functions is otherwise evaluated at every use,
    which makes per-word expressions quadratic in the length of a text."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than white space.  Null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds))
