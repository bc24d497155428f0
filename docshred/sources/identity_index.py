"""Finding documents by the client's identity number, which stands inside the compressed payload.

The index lies beside the envelopes.  It holds a Bloom filter of the numbers in each file, and the id and time
of every row with a document.  A search looks at the filters and inflates only the files that may hold one
of its numbers.  Filters never miss a number, so the result is that of reading every payload.
"""

from __future__ import annotations

import math
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshred.functions.text import strict_timestamp
from docshred.operators.payload import decode_envelopes, spread_partitions
from docshred.operators.shred import prune_schema
from docshred.orders import ENVELOPE_SCHEMA, ORDER_DOCUMENT_SCHEMA
from docshred.session import path_exists, stage

#: What tells a file, and its contents, apart.
FILE = ("file_path", "file_size", "file_modification_time")
FILE_TYPES = "file_path string, file_size long, file_modification_time timestamp"
#: Bits for each number and places that it sets: about one file in a hundred is read in vain.
BITS, PLACES = 10, 7
#: Numbers in one filter; a file with more of them has several.
FILTER_NUMBERS = 1_000_000
#: Searches for more numbers than this read every file, since hardly any could be left out.
MANY = 1_000_000


def identity_digits(number: Column) -> Column:
    """The digits of an identity number, however it is punctuated; null when it has none."""
    digits = F.regexp_replace(number, "[^0-9]", "")
    return F.when(digits != "", digits)


def filter_places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The places of each 64-bit hash in a filter of ``bits``, one row per hash."""
    first, step = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) | np.uint64(1)
    return ((first[:, None] + np.arange(PLACES, dtype=np.uint64) * step[:, None]) % np.uint64(bits)).astype(np.int64)


def build_filter(hashes: np.ndarray) -> bytes:
    marked = np.zeros(max(64, math.ceil(len(hashes) * BITS / 8) * 8), dtype=bool)
    marked[filter_places(hashes, len(marked)).ravel()] = True
    return np.packbits(marked).tobytes()


def may_hold(bloom: bytes, hashes: np.ndarray) -> bool:
    """Whether any of the hashes may be in the filter."""
    bits = np.frombuffer(bloom, dtype=np.uint8)
    at = filter_places(hashes, 8 * len(bits))
    return bool(((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1).any())


class IdentityIndex:
    """The index of the envelope folder ``source``, kept in the folder ``path``."""

    def __init__(self, spark: SparkSession, source: str, path: str) -> None:
        self.spark, self.source, self.path = spark, source, path

    def _scan(self, *files: str) -> DataFrame:
        """The envelopes in some files, named as by :meth:`files`, which encodes spaces and the like."""
        return self.spark.read.schema(ENVELOPE_SCHEMA).parquet(*map(unquote, files))

    def _part(self, name: str, columns: str) -> DataFrame:
        """A table of the index, without files that are gone or have changed since."""
        schema = f"{FILE_TYPES}, {columns}"
        if not path_exists(self.spark, f"{self.path}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}").join(F.broadcast(self.files()), list(FILE), "left_semi")

    def files(self) -> DataFrame:
        """The envelope files, read from their footers alone."""
        env = self.spark.read.schema(ENVELOPE_SCHEMA).parquet(self.source)
        return env.select(*[f"_metadata.{c}" for c in FILE]).distinct()

    def filters(self) -> DataFrame:
        return self._part("filters", "filter binary")

    def update(self) -> int:
        """Index the files that are new or have changed, and return their number."""
        new = [r.file_path for r in self.files().join(self.filters(), list(FILE), "left_anti").select("file_path").collect()]
        if not new:
            return 0
        rows = self._scan(*new).select("*", *[f"_metadata.{c}" for c in FILE])
        docs = decode_envelopes(spread_partitions(rows), prune_schema(ORDER_DOCUMENT_SCHEMA, ["client.cpf"]))
        docs = stage(docs.select(*FILE, "order_id", "extracted_at", "is_object",
                                 F.xxhash64(identity_digits(F.col("doc.client.cpf"))).alias("hash"),
                                 identity_digits(F.col("doc.client.cpf")).isNotNull().alias("has_number")), "indexed_documents")
        # Filters are written last, since a file counts as indexed once it has one.  A run that stops in between
        # writes the same documents again, which changes no answer.
        docs.filter("is_object").select(*FILE, "order_id", "extracted_at").write.mode("append").parquet(f"{self.path}/documents")
        parts = docs.groupBy(*FILE).agg(F.ceil((F.approx_count_distinct("hash") + 1) / FILTER_NUMBERS).cast("int").alias("parts"))
        numbers = (docs.select(*FILE, F.when(F.col("has_number"), F.col("hash")).alias("hash")).distinct().join(F.broadcast(parts), list(FILE))
                   .withColumn("part", F.pmod(F.coalesce("hash", F.lit(0)), "parts")))

        def build(group: pd.DataFrame) -> pd.DataFrame:
            hashes = group["hash"].dropna().to_numpy(dtype=np.int64).view(np.uint64)
            return group.iloc[:1][list(FILE)].assign(filter=[build_filter(hashes)])

        # As text, because pandas would read a column of integers with nulls as inexact floats.
        (numbers.withColumn("hash", F.col("hash").cast("string")).groupBy(*FILE, "part")
         .applyInPandas(build, f"{FILE_TYPES}, filter binary").write.mode("append").parquet(f"{self.path}/filters"))
        return len(new)

    def files_with(self, digits: DataFrame) -> list[str]:
        """The indexed files that may hold one of the ``digits`` (one column of that name)."""
        if digits.count() > MANY:
            return [r.file_path for r in self.files().collect()]
        hashes = np.array([r[0] for r in digits.select(F.xxhash64("digits")).collect()], dtype=np.int64).view(np.uint64)

        def match(batches):
            for batch in batches:
                held = [may_hold(bloom, hashes) for bloom in batch["filter"]]
                yield batch.loc[held, ["file_path"]]

        return [r.file_path for r in self.filters().select("file_path", "filter").mapInPandas(match, "file_path string").distinct().collect()]

    def search(self, numbers: DataFrame) -> DataFrame:
        """Every stored document of the clients with the given identity numbers (the first column of ``numbers``,
        in any spelling), with ``is_current`` for the newest one of its order.  Call :meth:`update` first to
        include files added since."""
        digits = stage(numbers.select(identity_digits(F.col(numbers.columns[0])).alias("digits")).filter("digits IS NOT NULL").distinct(), "wanted_numbers")
        files = self.files_with(digits)
        rows = self._scan(*files) if files else self.spark.createDataFrame([], ENVELOPE_SCHEMA)
        docs = decode_envelopes(spread_partitions(rows), prune_schema(ORDER_DOCUMENT_SCHEMA, ["order_date", "order_price", "client.cpf"]))
        found = (docs.filter("is_object").select(identity_digits(F.col("doc.client.cpf")).alias("cpf_digits"), "order_id", "extracted_at",
                                                 strict_timestamp(F.col("doc.order_date")).alias("order_date"), "doc.order_price")
                 .join(digits, F.col("cpf_digits") == F.col("digits"), "left_semi").dropDuplicates(["order_id", "extracted_at"]))
        found = stage(found, "found_documents")
        newest = (self._part("documents", "order_id long, extracted_at timestamp").join(found.select("order_id").distinct(), "order_id", "left_semi")
                  .groupBy("order_id").agg(F.max("extracted_at").alias("newest")))
        return found.join(newest, "order_id").select("cpf_digits", "order_id", "extracted_at", "order_date", "order_price",
                                                     (F.col("extracted_at") == F.col("newest")).alias("is_current"))
