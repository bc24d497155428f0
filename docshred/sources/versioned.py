"""A table that keeps the newest version of each key and takes in small merges cheaply.

Each merge writes its rows as a new segment, a Parquet folder, and leaves older ones alone.  Where a key is
in several segments, the last one counts.  A segment is rewritten together with those behind it as soon as
they hold half as many rows, so there are never more segments than the logarithm of the table's size, and
a row is rewritten about as often.  A small file per merge lists the segments that make up the table; a merge
that stops midway has not written its list, so readers never see it and it can be run again.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshred.session import list_names, read_text, stage, write_text


class VersionedTable:
    """Rows of ``schema`` under ``root``, one for each value of column ``key``: the one with the greatest
    ``version``.  One merge at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, version: str):
        self.spark, self.root, self.schema, self.key, self.version = spark, root, schema, key, version

    def segments(self) -> list[tuple[str, int]]:
        """Folder name and number of rows of each segment, oldest first."""
        merges = self._merges()
        return [tuple(s) for s in json.loads(read_text(self.spark, f"{self.root}/merges/{merges}"))] if merges else []

    def unused_segments(self) -> list[str]:
        """Folders that no longer belong to the table.  They stay for readers that started before the last merge;
        delete them when there are none."""
        used = {name for name, _ in self.segments()}
        return [f"{self.root}/segments/{name}" for name in list_names(self.spark, f"{self.root}/segments") if name not in used]

    def rows(self) -> DataFrame:
        """The newest row of each key."""
        return self._newest([self._read(name) for name, _ in self.segments()])

    def merge(self, rows: DataFrame) -> int:
        """Take in ``rows``, at most one per key, where they are newer than the table's; return how many were.
        So merging rows twice, or in another order, gives the same table."""
        segments = self.segments()
        name = self._write(rows)
        new, outdated = self._read(name), 0
        if segments:
            # Only keys and versions are read here, and the new ones are few enough to be sent to the others.
            versions = new.select(self.key, F.col(self.version).alias("_new"))
            known = reduce(DataFrame.unionByName, [self._read(s).select(self.key, self.version) for s, _ in segments])
            old = stage(known.join(versions, self.key).filter(F.col(self.version) >= F.col("_new")).select(self.key).distinct(),
                        "outdated_keys")
            outdated = old.count()
        added = size = new.count() - outdated
        if not added:
            return 0
        kept = list(segments)
        while kept and kept[-1][1] < 2 * size:
            size += kept.pop()[1]
        if outdated or len(kept) < len(segments):
            if outdated:
                new = new.join(old, self.key, "left_anti")
            name = self._write(self._newest([*[self._read(s) for s, _ in segments[len(kept):]], new]))
            size = self._read(name).count()
        write_text(self.spark, f"{self.root}/merges/{self._merges() + 1}", json.dumps([*kept, (name, size)]))
        return added

    def _merges(self) -> int:
        return max((int(n) for n in list_names(self.spark, f"{self.root}/merges") if n.isdigit()), default=0)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/segments/{name}")

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        rows.select(*self.schema.names).write.parquet(f"{self.root}/segments/{name}")
        return name

    def _newest(self, parts: list[DataFrame]) -> DataFrame:
        """The rows of all parts, oldest first, without those whose key is in a later part."""
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        left = [rows.join(reduce(DataFrame.union, [p.select(self.key) for p in parts[i:]]), self.key, "left_anti")
                for i, rows in enumerate(parts[:-1], 1)]
        return reduce(DataFrame.unionByName, [*left, parts[-1]])
