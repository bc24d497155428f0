"""Incremental loading of the order tables from a folder in which envelope files keep arriving.

Progress is the set of files already loaded, which Spark's file stream keeps in a checkpoint, so
it doesn't matter in which order rows arrive or whether they share an extraction time.  Each
batch writes its rows of every table under ``batch_id=<n>``, overwriting that folder.  A job
stopped inside a batch redoes it under the same id with the same files: every envelope row
lands exactly once.  Readers see only committed batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshred.orders import ORDER_TABLES
from docshred.session import path_exists
from docshred.streaming.envelopes import read_envelope_stream, run_to_completion, shred_batch_writer


class IncrementalLoader:
    """Batches of envelope files into the four order tables under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, specs=ORDER_TABLES):
        self.spark = spark
        self.tables_dir = f"{state_dir}/tables"
        self.checkpoint = f"{state_dir}/checkpoint"
        self.specs = specs

    def run(self, source: str, files_per_batch: int | None = None) -> int:
        """Load every file of ``source`` that no earlier batch holds, ``files_per_batch`` at a
        time (all at once by default), and return the last committed batch id."""
        run_to_completion(
            read_envelope_stream(self.spark, source, files_per_batch).writeStream
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(shred_batch_writer(self.tables_dir, self.specs))
            .trigger(availableNow=True).start())
        return self.last_commit()

    def last_commit(self) -> int:
        """The newest committed batch id, -1 before the first."""
        log = f"{self.checkpoint}/commits"
        if not path_exists(self.spark, log):
            return -1
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        return max((int(f.getPath().getName()) for f in files if f.getPath().getName().isdigit()), default=-1)

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        """A loaded table, committed batches only."""
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        df = self.spark.read.schema(full).parquet(f"{self.tables_dir}/{name}")
        return df.filter(F.col("batch_id") <= self.last_commit()).drop("batch_id")


def cut_points(env: DataFrame, batches: int) -> list[dt.datetime]:
    """``batches - 1`` extraction times splitting ``env`` into batches of similar size
    (approximate quantiles; only the cut points reach the driver)."""
    if batches <= 1:
        return []
    probs = [i / batches for i in range(1, batches)]
    secs = env.select(F.unix_micros("extracted_at").cast("double").alias("t")) \
              .approxQuantile("t", probs, 0.001)
    cuts = sorted({int(s) for s in secs})
    return [dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=c) for c in cuts]
