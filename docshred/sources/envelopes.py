"""Reading and writing envelope folders: Parquet files of extracted order documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from docshred.orders import ENVELOPE_SCHEMA


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(base, name))


def scan_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder of envelopes with the declared envelope schema.

    Columns beyond the declared ones are ignored; a missing declared column reads as null.
    Filters on the plain columns are pushed into the Parquet scan.
    """
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def write_envelopes(df: DataFrame, path: str, mode: str = "errorifexists",
                    partitions: int | None = None) -> None:
    """Write envelopes as a Parquet folder, in parallel, one file per task.

    ``mode`` is Spark's save mode: the default refuses an existing folder, ``'overwrite'``
    replaces it.  ``partitions`` repartitions first, to bound file sizes.
    """
    if partitions:
        df = df.repartition(partitions)
    df.write.mode(mode).parquet(path)


def copy_envelope_folder(spark: SparkSession, source: str, target: str,
                         overwrite: bool = False) -> DataFrame:
    """Copy an envelope folder to ``target`` unchanged and return the rows read back."""
    write_envelopes(scan_envelopes(spark, source), target,
                    mode="overwrite" if overwrite else "errorifexists")
    return scan_envelopes(spark, target)
