"""Session helpers: a tuned builder for jobs run from the command line, and the shared work
folder used to cut lineage and stage intermediate tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Defaults for jobs started by this library.  A session created elsewhere keeps its own
# settings; nothing here is forced onto an existing session.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Documents may inflate to megabytes each; keep Arrow batches of inflated payloads small
    # enough that one batch stays far below the 2 GB limit of a binary Arrow vector.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "docshred", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables and streaming checkpoints.

    It is the session's ``spark.checkpoint.dir``, which a cluster points at shared storage.
    Only when a local session names none is a fresh local folder made and recorded in the
    session, so later calls agree.  On a cluster that is an error: each executor would write to
    its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[.*\])?", sc.master) is None:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(path or tempfile.mkdtemp(prefix="docshred-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, label: str) -> str:
    """A path under :func:`work_dir` that no earlier call returned."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, any that the session can read."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that the session can read."""
    hadoop_path, files = _hadoop_path(spark, path)
    return files.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    hadoop_path, files = _hadoop_path(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    hadoop_path, files = _hadoop_path(spark, path)
    stream = files.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file that readers see whole or not at all."""
    final, files = _hadoop_path(spark, path)
    partial, _ = _hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.partial")
    stream = files.create(partial, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if files.exists(final) or not files.rename(partial, final):
        raise FileExistsError(path)


def stage(df, label: str):
    """Write ``df`` to a fresh Parquet folder under :func:`work_dir` and return it read
    back: later passes read the written table instead of recomputing the plan, and the
    lineage is cut, so a lost executor does not send the work back to the source."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
