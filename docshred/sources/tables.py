"""Catalog tables: recreate them from specs, append by position, replace contents."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from docshred.operators.shred import TableSpec


def qualified(name: str, namespace: str | None) -> str:
    """Back-quoted table identifier (``order`` is a keyword, so quoting is required)."""
    return f"`{namespace}`.`{name}`" if namespace else f"`{name}`"


@contextmanager
def recreate_tables(spark: SparkSession, specs, namespace: str | None = None, provider: str = "parquet",
                    location: str | None = None) -> Iterator[dict[str, str]]:
    """Build new tables for ``specs`` beside the old ones, and let them take the old ones' names at the end.

    Gives the identifier of each new, empty table by the spec's name, to be filled inside the ``with`` block.
    If the block fails, the new tables are dropped and the old ones stay as they were.  With ``location``, the
    files of table ``t`` lie in a folder ``<location>/t__<load>``; those of earlier loads stay there
    for readers that still use them.  Without it the catalog places them."""
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    load = uuid.uuid4().hex[:12]
    made = {}
    try:
        for spec in specs:
            made[spec.name] = create_table(spark, replace(spec, name=f"{spec.name}__{load}"), namespace, provider, location)
        yield dict(made)
    except BaseException:
        for table in made.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        raise
    for name, table in made.items():
        spark.sql(f"DROP TABLE IF EXISTS {qualified(name, namespace)}")
        spark.sql(f"ALTER TABLE {table} RENAME TO {qualified(name, namespace)}")


def create_table(spark: SparkSession, spec: TableSpec, namespace: str | None = None,
                 provider: str = "parquet", location: str | None = None,
                 replace: bool = False) -> str:
    """Create one table from its spec; ``replace`` drops an existing one first."""
    name = qualified(spec.name, namespace)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    props = ", ".join(f"'{k}' = '{v}'" for k, v in spec.properties.items())
    loc = f" LOCATION '{location.rstrip('/')}/{spec.name}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl}) USING {provider}{loc}"
              + (f" TBLPROPERTIES ({props})" if props else ""))
    return name


def append_table(spark: SparkSession, df: DataFrame, table: str, by_name: bool = False) -> None:
    """Append rows to an existing table, cast to its column types.

    By default columns are matched by position, ignoring names; ``by_name`` matches by name.
    Store assignment is ANSI: narrowing a value that does not fit raises instead of
    wrapping.
    """
    if by_name:
        cols = spark.table(table).columns
        df.select(*cols).write.insertInto(table, overwrite=False)
    else:
        df.write.insertInto(table, overwrite=False)


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace a table's contents with ``df`` (by position), in one overwrite job."""
    df.write.insertInto(table, overwrite=True)


def row_counts(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """One row per (label, table): the label and the table's row count, as one job."""
    parts = [f"SELECT '{label}' AS table_name, count(*) AS row_count FROM {table}"
             for label, table in tables]
    return spark.sql(" UNION ALL ".join(parts))
