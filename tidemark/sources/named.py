"""Tables with a lasting name.

Each version of a table is written to a folder of its own; only then is the
table's name pointed to that folder. Readers by name see the old version or
the new one, and a failed write leaves the name as it was. The catalog keeps
the names: for all sessions where it has a metastore, else for this one.

A table can be stored in buckets of its key columns. Joins and aggregations by
these columns then read it without a shuffle. Rows with a NULL in every key
column share a bucket.

Earlier versions stay in their folders, for readers that still use them; the
folders' owner decides when to remove them.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_dir

BUCKETS = 64


def layout(spark: SparkSession, name: str) -> tuple[list[str], int]:
    """Key columns and number of the buckets that table ``name`` is stored in;
    none and 0 if it has no buckets."""
    told = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    keys = re.findall("`([^`]+)`", told.get("Bucket Columns", ""))
    return keys, int(told["Num Buckets"]) if keys else 0


def write_version(df: DataFrame, folder: str, keys: Sequence[str] = (), buckets: int = BUCKETS,
                  placed: bool = False) -> str:
    """Write ``df`` to a new folder under ``folder``, in ``buckets`` of
    ``keys`` if any are given, and return its path.

    The rows are shuffled by the keys, so that each bucket becomes one file;
    ``placed`` says that they already come in these buckets. The folder's name
    tells their number, without which its files would be misread.
    """
    path = os.path.join(folder, f"version_{uuid.uuid4().hex[:12]}_{buckets if keys else 0}")
    if not keys:
        df.write.parquet(path)
        return path
    # Spark writes buckets only for a table, so the files get a passing name.
    passing = f"next_{uuid.uuid4().hex}"
    rows = df if placed else df.repartition(buckets, *keys)
    try:
        rows.write.bucketBy(buckets, *keys).option("path", path).saveAsTable(passing)
    finally:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {passing}")
    return path


def _shape(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def point_to(spark: SparkSession, name: str, path: str, keys: Sequence[str] = ()) -> DataFrame:
    """Let table ``name`` show the version at ``path``, written in buckets of
    ``keys``, and return the table.

    The table is created if there is none. One that exists must have the same
    columns and buckets.
    """
    columns, buckets = _shape(spark.read.parquet(path)), int(path.rsplit("_", 1)[1])
    if not spark.catalog.tableExists(name):
        stored = f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS" if keys else ""
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {stored} LOCATION '{path}'")
        return spark.table(name)
    held = _shape(spark.table(name)), layout(spark, name)
    if held != (columns, (list(keys), buckets)):
        raise ValueError(f"table {name} holds {held}, not {columns} in {buckets} buckets of {list(keys)}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    return spark.table(name)


@contextmanager
def in_buckets(df: DataFrame, keys: Sequence[str], buckets: int) -> Iterator[DataFrame]:
    """``df`` written once to a new work folder in ``buckets`` of ``keys``, as
    a table with a passing name. Several joins and aggregations by these
    columns, with each other and with a table in the same buckets, then share
    this one shuffle. Use the rows inside the ``with`` block only."""
    spark, name = df.sparkSession, f"rows_{uuid.uuid4().hex}"
    path = write_version(df, work_dir(spark, "rows_in_buckets"), keys, buckets)
    try:
        yield point_to(spark, name, path, keys)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def replace_table(df: DataFrame, name: str, folder: str | None = None, keys: Sequence[str] = (),
                  buckets: int = BUCKETS, placed: bool = False) -> DataFrame:
    """Make ``df`` the content of table ``name``. ``df`` may read that table.

    ``folder`` holds the versions; by default it is a new one in the shared
    work folder. The other options are those of :func:`write_version`; a table
    that exists keeps the buckets that it was created with.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        keys, buckets = layout(spark, name)
    return point_to(spark, name, write_version(df, folder or work_dir(spark, name), keys, buckets, placed), keys)
