"""Reading and writing the project's tables.

A table root is a folder holding one ``<name>.parquet`` dataset per table.
Reading is lazy: filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import work_dir

# Column layout of a delivered CSV batch: bound by position, all nullable.
RAW_SCHEMA = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("ingest_timestamp_utc", T.StringType()),
    T.StructField("ecommerce_name", T.StringType()),
])

# Column layout of the current-price table.
CURRENT_SCHEMA = T.StructType([
    T.StructField("product_name_sha256", T.BinaryType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("ecommerce_name", T.StringType()),
    T.StructField("ingest_timestamp_utc", T.TimestampNTZType()),
])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt round-robin over all cores when its scan has fewer splits
    than there are cores.

    A file stored as one large row group is read by a single task; before
    CPU-heavy per-row work such as record parsing that task would be the whole
    stage. A table already split at least once per core is left as it is, so
    large inputs pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lazily scan a whole table at ``path`` in format ``fmt``.

    ``fmt="delta"`` reads the latest committed version where the Delta
    connector is installed; a Delta folder must never be read as plain
    Parquet, since it can hold superseded files.
    """
    return spark.read.format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Materialize ``df`` at ``path`` (first load or full refresh)."""
    df.write.format(fmt).mode(mode).save(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new work folder and read back, so that several
    uses repeat no work and Spark picks joins by its real size."""
    path = work_dir(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit record) through the Hadoop file
    system of ``path``, so it works on any storage Spark can write to. The
    file is written under a temporary name and renamed into place; an
    existing record is never replaced."""
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        # Already committed by an earlier attempt: keep that record and drop
        # only the temporary file written just now.
        fs.delete(tmp, False)
        return
    fs.rename(tmp, p)


def read_markers(spark: SparkSession, folder: str) -> list[str]:
    """Texts of the commit records in ``folder`` (none if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    texts = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(".tmp") or name.startswith((".", "_")):
            continue
        stream = fs.open(status.getPath())
        try:
            reader = spark.sparkContext._jvm.java.io.BufferedReader(
                spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            texts.append("\n".join(lines))
        finally:
            stream.close()
    return texts
