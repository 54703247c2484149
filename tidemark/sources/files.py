"""Delimited-text sources and sinks for the feed's CSV batches.

Reading binds the four raw columns by position with a fixed schema, skips one
header line per file and keeps batch times as text. Writing keeps values as
they are (no trimming), quotes fields that need it with doubled quotes, and
writes a header in every file.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.names import raw_name_hash
from tidemark.sources.tables import RAW_SCHEMA, _fs

# Options shared by every CSV read and write of the feed: fields quoted with
# '"', a quote inside a quoted field written as two quotes.
CSV_READ = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "true",
            "mode": "FAILFAST", "encoding": "UTF-8"}
CSV_WRITE = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "encoding": "UTF-8"}

# When reading back files this library wrote, an unquoted empty field is NULL
# and a quoted empty field ("") is the empty text. The reader's NULL marker is
# set to a text that cannot occur, so only unquoted empty fields become NULL.
_NEVER = "\u0000\u0001null\u0001\u0000"


def _relative_file(col: Column) -> Column:
    """``ingest_date=.../name.csv``: the last folder and the file name."""
    return F.substring_index(col, "/", -2)


def external_csv(spark: SparkSession, name: str, path: str | Sequence[str],
                 schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """A named table over CSV files: fixed schema bound by position, one
    header line skipped per file, redefined on every call."""
    df = spark.read.options(**CSV_READ).schema(schema).csv(path)
    df.createOrReplaceTempView(name)
    return df


def read_csv(spark: SparkSession, paths: str | Sequence[str],
             schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Rows of many CSV batch files with their ``source_file`` (folder/name).

    Files are read whole (``multiLine``), since quoted titles may hold line
    breaks; every row is kept and batch times stay text.
    """
    df = spark.read.options(**CSV_READ).schema(schema).csv(paths)
    return df.withColumn("source_file", _relative_file(F.col("_metadata.file_path")))


def header_of(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names on the first line of the CSV file at ``path``."""
    fs, p = _fs(spark, path)
    jvm, stream = spark.sparkContext._jvm, fs.open(p)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ()))


def read_csv_by_header(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] = tuple(RAW_SCHEMA.names),
                       readers: int = 16) -> DataFrame:
    """``columns`` of many CSV files, each found by the name in its file's own
    header, wherever it stands there, plus ``source_file`` (folder/name).

    Other columns are left out; a file that lacks one of ``columns`` is an
    error. Types come from the data: a column of numbers is read as doubles,
    all others, dates and times included, stay the exact text. An empty field
    is NULL.

    Only first lines are read to compare the headers, by ``readers`` threads.
    Files with equal headers are then read together, so there are as many
    scans as orders of the columns, not as files.
    """
    files = [r[0] for r in spark.read.format("binaryFile").load(paths).select("path").collect()]
    with ThreadPool(readers) as pool:
        headers = pool.map(lambda f: header_of(spark, f), files)
    alike: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        if missing := sorted(set(columns) - set(header)):
            raise ValueError(f"{file} has no column {', '.join(missing)}")
        alike.setdefault(header, []).append(file)
    if not alike:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "source_file"]]))
    # Dates are inferred as such only to be told apart from numbers.
    guessed = [spark.read.options(**CSV_READ, inferSchema="true").csv(group).select(*columns).schema for group in alike.values()]
    numbers = {c for c in columns if all(isinstance(s[c].dataType, T.NumericType) for s in guessed)}

    def read(header: tuple[str, ...], group: list[str]) -> DataFrame:
        schema = T.StructType([T.StructField(c, T.DoubleType() if c in numbers else T.StringType()) for c in header])
        rows = spark.read.options(**CSV_READ, enforceSchema="false").schema(schema).csv(group)
        return rows.select(*columns, _relative_file(F.col("_metadata.file_path")).alias("source_file"))

    return reduce(DataFrame.unionByName, [read(*item) for item in alike.items()])


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no`` (the header is line 1) to rows read by ``read_csv``.

    Whole-file reads emit each file's records in order inside one task, so
    the generated id is consecutive within a file; subtracting the file's
    smallest id numbers the records without sorting any file.
    """
    ided = df.withColumn("_id", F.monotonically_increasing_id())
    first = ided.groupBy("source_file").agg(F.min("_id").alias("_first"))
    return (ided.join(first, "source_file")
            .withColumn("line_no", (F.col("_id") - F.col("_first") + 2).cast("int"))
            .drop("_id", "_first"))


def partition_folder(spark: SparkSession, root: str, day: dt.date) -> str:
    """The folder ``root/ingest_date=day``; an error if it does not exist."""
    folder = os.path.join(root, f"ingest_date={day.isoformat()}")
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        raise FileNotFoundError(f"no ingest folder {folder}")
    return folder


def read_partition(spark: SparkSession, root: str, ingest_date: dt.date | None = None,
                   schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Rows of the one folder ``root/ingest_date=D`` (default: today, UTC).

    Only that folder is listed; a missing folder raises an error rather than
    reading as empty. The date is not added as a column.
    """
    day = ingest_date or dt.datetime.now(dt.timezone.utc).date()
    folder = partition_folder(spark, root, day)
    df = spark.read.options(**CSV_READ).schema(schema).csv(folder)
    df = df.withColumn("source_file", _relative_file(F.col("_metadata.file_path")))
    return with_line_numbers(df)


def csv_text_columns(df: DataFrame) -> DataFrame:
    """Columns as CSV-ready values: binary as 64-character lower-case hex,
    timestamps as ``YYYY-MM-DD HH:MM:SS`` with a fraction only when it is
    not zero; other types unchanged."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BinaryType):
            c = F.lower(F.hex(c))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            # The cast keeps a wall-clock time as it is; a date format would
            # read it in the session's zone, where that time may not exist.
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_by: Sequence[str] = ()) -> None:
    """Write delimited text with a header per file, replacing ``path``."""
    writer = csv_text_columns(df).write.mode("overwrite").options(**{**CSV_WRITE, "sep": sep})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read files written by ``write_csv`` back with the same rules."""
    return (spark.read.options(**{**CSV_READ, "sep": sep, "nullValue": _NEVER,
                                  "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"})
            .schema(schema).csv(path))


def name_single_files(spark: SparkSession, staged: str, out: str, column: str,
                      names: Sequence[str]) -> list[str]:
    """Give each ``column=<name>`` folder's one CSV part its exact name ``out/<name>``.

    Returns the names that had a folder. Fails if a folder holds more than one
    part, since all but one would be lost.
    """
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, out)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(out))
    done = []
    for name in names:
        folder = jvm.org.apache.hadoop.fs.Path(os.path.join(staged, f"{column}={escape_path(name)}"))
        if not fs.exists(folder):
            continue
        parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"{len(parts)} part files for {name}")
        fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(os.path.join(out, name)))
        done.append(name)
    return done


def escape_path(value: str) -> str:
    """How Spark escapes a partition value in a folder name."""
    special = set('"#%\'*/:=?\\\x7f{[]^') | {chr(i) for i in range(0x20)}
    return "".join(f"%{ord(ch):02X}" if ch in special else ch for ch in value)


def split_batches(spark: SparkSession, df: DataFrame, targets: DataFrame, out: str,
                  ts: str = "ingest_timestamp_utc") -> DataFrame:
    """Write each target's rows (``ts`` text equal to ``batch_text``) to the
    file ``out/<output_name>``; targets without rows get a header-only file.

    Rows matching no target are not written. Returns the written rows read
    back, with ``output_name`` first.
    """
    picked = df.join(targets.select("batch_text", "output_name"), F.col(ts) == F.col("batch_text")).drop("batch_text")
    staged = out.rstrip("/") + "_staged"
    cols = [c for c in df.columns]
    # One task per target, so each target's rows form exactly one file.
    (csv_text_columns(picked.select("output_name", *cols))
     .repartition("output_name").write.mode("overwrite").options(**CSV_WRITE).option("maxRecordsPerFile", 0)
     .partitionBy("output_name").csv(staged))
    names = sorted({r["output_name"] for r in targets.select("output_name").collect()})
    have = set(name_single_files(spark, staged, out, "output_name", names))
    empty_schema = csv_text_columns(df.select(*cols).limit(0)).schema
    for name in sorted(set(names) - have):
        header_only = os.path.join(staged, "empty", name)
        (spark.createDataFrame([], empty_schema).coalesce(1).write.mode("overwrite")
         .options(**CSV_WRITE).csv(header_only))
        jvm = spark.sparkContext._jvm
        fs, folder = _fs(spark, header_only)
        part = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")][0]
        fs.rename(part, jvm.org.apache.hadoop.fs.Path(os.path.join(out, name)))
    schema = T.StructType([T.StructField(f.name, T.StringType() if isinstance(
        f.dataType, T.BinaryType) else f.dataType) for f in df.select(*cols).schema.fields])
    back = read_written_csv(spark, [os.path.join(out, n) for n in names], schema)
    return back.select(F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("output_name"),
                       *cols)


def hash_batches(df: DataFrame) -> DataFrame:
    """The hashed batch layout: raw-title hex hash first, raw columns as delivered."""
    return df.select(raw_name_hash("product_name").alias("product_name_sha256"),
                     "product_name", "sale_price", "ingest_timestamp_utc", "ecommerce_name")


def dedup_batches(df: DataFrame) -> DataFrame:
    """One row per exact (title, batch text, platform); the lowest price survives."""
    return (df.groupBy("product_name", "ingest_timestamp_utc", "ecommerce_name")
            .agg(F.min("sale_price").alias("sale_price"))
            .select("product_name", "sale_price", "ingest_timestamp_utc", "ecommerce_name"))


def hash_and_split(spark: SparkSession, paths: str | Sequence[str], targets: DataFrame, out: str) -> DataFrame:
    """Add the raw-title hash to all rows of the CSV files at ``paths`` and
    write each target's batch to its own file, as :func:`split_batches` does."""
    return split_batches(spark, hash_batches(read_csv(spark, paths)), targets, out)


def dedup_and_split(spark: SparkSession, paths: str | Sequence[str], targets: DataFrame, out: str) -> DataFrame:
    """Remove repeated rows across the CSV files at ``paths`` and write each
    target's batch to its own file, as :func:`split_batches` does."""
    return split_batches(spark, dedup_batches(read_csv(spark, paths)), targets, out)


def land_raw(df: DataFrame, path: str, ts: str = "ingest_timestamp_utc") -> None:
    """Write raw rows as Parquet partitioned by ``ingest_date``; a rerun
    replaces only the dates it holds, so reruns never duplicate rows.

    Rows lie in the order of their batch text, and the files carry Bloom
    filters of it. A filter on one batch then skips almost all row groups and
    pages, also those that late rows widen.
    """
    (df.repartitionByRange("ingest_date", ts).sortWithinPartitions("ingest_date", ts).write.mode("overwrite")
     .option(f"parquet.bloom.filter.enabled#{ts}", "true").option(f"parquet.bloom.filter.expected.ndv#{ts}", "1000")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date").parquet(path))


def export_csv(spark: SparkSession, table: str, out: str, fmt: str = "parquet") -> None:
    """Copy the whole table snapshot at ``table`` to CSV under ``out``."""
    write_csv(spark.read.format(fmt).load(table), out)


def exported_schema(schema: T.StructType) -> T.StructType:
    """Schema of an export read back: binary columns come back as hex text."""
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BinaryType)
                                       else f.dataType) for f in schema.fields])

