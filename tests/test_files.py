"""CSV sinks and sources: exact round trips and split outputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from tidemark.sources import files
from tidemark.sources.tables import read_snapshot, read_table, write_table

# Made-up rows with values that CSV writers commonly damage.
ROWS = [
    (bytes.fromhex("ab" * 32), "plain", 1.5, "ecommerce_01", dt.datetime(2025, 1, 1, 3, 4, 5)),
    (None, "", 0.0, "ecommerce_02", dt.datetime(2025, 1, 1, 3, 4, 5, 250000)),
    (bytes(32), ' "quoted", comma ', 1e7, " ecommerce_02", None),
    (bytes(32), "line\nbreak\r\nand tab\t", float("nan"), None, dt.datetime(2025, 12, 31, 23, 59, 59)),
    (bytes(32), None, None, "", dt.datetime(2025, 1, 2)),
    (bytes(32), "emoji ✨ ไทย \\ back", -0.25, "x", dt.datetime(2025, 1, 2)),
]
SCHEMA = T.StructType([
    T.StructField("product_name_sha256", T.BinaryType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("ecommerce_name", T.StringType()),
    T.StructField("ingest_timestamp_utc", T.TimestampNTZType()),
])


def test_csv_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = os.path.join(scratch, "export")
    files.write_csv(df, out)
    back = files.read_written_csv(spark, out, files.exported_schema(SCHEMA))
    want = sorted(map(repr, [(r[0].hex() if r[0] is not None else None,) + tuple(r[1:]) for r in ROWS]))
    got = sorted(map(repr, [tuple(r) for r in back.collect()]))
    assert got == want
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert "2025-01-01 03:04:05.25\n" in text and "2025-01-01 03:04:05\n" in text
    assert "ab" * 32 in text


def test_split_writes_exact_files_and_header_only_files(spark, scratch):
    rows = spark.createDataFrame(
        [("a", 1.0, "2025-01-03 3:50:52", "ecommerce_01"), ("b", 2.0, "2025-01-03 03:50:52", "ecommerce_02"),
         ("c", 3.0, "2025-01-04 3:00:00", "ecommerce_01")],
        "product_name string, sale_price double, ingest_timestamp_utc string, ecommerce_name string")
    targets = spark.createDataFrame(
        [(1, "2025-01-03 3:50:52", "first.csv"), (2, "2025-01-03 03:50:52", "padded.csv"),
         (3, "2025-01-05 9:00:00", "none.csv")], "target_id bigint, batch_text string, output_name string")
    out = os.path.join(scratch, "split")
    back = files.split_batches(spark, rows, targets, out)
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == ["first.csv", "none.csv", "padded.csv"]
    assert open(os.path.join(out, "none.csv")).read().strip() == \
        "product_name,sale_price,ingest_timestamp_utc,ecommerce_name"
    got = sorted((r["output_name"], r["product_name"]) for r in back.collect())
    assert got == [("first.csv", "a"), ("padded.csv", "b")]


def test_export_keeps_wall_clock_times_in_any_zone(spark, scratch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Helsinki")
    try:
        # 03:30 does not exist in that zone on this day.
        times = spark.sql("SELECT timestamp_ntz'2024-03-31 03:30:00' AS t, timestamp_ntz'2024-10-27 03:30:00.5' AS u")
        files.write_csv(times, os.path.join(scratch, "zone"))
        back = files.read_written_csv(spark, os.path.join(scratch, "zone"), times.schema).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(back) == (dt.datetime(2024, 3, 31, 3, 30), dt.datetime(2024, 10, 27, 3, 30, 0, 500000))


def test_split_keeps_all_rows_when_files_are_limited(spark, scratch):
    rows = spark.createDataFrame([(f"p{i}", 1.0, "2025-01-03 3:50:52", "ecommerce_01") for i in range(10)],
                                 "product_name string, sale_price double, ingest_timestamp_utc string, ecommerce_name string")
    targets = spark.createDataFrame([(1, "2025-01-03 3:50:52", "all.csv")],
                                    "target_id bigint, batch_text string, output_name string")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    try:
        assert files.split_batches(spark, rows, targets, os.path.join(scratch, "limited")).count() == 10
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_columns_are_found_by_header(spark, scratch):
    # Titles and prices are made up; the files differ in their columns' order.
    contents = {
        "a.csv": 'product_name,sale_price,ingest_timestamp_utc,ecommerce_name\n"Tea, ""green""",5,2025-01-02 3:00:00,e1\n,,,\n',
        "b.csv": '﻿ingest_timestamp_utc,note,ecommerce_name,sale_price,product_name\n2025-01-02 03:00:00,x,e2,7.25,"two\nlines"\n',
        "c.csv": "ecommerce_name,product_name,ingest_timestamp_utc,sale_price\ne1,12345,bad time,NaN\n",
    }
    os.makedirs(os.path.join(scratch, "day"))
    for name, text in contents.items():
        with open(os.path.join(scratch, "day", name), "w", encoding="utf-8") as f:
            f.write(text)
    got = files.read_csv_by_header(spark, os.path.join(scratch, "day", "*.csv"))
    assert [(f.name, f.dataType.simpleString()) for f in got.schema] == [
        ("product_name", "string"), ("sale_price", "double"), ("ingest_timestamp_utc", "string"),
        ("ecommerce_name", "string"), ("source_file", "string")]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [
        ('Tea, "green"', 5.0, "2025-01-02 3:00:00", "e1", "day/a.csv"), (None, None, None, None, "day/a.csv"),
        ("two\nlines", 7.25, "2025-01-02 03:00:00", "e2", "day/b.csv"), ("12345", float("nan"), "bad time", "e1", "day/c.csv")]))
    with open(os.path.join(scratch, "day", "d.csv"), "w", encoding="utf-8") as f:
        f.write("product_name,sale_price\nTea,1\n")
    with pytest.raises(ValueError, match="d.csv has no column ecommerce_name, ingest_timestamp_utc"):
        files.read_csv_by_header(spark, os.path.join(scratch, "day", "*.csv"))


def test_file_names_are_cut_without_a_pattern_search(spark, scratch):
    os.makedirs(os.path.join(scratch, "ingest_date=2025-01-02"))
    path = os.path.join(scratch, "ingest_date=2025-01-02", "a.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("product_name,sale_price,ingest_timestamp_utc,ecommerce_name\nTea,1,2025-01-02 3:00:00,e1\n")
    for rows in (files.read_csv(spark, path), files.read_csv_by_header(spark, path)):
        assert rows.first().source_file == "ingest_date=2025-01-02/a.csv"
        # A search from every place in a long path takes longer than reading the row.
        assert "regexp" not in rows._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df) -> int:
    """Rows that the scan handed on after skipping row groups and pages."""
    df._jdf.queryExecution().toRdd().count()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_one_batch_reads_a_small_part_of_landed_rows(spark, small, scratch):
    rows = read_table(spark, small, "price_observations")
    for _ in range(2):  # landing the same days again replaces them
        files.land_raw(rows, os.path.join(scratch, "landed"))
    landed = spark.read.parquet(os.path.join(scratch, "landed"))
    assert landed.count() == rows.count()
    for batch in (r[0] for r in rows.groupBy("ingest_timestamp_utc").count().orderBy("count", ascending=False).limit(3).collect()):
        picked = landed.where(landed.ingest_timestamp_utc == batch)
        wanted = rows.where(rows.ingest_timestamp_utc == batch)
        assert picked.count() == wanted.count()
        assert rows_scanned(picked) < landed.count() / 10


def test_snapshot_holds_the_last_version_written(spark, scratch):
    path = os.path.join(scratch, "prices")
    write_table(spark.createDataFrame([(1, "a"), (2, None)], "k long, v string"), path)
    write_table(spark.createDataFrame([(3, "c")], "k long, v string"), path)
    assert [tuple(r) for r in read_snapshot(spark, path).collect()] == [(3, "c")]
    write_table(spark.createDataFrame([], "k long, v string"), path)
    assert read_snapshot(spark, path).columns == ["k", "v"] and read_snapshot(spark, path).isEmpty()
