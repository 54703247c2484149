"""The daily load from real CSV files, and the same load as a stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tidemark.plans import loads
from tidemark.sources.tables import CURRENT_SCHEMA
from tidemark.streaming import jobs

DAY = dt.date(2025, 1, 2)
HEADER = "product_name,sale_price,ingest_timestamp_utc,ecommerce_name\n"


def deliver(feed, day, name, *lines):
    folder = os.path.join(feed, f"ingest_date={day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(line + "\n" for line in lines))


def prices(table):
    return sorted((r.product_name, r.sale_price) for r in table.collect())


def test_csv_day_is_loaded_once_and_grows(spark, scratch):
    deliver(scratch, DAY, "a.csv", '"Tea, green",5.0,2025-01-02 3:00:00,ecommerce_01', "Pot,9.5,2025-01-02 3:00:00,ecommerce_02")
    first, report = loads.load_csv_day(spark, scratch, None, DAY)
    assert prices(first) == [("pot", 9.5), ("tea green", 5.0)] and report.count() == 8
    again, _ = loads.load_csv_day(spark, scratch, first, DAY)
    assert prices(again) == prices(first)
    deliver(scratch, DAY, "b.csv", '"Tea, green",4.0,2025-01-02 15:00:00,ecommerce_01')
    assert prices(loads.load_csv_day(spark, scratch, again, DAY)[0]) == [("pot", 9.5), ("tea green", 4.0)]
    assert spark.table("delivered_prices").count() == 3
    with pytest.raises(FileNotFoundError):
        loads.load_csv_day(spark, scratch, again, dt.date(2099, 1, 1))


def test_stream_keeps_files_that_come_later_the_same_day(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    initial = spark.createDataFrame([(b"x", "old", 1.0, "ecommerce_01", dt.datetime(2024, 12, 31))], CURRENT_SCHEMA)

    def arrive(price, time, day=DAY):
        row = [("Tea", price, time, "ecommerce_01", day)]
        spark.createDataFrame(row, jobs.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        stream = jobs.file_stream(spark, feed, jobs.RAW_SCHEMA, max_files=1)
        return prices(jobs.price_load_stream(spark, stream, initial, out, os.path.join(out, "checkpoint")))

    assert arrive(5.0, "2025-01-02 3:00:00") == [("old", 1.0), ("tea", 5.0)]
    assert arrive(4.0, "2025-01-02 15:00:00") == [("old", 1.0), ("tea", 4.0)]
    assert arrive(3.0, "2025-01-03 3:00:00", dt.date(2025, 1, 3)) == [("old", 1.0), ("tea", 3.0)]


def test_stream_writes_the_table_once_for_many_batches(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "loads")
    initial = spark.createDataFrame([(b"o", "old", 1.0, "ecommerce_01", dt.datetime(2025, 1, 1))], CURRENT_SCHEMA)
    for day in range(2, 6):
        row = [("Tea", float(day), f"2025-01-0{day} 3:00:00", "ecommerce_01", dt.date(2025, 1, day))]
        spark.createDataFrame(row, jobs.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    stream = jobs.file_stream(spark, feed, jobs.RAW_SCHEMA, max_files=1)
    table = jobs.price_load_stream(spark, stream, initial, out, os.path.join(out, "checkpoint"))
    assert sorted((r.product_name, r.sale_price) for r in table.collect()) == [("old", 1.0), ("tea", 5.0)]
    assert len(os.listdir(os.path.join(out, "loads", "versions"))) == 1
