"""Repairs of the served table and updates of the price history, on made-up
rows and against the jobs that compute the same from scratch."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import duck
from tests.helpers import rows_of, sql_rows
from tidemark.operators.incremental import TABLE_COLUMNS
from tidemark.plans import upkeep
from tidemark.plans.analytics import intervals_of
from tidemark.plans.observations import batch_prices_of, latest_prices, valid

TABLE = "product_name_sha256 binary, product_name string, sale_price double, ecommerce_name string, ingest_timestamp_utc timestamp_ntz"
OBS = "product_name string, sale_price double, ingest_timestamp_utc string, ecommerce_name string"


def at(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def test_repair_updates_stale_and_adds_missing(spark):
    table = spark.createDataFrame([
        (b"a", "a", 1.0, "x", at(1)), (b"a", "a", 2.0, "x", at(2)), (b"b", "b", 3.0, "x", at(9)),
        (b"d", "d", 3.0, "x", None), (None, "n", 4.0, "x", at(1)), (b"z", "z", 5.0, None, at(1))], TABLE)
    latest = spark.createDataFrame([
        (b"a", "A", 9.0, "x", at(5)), (b"b", "B", 9.0, "x", at(9)), (b"c", "C", 9.0, "x", at(1)), (b"d", "D", 9.0, "x", at(1))], TABLE)
    checked = upkeep.check_prices(table, latest)
    assert {bytes(r[0]): (r.status, r.table_time) for r in checked.collect()} == {
        b"a": ("stale", at(2)), b"b": ("current", at(9)), b"c": ("missing", None), b"d": ("stale", None)}
    new = upkeep.repaired(table, checked)
    assert rows_of(new.select("product_name", "sale_price")) == sorted([
        ("A", 9.0), ("A", 9.0), ("b", 3.0), ("C", 9.0), ("D", 9.0), ("n", 4.0), ("z", 5.0)], key=repr)
    assert upkeep.check_prices(new, latest).where("status <> 'current'").isEmpty()


def test_repaired_table_is_current(spark, small, scratch):
    out = os.path.join(scratch, "table")
    report = upkeep.repair_missed_prices(spark, small, out)
    latest = latest_prices(spark, small)
    assert report.count() == latest.count()
    assert not report.where("status <> 'current'").isEmpty()
    assert upkeep.check_prices(spark.read.parquet(out), latest).where("status <> 'current'").isEmpty()


def test_withdrawn_delivery_gives_way_to_the_row_before(spark):
    day, before = dt.date(2025, 1, 9), dt.date(2025, 1, 8)
    rows = spark.createDataFrame([
        (b"a", "new", 2.0, "x", at(9), day), (b"a", "old", 1.0, "x", at(3), None),   # goes back
        (b"b", "only", 2.0, "x", at(9), day),                                        # leaves the table
        (b"c", "late", 2.0, "x", at(1), day), (b"c", "kept", 1.0, "x", at(3), before),  # was not the latest
        (b"d", "same", 2.0, "x", at(3), day), (b"d", "time", None, "x", at(3), before)], TABLE + ", ingest_date date")
    got = {bytes(r[0]): (r.withdrawn, r.left and (r.left.time, r.left.product_name))
           for r in upkeep.without_delivery(rows, day).collect()}
    assert got == {b"a": (at(9), (at(3), "old")), b"b": (at(9), None), b"c": (at(1), (at(3), "kept")),
                   b"d": (at(3), (at(3), "time"))}
    assert all(r.withdrawn is None for r in upkeep.without_delivery(rows, None).collect())


def test_withdrawal_matches_reference_sql(spark, small, scratch):
    out = os.path.join(scratch, "table")
    got = upkeep.withdraw_delivery_day(spark, small, out=out)
    cols, want = sql_rows(duck(small), upkeep.WITHDRAW_DELIVERY_DAY_SQL)
    assert want and rows_of(got, cols) == want
    served = spark.read.parquet(out)
    assert set(served.columns) == set(TABLE_COLUMNS)
    pair = ["product_name_sha256", "ecommerce_name"]
    assert served.select(*pair).distinct().count() == served.count()
    assert got.where("restored_time is null").join(served, pair).isEmpty()
    assert got.where("restored_time is not null").join(served, pair).where(
        "restored_time <> ingest_timestamp_utc").isEmpty()


def history(spark, rows):
    return batch_prices_of(valid(spark.createDataFrame(rows, OBS)))


def test_history_is_the_same_in_any_order(spark, scratch):
    def seen(day, price, name="Tea"):
        return name, price, f"2025-01-{day:02} 3:00:00", "ecommerce_01"

    first = [seen(1, 5.0), seen(2, 5.0), seen(4, 5.0), seen(5, 7.0), seen(1, 1.0, "Milk")]
    # Splits an interval, lowers a known price, continues one, and repeats a row.
    later = [[seen(3, 6.0)], [seen(5, 5.0), seen(1, 5.0)], [seen(6, 5.0), seen(6, 20_000.0)]]
    want = rows_of(intervals_of(history(spark, [*first, *sum(later, [])])))
    assert len(want) == 4
    for n, order in enumerate([later, later[::-1], [*later, *later]]):
        path = os.path.join(scratch, f"{n}")
        upkeep.store_history(history(spark, first), path)
        for i, rows in enumerate(order):
            new = os.path.join(scratch, f"{n}-{i}")
            got = upkeep.extend_history(spark, path, spark.createDataFrame(rows, OBS), new)
            path = new
        assert rows_of(got) == want


def test_extended_history_equals_one_made_from_all_rows(spark, small):
    from tidemark.sources.landing import ingest_landing_files
    columns = ["product_name", "sale_price", "ingest_timestamp_utc", "ecommerce_name"]
    good = ingest_landing_files(spark, small).where(F.col("reason").isNull()).select(*columns)
    every = spark.read.parquet(os.path.join(small, "price_observations.parquet")).select(*columns).unionByName(good)
    assert rows_of(upkeep.extend_price_history(spark, small)) == rows_of(intervals_of(batch_prices_of(valid(every))))
