"""Offers, pack sizes and recovered days."""

from __future__ import annotations

import datetime as dt
import os

from tests.helpers import rows_of
from tidemark.functions.times import bad_ingest_ts
from tidemark.plans import analytics, market, upkeep
from tidemark.plans.observations import PAIR, batch_prices
from tidemark.sources.tables import read_table


def test_pack_sizes(spark):
    sizes = {
        "Shampoo 250 ML": (250.0, "ml"), "Oil 1.5l": (1500.0, "ml"), "Soap 3 x 80g": (240.0, "g"), "แชมพู ๒๕๐ มล.": (250.0, "ml"),
        "ข้าว 5กก": (5000.0, "g"), "Gel 0.5 kg (new)": (500.0, "g"), "ผง 12x 10 กรัม": (120.0, "g"), "Tea 1,500 ml": None,
        "A4g": None, "Mask 05 g": None, "Pot 0 ml": None, "10 gb": None, "Milk 2 l, 500 ml": (2000.0, "ml"), "Tea": None}
    got = spark.createDataFrame([(t,) for t in sizes], "title string").select("title", market.pack_size("title").alias("s")).collect()
    assert {r.title: r.s and tuple(r.s) for r in got} == sizes


def test_unit_prices_leave_out_listings_of_several_sizes(spark, small):
    got = market.unit_prices(spark, small).collect()
    prices = {(bytes(r[0]), r[1]): r.last_price for r in analytics.product_lifespan(spark, small).collect()}
    assert got and len({(bytes(r[0]), r[1]) for r in got}) == len(got)
    assert all(r.price == prices[bytes(r[0]), r[1]] and abs(r.unit_price * r.amount / 100 - r.price) < 1e-6 for r in got)


def test_times_from_file_names(spark):
    names = {"d/ecommerce_product_20250620T030330.csv": dt.datetime(2025, 6, 20, 3, 3, 30), "d/ecommerce_product_20250620T030330_a.csv":
             dt.datetime(2025, 6, 20, 3, 3, 30), "d/ecommerce_product_20250231T030330_a.csv": None, "d/other.csv": None}
    got = spark.createDataFrame([(n,) for n in names], "source_file string").select("source_file", upkeep.time_of_file()).collect()
    assert dict(map(tuple, got)) == names


def test_recovered_days_no_longer_fail(spark, small, scratch):
    out = os.path.join(scratch, "out")
    listed = upkeep.recover_failed_days(spark, small, out)
    assert listed.count() > 0 and listed.groupBy("source_file").agg({"batch_time": "count"}).count() > 0
    corrected, aside = (spark.read.parquet(os.path.join(out, p)) for p in ("corrected", "set_aside"))
    assert corrected.count() + aside.count() == read_table(spark, small, "price_observations").count()
    bad = corrected.where(bad_ingest_ts("ingest_timestamp_utc"))
    assert bad.count() == 0
    assert len(rows_of(spark.read.parquet(os.path.join(out, "prices")), PAIR)) >= read_table(spark, small, "current_prices").count()
