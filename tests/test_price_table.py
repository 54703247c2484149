"""The price table under a lasting name: daily loads, plans and published changes."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import types as T

from tests.helpers import norm, rows_of
from tests.test_daily_job import deliver, prices
from tidemark.operators import quality
from tidemark.operators.incremental import PAIR, TABLE_COLUMNS, upsert, upsert_bucketed
from tidemark.plans import loads, price_table
from tidemark.sources.named import in_buckets, replace_table
from tidemark.sources.tables import CURRENT_SCHEMA, read_table

D1, D2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)


@pytest.fixture()
def name():
    return f"prices_{uuid.uuid4().hex[:8]}"


def test_two_days_on_one_name(spark, scratch, name):
    deliver(scratch, D1, "a.csv", "Tea,5.0,2025-01-02 3:00:00,ecommerce_01", "Pot,-9.5,2025-01-02 3:00:00,ecommerce_03")
    report = price_table.load_day(spark, scratch, name, D1, buckets=4)
    assert rows_of(report) == rows_of(quality.check_report(spark.table(name)))
    deliver(scratch, D2, "b.csv", "Tea,4.0,2025-01-03 3:00:00,ecommerce_01", "Cup,2.0,2025-01-03 3:00:00,ecommerce_01")
    report = price_table.load_day(spark, scratch, name, D2, buckets=4)
    assert prices(spark.table(name)) == [("cup", 2.0), ("pot", -9.5), ("tea", 4.0)]
    assert rows_of(report) == rows_of(quality.check_report(spark.table(name)))


def test_failed_load_leaves_the_table(spark, scratch, name):
    deliver(scratch, D1, "a.csv", "Tea,5.0,2025-01-02 3:00:00,ecommerce_01")
    price_table.load_day(spark, scratch, name, D1, buckets=4)
    deliver(scratch, D2, "b.csv", "Tea,4.0,2025-01-03T03:00:00,ecommerce_01")
    with pytest.raises(loads.LoadFailed):
        price_table.load_day(spark, scratch, name, D2, buckets=4)
    with pytest.raises(FileNotFoundError):
        price_table.load_day(spark, scratch, name, dt.date(2099, 1, 1), buckets=4)
    assert prices(spark.table(name)) == [("tea", 5.0)]
    with pytest.raises(ValueError):
        replace_table(spark.table(name).selectExpr("*", "1 as more"), name)
    assert prices(spark.table(name)) == [("tea", 5.0)]


def test_large_upsert_does_not_shuffle_the_table(spark, small, name):
    stored = read_table(spark, small, "current_prices").select(*TABLE_COLUMNS)
    table = replace_table(stored, name, keys=PAIR, buckets=4)
    time = dt.datetime(2025, 1, 1)
    new = [(bytes([i] * 32), f"new {i}", 1.0, "ecommerce_01", time) for i in range(20)] + [
        (None, "no key", 2.0, "ecommerce_01", time), (b"k" * 32, "no platform", 2.0, None, time)]
    keyed = loads.repair_keys(stored).where("product_name_sha256 is not null and ecommerce_name is not null")
    source = keyed.limit(200).selectExpr("product_name_sha256", "'changed' product_name", "cast(null as double) sale_price",
                                         "ecommerce_name", "ingest_timestamp_utc").union(spark.createDataFrame(new, CURRENT_SCHEMA))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = upsert_bucketed(table, source)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The table's side of the join: a scan of buckets, sorted where it lies.
    side = plan[plan.index("FullOuter"):]
    side = side[:side.index("Bucketed: true")]
    assert "Exchange" not in side
    assert rows_of(merged) == rows_of(upsert(stored, source))
    assert rows_of(replace_table(merged, name, keys=PAIR, placed=True)) == rows_of(upsert(stored, source))


def test_kept_rows_are_shuffled_once(spark, name):
    time = dt.datetime(2025, 1, 1)
    a, b = b"a" * 32, b"b" * 32
    table = replace_table(spark.createDataFrame([(a, "tea", 1.0, "ecommerce_01", time)], CURRENT_SCHEMA), name, keys=PAIR, buckets=4)
    rows = [(1, a, "tea", 2.0, "ecommerce_01", time), (2, a, "tea", 3.0, "ecommerce_01", time), (1, b, "pot", 4.0, None, time),
            (2, b, "pot", 5.0, None, time), (1, None, None, 6.0, "ecommerce_01", time), (2, None, None, 7.0, "ecommerce_01", time)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with in_buckets(spark.createDataFrame(rows, T.StructType([T.StructField("run_id", T.LongType()), *CURRENT_SCHEMA])), PAIR, 4) as kept:
            merged, changes = upsert_bucketed(table, loads.last_rows(kept)), price_table.table_changes(table, kept)
            for df in (merged, changes):
                assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
            assert sorted(r.sale_price for r in merged.collect()) == [3.0, 4.0, 5.0, 6.0, 7.0]
            assert sorted((r.run_id, r.change, r.sale_price) for r in changes.collect()) == [
                (1, "added", 2.0), (1, "added", 4.0), (1, "added", 6.0), (1, "removed", 1.0),
                (2, "added", 3.0), (2, "added", 5.0), (2, "added", 7.0), (2, "removed", 2.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def applied(table, changes):
    """``table`` after taking away and adding the changed rows, run by run."""
    rows = Counter(tuple(norm(r[c]) for c in TABLE_COLUMNS) for r in table.collect())
    found = sorted(changes.collect(), key=lambda r: (r.run_id, r.change == "added"))
    for r in found:
        row = tuple(norm(r[c]) for c in TABLE_COLUMNS)
        assert r.change == "added" or rows[row] > 0
        rows[row] += 1 if r.change == "added" else -1
    return sorted(rows.elements(), key=repr)


def test_changes_lead_to_the_replayed_table(spark, small, name, scratch):
    state = os.path.join(scratch, "state")
    stored = read_table(spark, small, "current_prices")
    changes = price_table.publish_table_changes(spark, small, name, state)
    final = rows_of(spark.table(name), TABLE_COLUMNS)
    runs = [(r.run_id, r.ingest_date) for r in read_table(spark, small, "load_schedule").collect()]
    rows = loads.cleaned(read_table(spark, small, "price_observations"))
    replayed, _ = loads.replay(spark, stored, rows, runs, os.path.join(scratch, "replay"), runs_per_commit=100)
    assert applied(stored, changes) == final == rows_of(replayed, TABLE_COLUMNS)
    # Nothing is left to do for another call.
    assert rows_of(price_table.publish_table_changes(spark, small, name, state)) == rows_of(changes)


def test_changes_are_published_once_after_a_stop(spark, scratch, name):
    time = dt.datetime(2024, 12, 31)
    tea = ("Tea", "tea")
    rows = [(tea[0], 5.0 + d, f"2025-01-0{d} 3:00:00", "ecommerce_01", dt.date(2025, 1, d)) for d in (1, 2, 3, 4)]
    rows += [(None, 1.0, "2025-01-03 3:00:00", "ecommerce_01", dt.date(2025, 1, 3)),
             ("Pot", 1.0, "3 January", "ecommerce_01", dt.date(2025, 1, 2))]
    obs = spark.createDataFrame(rows, "product_name string, sale_price double, ingest_timestamp_utc string, "
                                      "ecommerce_name string, ingest_date date")
    clean = loads.cleaned(obs)
    key = clean.where("product_name = 'tea'").first()[0]
    start = spark.createDataFrame([(bytes(key), "tea", p, "ecommerce_01", time) for p in (1.0, 2.0)], CURRENT_SCHEMA)
    replace_table(start, name, keys=PAIR, buckets=4)
    runs = [(i, dt.date(2025, 1, i)) for i in (1, 2, 3, 4)]
    with pytest.raises(loads.Stopped):
        price_table.publish_runs(spark, name, clean, runs, scratch, runs_per_commit=1, stop_after=3)
    spark.sql(f"DROP TABLE {name}")  # as after a restart without a metastore
    changes = price_table.publish_runs(spark, name, clean, runs, scratch, runs_per_commit=1)
    assert sorted((r.run_id, r.change, r.product_name, r.sale_price) for r in changes.where("product_name is not null").collect()) == [
        (1, "added", "tea", 6.0), (1, "added", "tea", 6.0), (1, "removed", "tea", 1.0), (1, "removed", "tea", 2.0),
        (3, "added", "tea", 8.0), (3, "added", "tea", 8.0), (3, "removed", "tea", 6.0), (3, "removed", "tea", 6.0),
        (4, "added", "tea", 9.0), (4, "added", "tea", 9.0), (4, "removed", "tea", 8.0), (4, "removed", "tea", 8.0)]
    assert [(r.run_id, r.change) for r in changes.where("product_name is null").collect()] == [(3, "added")]
    assert applied(start, changes) == rows_of(spark.table(name), TABLE_COLUMNS)
