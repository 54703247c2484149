"""Streaming jobs against the batch queries, each with one restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.helpers import rows_of
from tidemark.plans import analytics, diagnostics, observations
from tidemark.sources import landing
from tidemark.sources.tables import read_table
from tidemark.streaming import jobs
from tidemark.streaming.batches import BatchLog

HALF = dt.date(2025, 2, 10)


@pytest.fixture()
def in_two_calls(spark, small, scratch):
    """Run a job over the older folders, then again over all, from its checkpoint."""
    def run(job, table="price_observations", first=f"ingest_date < date'{HALF}'", **options):
        files, out = os.path.join(scratch, "files"), os.path.join(scratch, "out")
        rows = read_table(spark, small, table)
        for part in (rows.where(first), rows.where(f"not ({first})")):
            part.coalesce(2).write.mode("append").parquet(files)
            done = job(jobs.file_stream(spark, files, rows.schema), out, os.path.join(scratch, "checkpoint"), **options)
        return out, done
    return run


def test_dedup(spark, small, in_two_calls):
    out, _ = in_two_calls(jobs.dedup_stream)
    assert rows_of(spark.read.parquet(out), jobs.DEDUP_KEY) == rows_of(diagnostics.dedup_observations(spark, small), jobs.DEDUP_KEY)


def test_dedup_forgets_old_keys(spark, scratch):
    files, out = os.path.join(scratch, "files"), os.path.join(scratch, "out")
    schema = "product_name string, ingest_timestamp_utc string, ecommerce_name string, sale_price double, ingest_date date"
    held = []
    for day in range(1, 13):
        date = dt.date(2025, 1, day)
        rows = [("always", "t", "p", 1.0, date), (f"day {day}", "t", "p", 1.0, date), (f"day {max(day - 1, 1)}", "t", "p", 1.0, date)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(files)
        query = jobs.dedup_stream(jobs.file_stream(spark, files, spark.createDataFrame([], schema).schema), out,
                                  os.path.join(scratch, "checkpoint"), keep_days=3)
        held.append(query.lastProgress.stateOperators[0].numRowsTotal)
    names = [r.product_name for r in spark.read.parquet(out).collect()]
    assert sorted(n for n in names if n != "always") == sorted(f"day {d}" for d in range(1, 13))
    assert 1 < names.count("always") < 6
    assert max(held) <= 8 and held[-1] == held[-2] == held[-3]


def test_seen_keys_lie_on_disk(spark, scratch):
    files, checkpoint = os.path.join(scratch, "files"), os.path.join(scratch, "checkpoint")
    spark.sql("select 'Tea' product_name, '2025-01-01 3:00:00' ingest_timestamp_utc, 'ecommerce_01' ecommerce_name, 1d sale_price").write.parquet(files)
    jobs.dedup_stream(jobs.file_stream(spark, files, spark.read.parquet(files).schema), os.path.join(scratch, "out"), checkpoint)
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == 1
    state = {os.path.splitext(name)[1] for _, _, names in os.walk(os.path.join(checkpoint, "state")) for name in names}
    assert ".changelog" in state and ".delta" not in state
    assert all(spark.conf.get(k, None) is None for k in jobs.STATE_ON_DISK)


def test_volume(spark, small, in_two_calls):
    out, _ = in_two_calls(lambda *a: jobs.volume_stream(spark, *a))
    want = analytics.batch_volume_monitor(spark, small)
    assert rows_of(jobs.volume_view(spark, out), want.columns) == rows_of(want)


def test_latest_prices(spark, small, in_two_calls):
    out, _ = in_two_calls(lambda *a: jobs.latest_price_stream(spark, *a))
    cols = ["product_name_sha256", "ecommerce_name", "ingest_timestamp_utc"]
    view = jobs.latest_price_view(spark, out).where("ecommerce_name in ('ecommerce_01', 'ecommerce_02')")
    assert rows_of(view, cols) == rows_of(observations.latest_prices(spark, small).where(
        "ecommerce_name in ('ecommerce_01', 'ecommerce_02')"), cols)


def test_price_changes(spark, small, in_two_calls):
    out, _ = in_two_calls(lambda *a: jobs.price_change_stream(spark, *a))
    want = analytics.price_changes(spark, small)
    assert rows_of(jobs.price_change_view(spark, out), want.columns) == rows_of(want)


def test_batches_open_only_the_parts_they_touch(spark, scratch):
    files, out = os.path.join(scratch, "files"), os.path.join(scratch, "out")
    schema = "product_name string, sale_price double, ingest_timestamp_utc string, ecommerce_name string"
    for day in (1, 2):
        names = [f"item {i}" for i in range(50)] if day == 1 else ["item 7"]
        rows = [(n, float(day), f"2025-01-0{day} 3:00:00", "ecommerce_01") for n in names]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(files)
        stream = jobs.file_stream(spark, files, spark.createDataFrame([], schema).schema)
        jobs.price_change_stream(spark, stream, out, os.path.join(scratch, "checkpoint"), buckets=16)
    log = BatchLog(spark, out)
    first, second = log.entries()
    assert len(first["parts"]["batch_prices"]) > 10 and len(second["parts"]["batch_prices"]) == 1
    assert len(log.paths("batch_prices", set(second["parts"]["batch_prices"]))) == 2
    assert [(r.prev_price, r.price) for r in jobs.price_change_view(spark, out).collect()] == [(1.0, 2.0)]


def test_batches_write_new_events_only_until_a_late_row_comes(spark, scratch):
    files, out = os.path.join(scratch, "files"), os.path.join(scratch, "out")
    schema = "product_name string, sale_price double, ingest_timestamp_utc string, ecommerce_name string"
    written = []
    for day, price in ((1, 1.0), (3, 3.0), (4, 4.0), (2, 3.0), (5, 5.0)):
        rows = [(n, price, f"2025-01-0{day} 3:00:00", "ecommerce_01") for n in (["late"] if day == 2 else ["late", "steady"])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(files)
        jobs.price_change_stream(spark, jobs.file_stream(spark, files, spark.createDataFrame([], schema).schema), out,
                                 os.path.join(scratch, "checkpoint"), buckets=4)
        written.append(spark.read.schema(jobs.EVENT_SCHEMA).parquet(BatchLog(spark, out).entries()[-1]["outputs"]["events"]).count())
    assert written == [0, 2, 2, 2, 2]
    events = sorted((r.ingest_timestamp_utc.day, r.prev_price, r.price) for r in jobs.price_change_view(spark, out).collect())
    # The late row of day 2 took the place of its listing's change on day 3.
    assert events == [(2, 1.0, 3.0), (3, 1.0, 3.0), (4, 3.0, 4.0), (4, 3.0, 4.0), (5, 4.0, 5.0), (5, 4.0, 5.0)]


def test_landing(spark, small, in_two_calls):
    out, _ = in_two_calls(lambda *a: jobs.validate_landing_stream(spark, *a), "feed_files", "file_path < 'ingest_date=2025-04-07'")
    want = landing.ingest_landing_files(spark, small)
    got = jobs.landed_records(spark, out)
    assert rows_of(got, want.columns) == rows_of(want)
