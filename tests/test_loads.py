"""First loads, daily incremental runs, upserts and the scheduled replay."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators.incremental import upsert
from tidemark.plans import loads
from tidemark.plans.diagnostics import dedup_rows
from tidemark.sources.tables import CURRENT_SCHEMA, read_table

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
DAY1 = [("Tea", 10.0, "2024-03-01 3:00:00", "ecommerce_01"),
        ("TEA!", 11.0, "2024-03-01 3:00:00", "ecommerce_01"),
        ("Soap", 20.0, "2024-03-01 3:00:00", "ecommerce_02"),
        ("Rice", 5.0, "2024-03-01 3:00:00", "ecommerce_01")]
DAY2 = [("tea", 12.0, "2024-03-02 3:00:00", "ecommerce_01"),
        ("tea", 13.0, "2024-03-02 15:00:00", "ecommerce_01"),
        ("Milk", 30.0, "2024-03-02 3:00:00", "ecommerce_01"),
        ("Milk", 31.0, "2024-03-02 15:00:00", "ecommerce_02"),
        ("Soap", 21.0, "2024-03-01 3:00:00", "ecommerce_02"),
        ("Salt", 2.0, "2024-02-28 3:00:00", "ecommerce_02")]
RAW = "product_name string, sale_price double, ingest_timestamp_utc string, ecommerce_name string, ingest_date date"


def obs(spark, *days):
    rows = [r + (d,) for d, day in days for r in day]
    return spark.createDataFrame(rows, RAW)


def short(df):
    return sorted((r["product_name"], r["ecommerce_name"][-2:], r["sale_price"]) for r in df.collect())


def test_first_load_keeps_every_row(spark):
    t = loads.load_initial(obs(spark, (D1, DAY1)), D1)
    assert short(t) == [("rice", "01", 5.0), ("soap", "02", 20.0), ("tea", "01", 10.0), ("tea", "01", 11.0)]


def test_incremental_defaults(spark):
    o = obs(spark, (D1, DAY1), (D2, DAY2))
    t1 = loads.load_initial(o, D1)
    t2 = loads.run_incremental(spark, o, t1, D2)
    assert short(t2) == [("milk", "02", 31.0), ("rice", "01", 5.0), ("soap", "02", 20.0),
                         ("tea", "01", 13.0), ("tea", "01", 13.0)]
    again = loads.run_incremental(spark, o, t2, D2)
    assert short(again) == short(t2)


def test_empty_target_loads_nothing(spark):
    o = obs(spark, (D2, DAY2))
    empty = spark.createDataFrame([], CURRENT_SCHEMA)
    assert loads.run_incremental(spark, o, empty, D2).count() == 0


def test_corrected_options(spark):
    o = obs(spark, (D1, DAY1), (D2, DAY2))
    t1 = loads.load_initial(o, D1, dedup=True)
    assert short(t1) == [("rice", "01", 5.0), ("soap", "02", 20.0), ("tea", "01", 10.0)]
    t2 = loads.run_incremental(spark, o, t1, D2, per_platform=True)
    assert short(t2) == [("milk", "01", 30.0), ("milk", "02", 31.0), ("rice", "01", 5.0),
                         ("soap", "02", 20.0), ("tea", "01", 13.0)]


def test_bad_text_fails_the_run(spark):
    bad = [("Tea", 1.0, "2024-03-02T03:00:00", "ecommerce_01")]
    o = obs(spark, (D1, DAY1), (D2, DAY2 + bad))
    with pytest.raises(loads.LoadFailed):
        loads.load_initial(o, D2)
    with pytest.raises(loads.LoadFailed):
        loads.run_incremental(spark, o, loads.load_initial(o, D1), D2)


def test_exact_text_dedup(spark):
    extra = [("Tea", 9.0, "2024-03-01 3:00:00", "ecommerce_01"),
             ("Tea", 8.0, "2024-03-01 03:00:00", "ecommerce_01")]
    d = dedup_rows(obs(spark, (D1, DAY1 + extra)))
    got = sorted((r["product_name"], r["ingest_timestamp_utc"], r["sale_price"]) for r in d.collect())
    assert got == [("Rice", "2024-03-01 3:00:00", 5.0), ("Soap", "2024-03-01 3:00:00", 20.0),
                   ("TEA!", "2024-03-01 3:00:00", 11.0), ("Tea", "2024-03-01 03:00:00", 8.0),
                   ("Tea", "2024-03-01 3:00:00", 9.0)]


def test_upsert_null_keys_never_match(spark):
    target = spark.createDataFrame(
        [(b"k", "a", 1.0, "ecommerce_01", None), (None, "b", 2.0, "ecommerce_01", None)], CURRENT_SCHEMA)
    source = spark.createDataFrame(
        [(b"k", "a2", None, "ecommerce_01", None), (None, "b2", 3.0, "ecommerce_01", None)], CURRENT_SCHEMA)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for most in (usual, "-1"):  # with the source broadcast, and with both sides shuffled
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
        got = sorted((r["product_name"], r["sale_price"]) for r in upsert(target, source).collect())
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
        assert got == [("a2", None), ("b", 2.0), ("b2", 3.0)]


def _sequential(spark, initial, o, runs):
    """Brute force: apply each run on its own, one after the other."""
    t = initial
    for _, day in sorted(runs):
        try:
            t = spark.createDataFrame(loads.run_incremental(spark, o, t, day).collect(), CURRENT_SCHEMA)
        except loads.LoadFailed:
            pass
    return t


def test_replay_matches_runs_one_by_one_and_resumes(spark, small, scratch):
    o = read_table(spark, small, "price_observations")
    initial = read_table(spark, small, "current_prices")
    days = sorted(r[0] for r in o.select("ingest_date").distinct().collect())[:12]
    runs = [(i, d) for i, d in enumerate(days + [days[3], days[0]], start=1)]
    brute = _sequential(spark, initial, o, runs)
    table, journal = loads.replay(spark, initial, loads.cleaned(o), runs, os.path.join(scratch, "a"))
    assert len(os.listdir(os.path.join(scratch, "a", "deltas"))) == 1  # these runs' rows come from one pass
    cols = loads.TABLE_COLUMNS
    assert table.select(*cols).exceptAll(brute.select(*cols)).count() == 0
    assert brute.select(*cols).exceptAll(table.select(*cols)).count() == 0
    outcomes = {r["run_id"]: r["outcome"] for r in journal.collect()}
    assert outcomes[len(runs)] == "unchanged" and outcomes[len(runs) - 1] == "unchanged"
    state = os.path.join(scratch, "b")
    with pytest.raises(loads.Stopped):
        loads.replay(spark, initial, loads.cleaned(o), runs, state, stop_after=5)
    resumed, journal2 = loads.replay(spark, initial, loads.cleaned(o), runs, state)
    assert resumed.select(*cols).exceptAll(table.select(*cols)).count() == 0
    assert table.select(*cols).exceptAll(resumed.select(*cols)).count() == 0
    assert sorted(r["run_id"] for r in journal2.collect()) == [r for r, _ in runs]


def test_replay_run_outcomes_laws(spark, small, scratch):
    from pyspark.sql import functions as F
    schedule = read_table(spark, small, "load_schedule")
    state = os.path.join(scratch, "state")
    final = loads.replay_load_schedule(spark, small, state).agg(F.max(loads.TS)).first()[0]
    # The second call finds all runs committed and applies none again.
    journal = sorted(loads.replay_run_outcomes(spark, small, state).collect(), key=lambda r: r["run_id"])
    assert [r["run_id"] for r in journal] == sorted(r["run_id"] for r in schedule.collect())
    initial_mark = read_table(spark, small, "current_prices").agg(F.max(loads.TS)).first()[0]
    mark = initial_mark
    for r in journal:
        assert r["outcome"] in ("loaded", "unchanged", "failed")
        assert r["mark_before"] == mark
        if r["outcome"] == "loaded":
            assert r["mark_after"] > r["mark_before"]
        else:
            assert r["mark_after"] == r["mark_before"]
        mark = r["mark_after"]
    assert final == mark
