"""Keeping the current-price table and the price history right after the loads:
prices that the daily runs missed, deliveries that have to be withdrawn, and
history that newly landed files change.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import sql_text as S
from tidemark.functions.times import parse_ingest_ts
from tidemark.operators.incremental import TABLE_COLUMNS, upsert
from tidemark.plans.analytics import intervals_of
from tidemark.plans.loads import cleaned, replay
from tidemark.plans.observations import KEY, PAIR, PLATFORM, TS, batch_prices_of, latest_prices, observations, valid
from tidemark.session import work_dir
from tidemark.sources.landing import land_records, landing_records, read_landed
from tidemark.sources.tables import read_table, write_table, written

# Missed prices ----------------------------------------------------------------


def check_prices(table: DataFrame, latest: DataFrame) -> DataFrame:
    """``latest`` (one row per listing, in the table's columns) with
    ``table_time``, the newest time ``table`` has for the listing, and
    ``status``: missing, stale or current."""
    held = table.groupBy(*PAIR).agg(F.max(TS).alias("table_time"), F.lit(True).alias("held"))
    status = F.when(F.col("held").isNull(), "missing").when(
        F.col("table_time").isNull() | (F.col("table_time") < F.col(TS)), "stale").otherwise("current")
    return latest.join(held, PAIR, "left").select(*TABLE_COLUMNS, "table_time", status.alias("status"))


def repaired(table: DataFrame, checked: DataFrame) -> DataFrame:
    """``table`` with the stale and missing listings of ``checked`` brought up
    to date; all other rows stay as they are."""
    return upsert(table, checked.where("status <> 'current'").select(*TABLE_COLUMNS))


def repair_missed_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which listings the scheduled loads left missing or behind their latest
    observation; the repaired table is written to ``out``."""
    runs = [(r["run_id"], r["ingest_date"]) for r in read_table(spark, root, "load_schedule").collect()]
    table, _ = replay(spark, read_table(spark, root, "current_prices"), cleaned(observations(spark, root)), runs,
                      work_dir(spark, "replay"), runs_per_commit=max(len(runs), 1))
    checked = written(check_prices(table, latest_prices(spark, root)), "checked_prices")
    write_table(repaired(table, checked), out or work_dir(spark, "repaired_prices"))
    return checked.select(*PAIR, "status", "table_time", F.col(TS).alias("latest_time"), "sale_price")


# Withdrawn deliveries -----------------------------------------------------------


def without_delivery(rows: DataFrame, day: dt.date | None) -> DataFrame:
    """Per listing of ``rows`` (the table's columns and ``ingest_date``, null
    for rows of no delivery): ``withdrawn``, the newest time delivered on
    ``day``, and ``left``, the latest of the other rows. Of rows at one time
    the one with the lowest price counts."""
    gone = F.coalesce(F.col("ingest_date") == F.lit(day).cast("date"), F.lit(False))
    row = F.struct(F.col(TS).alias("time"), (-F.col("sale_price")).alias("order"), "product_name", "sale_price")
    return rows.groupBy(*PAIR).agg(F.max(F.when(gone, F.col(TS))).alias("withdrawn"), F.max(F.when(~gone, row)).alias("left"))


def withdraw_delivery_day(spark: SparkSession, root: str, day: dt.date | None = None, out: str | None = None) -> DataFrame:
    """The listings whose latest price was delivered on ``day`` (by default the
    last one) and what they go back to; the table without that delivery is
    written to ``out``. Listings with no other row leave it."""
    obs = observations(spark, root)
    day = day or obs.agg(F.max("ingest_date")).first()[0]
    delivered = cleaned(obs.where("product_name is not null")).select(*TABLE_COLUMNS, "ingest_date")
    earlier = read_table(spark, root, "current_prices").select(*TABLE_COLUMNS, F.lit(None).cast("date").alias("ingest_date"))
    rows = delivered.unionByName(earlier).dropna(subset=[*PAIR, TS])
    listings = written(without_delivery(rows, day), "withdrawal")
    served = listings.where("left is not null").select(
        KEY, "left.product_name", "left.sale_price", PLATFORM, F.col("left.time").alias(TS))
    write_table(served, out or work_dir(spark, "restored_prices"))
    return listings.where("withdrawn is not null and (left is null or withdrawn >= left.time)").select(
        *PAIR, F.col("withdrawn").alias("withdrawn_time"), F.col("left.time").alias("restored_time"),
        "left.product_name", "left.sale_price")


# Failed days --------------------------------------------------------------------


def time_of_file(file: str = "source_file"):
    """The batch time in the name of a delivered file; NULL if it has none, or
    none that exists."""
    stamp = r"ecommerce_product_(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)[_.]"
    year, month, day, hour, minute, second = (F.regexp_extract(file, stamp, i) for i in range(1, 7))
    return parse_ingest_ts(F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), hour, F.lit(":"), minute, F.lit(":"), second))


def recover_failed_days(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows whose batch time is missing or unreadable, with the time that their
    file's name gives them.

    Under ``out``, the corrected rows are written by delivery day, those that
    stay unreadable are set aside, and the table is written that the load
    schedule makes of the corrected rows, now that no day fails on a time.
    """
    out = out or work_dir(spark, "recovered_days")
    obs = observations(spark, root)
    judged = obs.select("*", parse_ingest_ts(TS).isNull().alias("_unread"), time_of_file().alias("batch_time"))
    aside = F.col("_unread") & F.col("batch_time").isNull() & F.col(TS).isNotNull()
    fixed = F.when(F.col("_unread") & F.col("batch_time").isNotNull(), F.col("batch_time").cast("string")).otherwise(F.col(TS))
    judged.where(~aside).select(*(fixed.alias(c) if c == TS else c for c in obs.columns)).write.partitionBy("ingest_date").parquet(
        os.path.join(out, "corrected"))
    write_table(judged.where(aside).select(*obs.columns), os.path.join(out, "set_aside"))
    runs = [(r.run_id, r.ingest_date) for r in read_table(spark, root, "load_schedule").collect()]
    table, _ = replay(spark, read_table(spark, root, "current_prices"), cleaned(spark.read.parquet(os.path.join(out, "corrected"))),
                      runs, os.path.join(out, "runs"), runs_per_commit=len(runs) or 1)
    write_table(table, os.path.join(out, "prices"))
    return judged.where("_unread").select("source_file", "line_no", "ingest_date", TS, "batch_time")


# Price history ------------------------------------------------------------------


def store_history(prices: DataFrame, path: str) -> None:
    """Write the batch prices and their validity intervals under ``path``.

    The intervals alone do not tell which batches they span, which a late
    record or a lower price for a known batch needs.
    """
    write_table(prices.select(*PAIR, TS, "price"), os.path.join(path, "batches"))
    write_table(intervals_of(prices.sparkSession.read.parquet(os.path.join(path, "batches"))), os.path.join(path, "intervals"))


def extend_history(spark: SparkSession, path: str, obs: DataFrame, out: str) -> DataFrame:
    """The history stored at ``path`` after adding the observations ``obs``,
    written to ``out``.

    Only the intervals of listings with new batches or lower prices are made
    anew. Adding the same rows again changes nothing, nor does their order.
    """
    old, intervals = (spark.read.parquet(os.path.join(path, part)) for part in ("batches", "intervals"))
    fresh = os.path.join(out, "added")
    write_table(batch_prices_of(valid(obs)).select(*PAIR, TS, "price"), fresh)
    new = spark.read.parquet(fresh)
    batches = os.path.join(out, "batches")
    write_table(old.unionByName(new).groupBy(*PAIR, TS).agg(F.min("price").alias("price")), batches)
    known = old.select(*PAIR, TS, F.col("price").alias("known"))
    touched = new.join(known, [*PAIR, TS], "left").where("known is null or price < known").select(*PAIR).distinct()
    again = intervals_of(spark.read.parquet(batches).join(touched, PAIR, "left_semi"))
    write_table(intervals.join(touched, PAIR, "left_anti").unionByName(again), os.path.join(out, "intervals"))
    return spark.read.parquet(os.path.join(out, "intervals"))


def extend_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The price history of all observations, brought up to date with the good
    records of the newly landed files."""
    stored = work_dir(spark, "price_history")
    store_history(batch_prices_of(valid(observations(spark, root))), stored)
    landed = land_records(landing_records(read_table(spark, root, "feed_files")), work_dir(spark, "landing"))
    return extend_history(spark, stored, read_landed(spark, landed, "good"), work_dir(spark, "price_history"))


# Reference SQL (DuckDB), over views named as the tables.

WITHDRAW_DELIVERY_DAY_SQL = f"""WITH {S.CLEANED},
rows AS (
  SELECT c.*, ingest_date = (SELECT max(ingest_date) FROM price_observations) AS gone
  FROM (SELECT product_name_sha256, ecommerce_name, ingest_timestamp_utc AS t, product_name, sale_price, ingest_date FROM cleaned) c
  UNION ALL
  SELECT product_name_sha256, ecommerce_name, ingest_timestamp_utc, product_name, sale_price, NULL, false FROM current_prices),
pairs AS (
  SELECT product_name_sha256, ecommerce_name, max(t) FILTER (WHERE gone) AS withdrawn_time,
         max(t) FILTER (WHERE NOT gone) AS restored_time
  FROM rows WHERE product_name_sha256 IS NOT NULL AND ecommerce_name IS NOT NULL AND t IS NOT NULL GROUP BY ALL)
SELECT product_name_sha256, ecommerce_name, withdrawn_time, restored_time FROM pairs
WHERE withdrawn_time IS NOT NULL AND (restored_time IS NULL OR withdrawn_time >= restored_time)"""
