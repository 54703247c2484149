"""The trusted bases of all price analytics: keyed observations, valid
observations and batch prices.

``keyed`` adds the product key, display name and lenient parsed time to every
delivered row. ``valid_rows`` keeps rows that can be trusted; ``valid`` is one
row per distinct (key, platform, time, price); ``batch_prices`` is the lowest
of those prices per (key, platform, time). Each step is an aggregation with a
map-side partial, so a product holding a large share of the rows is reduced
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import sql_text as S
from tidemark.functions.names import clean_name, key_text, product_key
from tidemark.operators.times import with_parsed_times
from tidemark.operators.latest import latest_per_key, lowest_price_first
from tidemark.sources.tables import read_table, spread

ACCEPTED_PLATFORMS = ("ecommerce_01", "ecommerce_02")
PRICE_MIN = 0.0
PRICE_MAX = 10000.0

KEY = "product_name_sha256"
PLATFORM = "ecommerce_name"
TS = "ingest_timestamp_utc"
PAIR = [KEY, PLATFORM]


def observations(spark: SparkSession, root: str) -> DataFrame:
    """The delivered observation rows, spread over all cores when the scan
    has fewer splits than cores (every row is cleaned and hashed next)."""
    return spread(read_table(spark, root, "price_observations"))


def keyed(obs: DataFrame) -> DataFrame:
    """Delivered rows plus ``key`` (binary), ``display_name`` and ``batch_time``."""
    timed = with_parsed_times(obs, TS, "batch_time")
    return timed.select(
        *obs.columns,
        product_key("product_name").alias("key"),
        clean_name("product_name").alias("display_name"),
        "batch_time",
    )


def price_ok(price: str = "sale_price"):
    """Price present, not NaN, within the accepted range (bounds inclusive)."""
    p = F.col(price)
    return p.isNotNull() & ~F.isnan(p) & (p >= PRICE_MIN) & (p <= PRICE_MAX)


def valid_rows(obs: DataFrame, *more: str) -> DataFrame:
    """Typed rows that pass every row-level rule, one per delivered row, with
    the delivered columns ``more``."""
    k = keyed(obs)
    return (k.where(F.col("product_name").isNotNull()
                    & F.col(PLATFORM).isin(*ACCEPTED_PLATFORMS)
                    & price_ok()
                    & F.col("batch_time").isNotNull())
            .select(F.col("key").alias(KEY), PLATFORM,
                    F.col("batch_time").alias(TS), "sale_price", *more))


def valid(obs: DataFrame) -> DataFrame:
    """One row per distinct (key, platform, time, price); ``n_rows`` = valid rows."""
    return (valid_rows(obs).groupBy(KEY, PLATFORM, TS, "sale_price")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def batch_prices_of(valid_obs: DataFrame) -> DataFrame:
    """Lowest price and number of distinct prices per (key, platform, time)."""
    return (valid_obs.groupBy(KEY, PLATFORM, TS)
            .agg(F.min("sale_price").alias("price"), F.count(F.lit(1)).alias("n_prices")))


def batch_prices(spark: SparkSession, root: str) -> DataFrame:
    """The batch price of every pair at every batch time it was seen."""
    return batch_prices_of(valid(observations(spark, root)))


def valid_observations(spark: SparkSession, root: str) -> DataFrame:
    """Clean, typed and deduplicated price observations."""
    return valid(observations(spark, root))


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Latest price of each product on each platform over all observations.

    Rows need a title, a platform (compared exactly as delivered) and a
    parseable time. Among rows tied on the latest time the lowest price wins,
    then the greatest display name, so the result is deterministic.
    """
    k = keyed(observations(spark, root))
    rows = (k.where(F.col("product_name").isNotNull() & F.col(PLATFORM).isNotNull()
                    & F.col("batch_time").isNotNull())
            .select(F.col("key").alias(KEY), PLATFORM, F.col("display_name").alias("product_name"),
                    "sale_price", F.col("batch_time").alias(TS)))
    return latest_per_key(rows, PAIR, TS, tie_break=[lowest_price_first(), F.col("product_name")])


def product_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key text and binary key of every distinct raw title."""
    names = observations(spark, root).select("product_name").distinct()
    return names.select("product_name", key_text("product_name").alias("key_text"),
                        product_key("product_name").alias(KEY))


def display_names(spark: SparkSession, root: str) -> DataFrame:
    """Display name of every distinct raw title."""
    names = observations(spark, root).select("product_name").distinct()
    return names.select("product_name", clean_name("product_name").alias("display_name"))


# Reference SQL (DuckDB) for the queries above, over views named as the tables.

LATEST_PRICES_SQL = f"""WITH {S.KEYED},
rows AS (
  SELECT key AS product_name_sha256, ecommerce_name, display_name AS product_name, sale_price,
         batch_time AS ingest_timestamp_utc
  FROM keyed
  WHERE product_name IS NOT NULL AND ecommerce_name IS NOT NULL AND batch_time IS NOT NULL)
SELECT product_name_sha256, ecommerce_name, product_name, sale_price, ingest_timestamp_utc
FROM (SELECT *, row_number() OVER (PARTITION BY product_name_sha256, ecommerce_name
                                   ORDER BY {S.TIE_ORDER}) AS rn FROM rows)
WHERE rn = 1"""

VALID_OBSERVATIONS_SQL = f"""WITH {S.VALID}
SELECT product_name_sha256, ecommerce_name, ingest_timestamp_utc, sale_price, n_rows FROM valid"""

BATCH_PRICES_SQL = f"""WITH {S.VALID}
SELECT product_name_sha256, ecommerce_name, ingest_timestamp_utc, price, n_prices FROM bp"""

PRODUCT_KEY_SQL = f"""SELECT product_name, {S.key_text('product_name')} AS key_text,
       {S.product_key('product_name')} AS product_name_sha256
FROM (SELECT DISTINCT product_name FROM price_observations)"""

CLEAN_PRODUCT_NAME_SQL = f"""SELECT product_name, {S.display_name('product_name')} AS display_name
FROM (SELECT DISTINCT product_name FROM price_observations)"""
