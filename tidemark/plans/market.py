"""What the price history tells buyers and sellers: offers by product, true
discounts, reactions of the other platform, gapless daily series and prices by
size of pack.

Windows run over a listing's or a product's batches or changes, which are
bounded by the number of batch times and not by the delivered rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import sql_text as S
from tidemark.functions.names import clean_name, product_key
from tidemark.operators.similarity import title_clusters
from tidemark.plans.analytics import (
    PLATFORM_A, PLATFORM_B, intervals_of, latest_batch_per_listing, price_changes_of)
from tidemark.plans.matching import delivered_titles
from tidemark.plans.observations import KEY, PAIR, PLATFORM, TS, batch_prices, observations, valid_rows
from tidemark.sources.tables import written

DAY = 86_400


def seconds(time: str) -> Column:
    """A wall-clock time as a number, the same in every session time zone."""
    return F.unix_date(F.to_date(time)).cast("long") * DAY + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def daily_price_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing and day from its first batch to its last. Days
    without a batch carry the latest price on.

    Both platforms' prices are put side by side before the days between are
    filled in, so the filled series is neither sorted nor shuffled."""
    batch = F.struct(F.col(TS).alias("t"), F.col("price").alias("p"))
    seen = batch_prices(spark, root).groupBy(KEY, F.to_date(TS).alias("seen")).agg(
        *(F.max(F.when(F.col(PLATFORM) == p, batch)).alias(c) for c, p in (("a", PLATFORM_A), ("b", PLATFORM_B))))
    listing = Window.partitionBy(KEY)
    series = listing.orderBy("seen")
    steps = seen.select(
        KEY, "seen", F.lead("seen").over(series).alias("following"), *(F.last(c, ignorenulls=True).over(series).alias(c) for c in "ab"),
        *(F.max(F.when(F.col(c).isNotNull(), F.col("seen"))).over(listing).alias(f"{c}_end") for c in "ab"))
    days = steps.select("*", F.explode(F.sequence("seen", F.coalesce(F.date_sub("following", 1), "seen"))).alias("day")).select(
        KEY, "day", *(F.when(F.col("day") <= F.col(f"{c}_end"), F.col(c)).alias(c) for c in "ab"))
    sides = F.array(F.struct(F.lit(PLATFORM_A).alias(PLATFORM), F.col("a").alias("last"), F.col("b.p").alias("other_price")),
                    F.struct(F.lit(PLATFORM_B).alias(PLATFORM), F.col("b").alias("last"), F.col("a.p").alias("other_price")))
    return days.select(KEY, "day", F.inline(F.filter(sides, lambda s: s.last.isNotNull()))).select(
        *PAIR, "day", F.col("last.t").alias("batch_time"), F.col("last.p").alias("price"),
        (F.col("day") > F.to_date("last.t")).alias("carried"), "other_price")


def real_discounts(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Every price cut, held against the lowest price of the ``days`` before."""
    cut = intervals_of(batch_prices(spark, root)).withColumn("_s", seconds("valid_from"))
    series = Window.partitionBy(*PAIR).orderBy("_s")
    # The price in force when the days begin was set before them.
    at_start = F.last("price").over(series.rangeBetween(Window.unboundedPreceding, -days * DAY))
    since = F.min("price").over(series.rangeBetween(-days * DAY, -1))
    rows = cut.select(*PAIR, F.col("valid_from").alias("cut_time"), F.lag("price").over(series).alias("old_price"),
                      F.col("price").alias("new_price"), F.least(at_start, since).alias("low_30d"), at_start.isNotNull().alias("full_window"))
    old, new, low = F.col("old_price"), F.col("new_price"), F.col("low_30d")
    return rows.where(new < old).select(
        *PAIR, "cut_time", "old_price", "new_price", "low_30d", ((old - new) / old * 100).alias("claimed_pct"),
        F.when(low != 0, (low - new) / low * 100).alias("real_pct"), "full_window")


def competitor_price_response(spark: SparkSession, root: str, hours: int = 168) -> DataFrame:
    """For each price change of a product listed on both platforms, the other
    platform's first later change in the same direction within ``hours``."""
    prices = written(batch_prices(spark, root), "batch_prices")
    both = prices.groupBy(KEY).agg(F.count_distinct(PLATFORM).alias("n")).where("n > 1").select(KEY)
    changes = price_changes_of(prices.join(both, KEY, "left_semi")).select(
        *PAIR, TS, "price", F.when(F.col("price") > F.col("prev_price"), "up").otherwise("down").alias("direction"), seconds(TS).alias("_s"))
    later = Window.partitionBy(KEY, "direction").orderBy("_s").rangeBetween(1, hours * 3600)
    change = F.struct(F.col("_s").alias("s"), F.col(TS).alias("t"), F.col("price").alias("p"))
    a, b = (F.min(F.when(F.col(PLATFORM) == p, change)).over(later) for p in (PLATFORM_A, PLATFORM_B))
    return changes.withColumn("_r", F.when(F.col(PLATFORM) == PLATFORM_A, b).otherwise(a)).select(
        *PAIR, TS, "price", "direction", F.col("_r.t").alias("response_time"), F.col("_r.p").alias("response_price"),
        ((F.col("_r.s") - F.col("_s")) / 3600).alias("lag_hours"))


def best_offers(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """The cheapest current offer of each product, whose spellings are taken
    together. Listings not seen for more than ``days`` are no offers."""
    last = written(latest_batch_per_listing(batch_prices(spark, root)), "latest_offers")
    newest = F.to_date(last.agg(F.max("last.t")).scalar())
    current = last.where(F.datediff(newest, F.to_date("last.t")) <= days)
    titles = delivered_titles(spark, root)
    clusters = title_clusters(titles).select(KEY, "cluster_id")
    price = F.col("last.p")
    best = current.join(clusters, KEY).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_offers"), F.min(price).alias("lowest_price"), F.max(price).alias("highest_price"),
        F.min(F.struct(price.alias("p"), KEY, PLATFORM, F.col("last.t").alias("offer_time"))).alias("best"))
    names = titles.groupBy(product_key("product_name").alias(KEY)).agg(F.min(clean_name("product_name")).alias("product_name"))
    return best.select("cluster_id", "n_offers", "lowest_price", "highest_price", f"best.{KEY}", f"best.{PLATFORM}", "best.offer_time").join(
        names, KEY).select("cluster_id", "n_offers", "lowest_price", "highest_price", *PAIR, "offer_time", "product_name")


# A pack's size in a title: an optional count, a number and a unit.
_NUMBER = r"0\.[0-9]*[1-9][0-9]*|[1-9][0-9]*(?:\.[0-9]+)?"
_GAP = r"[\s\p{Z}]*"
SIZE = (rf"(?<![\p{{L}}\p{{M}}\p{{N}}.,])(?:([1-9][0-9]*){_GAP}x{_GAP})?({_NUMBER}){_GAP}(ml|l|g|kg|มล|กรัม|กก)"
        r"(?![\p{L}\p{M}\p{N}])")
THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"


def pack_size(title: str) -> Column:
    """The first size in a title as a struct of amount and unit (ml or g); NULL
    if it has none."""
    text = F.translate(F.lower(title), THAI_DIGITS, "0123456789")
    count, number, unit = (F.regexp_extract(text, SIZE, i) for i in (1, 2, 3))
    amount = F.coalesce(count.try_cast("double"), F.lit(1.0)) * number.try_cast("double") * F.when(unit.isin("l", "kg", "กก"), 1000).otherwise(1)
    return F.when(unit != "", F.struct(amount.alias("amount"), F.when(unit.isin("ml", "l", "มล"), "ml").otherwise("g").alias("unit")))


def unit_prices(spark: SparkSession, root: str) -> DataFrame:
    """Latest price per 100 ml or 100 g of each listing whose titles name one
    size. Listings with several are left out: 1.5l and 15l share a key."""
    titles = valid_rows(observations(spark, root), "product_name").select(*PAIR, "product_name").distinct()
    sizes = titles.select(*PAIR, pack_size("product_name").alias("size")).where("size is not null").groupBy(*PAIR).agg(
        F.min("size").alias("size"), F.max("size").alias("other")).where("size = other")
    last = latest_batch_per_listing(batch_prices(spark, root))
    return sizes.join(last, PAIR).select(*PAIR, "size.amount", "size.unit", F.col("last.p").alias("price"),
                                         (F.col("last.p") / F.col("size.amount") * 100).alias("unit_price"))


# Reference SQL (DuckDB), over views named as the tables.

_PAIR = "product_name_sha256, ecommerce_name"

DAILY_PRICE_PANEL_SQL = f"""WITH {S.VALID},
ends AS (SELECT {_PAIR}, min(ingest_timestamp_utc)::DATE AS a, max(ingest_timestamp_utc)::DATE AS b FROM bp GROUP BY ALL),
days AS (SELECT {_PAIR}, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS day FROM ends),
panel AS (
  SELECT d.product_name_sha256, d.ecommerce_name, d.day, max(b.ingest_timestamp_utc) AS batch_time,
         arg_max(b.price, b.ingest_timestamp_utc) AS price
  FROM days d JOIN bp b ON b.product_name_sha256 = d.product_name_sha256 AND b.ecommerce_name = d.ecommerce_name
    AND b.ingest_timestamp_utc::DATE <= d.day GROUP BY ALL)
SELECT p.*, p.batch_time::DATE < p.day AS carried, o.price AS other_price
FROM panel p LEFT JOIN panel o ON o.product_name_sha256 = p.product_name_sha256 AND o.day = p.day
  AND o.ecommerce_name <> p.ecommerce_name"""

_CHANGES = f"""steps AS (
  SELECT {_PAIR}, ingest_timestamp_utc AS t, price,
         lag(price) OVER (PARTITION BY {_PAIR} ORDER BY ingest_timestamp_utc) AS old FROM bp)"""

REAL_DISCOUNTS_SQL = f"""WITH {S.VALID}, {_CHANGES},
lows AS (
  SELECT s.product_name_sha256, s.ecommerce_name, s.t, s.old, s.price, bool_or(b.t <= s.t - INTERVAL 720 HOUR) AS full_window,
         min(b.price) FILTER (WHERE b.until > s.t - INTERVAL 720 HOUR) AS low
  FROM steps s JOIN (SELECT *, lead(t, 1, TIMESTAMP '9999-01-01') OVER (PARTITION BY {_PAIR} ORDER BY t) AS until FROM steps) b
    ON b.product_name_sha256 = s.product_name_sha256 AND b.ecommerce_name = s.ecommerce_name AND b.t < s.t
  WHERE s.price < s.old GROUP BY ALL)
SELECT {_PAIR}, t AS cut_time, old AS old_price, price AS new_price, low AS low_30d, (old - price) / old * 100 AS claimed_pct,
       CASE WHEN low <> 0 THEN (low - price) / low * 100 END AS real_pct, full_window FROM lows"""

COMPETITOR_PRICE_RESPONSE_SQL = f"""WITH {S.VALID}, {_CHANGES},
changes AS (
  SELECT *, CASE WHEN price > old THEN 'up' ELSE 'down' END AS direction FROM steps
  WHERE old <> price AND product_name_sha256 IN (
    SELECT product_name_sha256 FROM bp GROUP BY 1 HAVING count(DISTINCT ecommerce_name) = 2))
SELECT c.product_name_sha256, c.ecommerce_name, c.t AS ingest_timestamp_utc, c.price, c.direction, min(r.t) AS response_time,
       arg_min(r.price, r.t) AS response_price, date_diff('second', c.t, min(r.t)) / 3600 AS lag_hours
FROM changes c LEFT JOIN changes r ON r.product_name_sha256 = c.product_name_sha256 AND r.ecommerce_name <> c.ecommerce_name
  AND r.direction = c.direction AND r.t > c.t AND r.t <= c.t + INTERVAL 168 HOUR
GROUP BY c.product_name_sha256, c.ecommerce_name, c.t, c.price, c.direction"""
