"""Price analytics over batch prices and valid observations.

Every query starts from ``valid`` or ``batch_prices`` (see
``tidemark.plans.observations``), which are already reduced to at most one
row per (key, platform, time[, price]). Windows partitioned by (key, platform)
therefore see one row per batch of a listing, never the raw rows of a hot
product.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import sql_text as S
from tidemark.plans.observations import (
    KEY, PAIR, PLATFORM, TS, batch_prices, observations, valid_observations)
from tidemark.sources.tables import read_table, written

PLATFORM_A, PLATFORM_B = "ecommerce_01", "ecommerce_02"


def _series(bp: DataFrame, *placed_by: str) -> Window:
    return Window.partitionBy(*placed_by, *PAIR).orderBy(TS)


def daily_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (key, platform, calendar day of the batch time): counts and price range."""
    v = valid_observations(spark, root)
    per_batch = v.groupBy(*PAIR, TS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sale_price").alias("s"),
        F.min("sale_price").alias("lo"), F.max("sale_price").alias("hi"))
    return (per_batch.groupBy(*PAIR, F.to_date(TS).alias("day"))
            .agg(F.sum("n").alias("n_obs"), F.count(F.lit(1)).alias("n_batches"),
                 F.min("lo").alias("min_price"), F.max("hi").alias("max_price"),
                 (F.sum("s") / F.sum("n")).alias("avg_price")))


def price_changes_of(bp: DataFrame, *placed_by: str) -> DataFrame:
    """Batches whose price differs from the listing's previous batch price.
    Rows already dealt out by the columns ``placed_by`` are not shuffled."""
    w = _series(bp, *placed_by)
    with_prev = bp.select(*PAIR, TS, "price",
                          F.lag(TS).over(w).alias("prev_time"),
                          F.lag("price").over(w).alias("prev_price"))
    changed = with_prev.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
    pct = F.when(F.col("prev_price") != 0,
                 (F.col("price") - F.col("prev_price")) / F.col("prev_price") * 100)
    return changed.select(*PAIR, TS, "prev_time", "prev_price", "price", pct.alias("change_pct"))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return price_changes_of(batch_prices(spark, root))


def price_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of equal consecutive batch prices as validity intervals."""
    return intervals_of(batch_prices(spark, root))


def intervals_of(bp: DataFrame) -> DataFrame:
    """The validity intervals of the batch prices ``bp``."""
    w = _series(bp)
    starts = bp.withColumn(
        "_new", F.when(F.lag("price").over(w).eqNullSafe(F.col("price")), 0).otherwise(1))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    intervals = runs.groupBy(*PAIR, "_run").agg(
        F.min(TS).alias("valid_from"), F.first("price").alias("price"),
        F.count(F.lit(1)).alias("n_batches"))
    nxt = Window.partitionBy(*PAIR).orderBy("valid_from")
    return intervals.select(
        *PAIR, "valid_from", F.lead("valid_from").over(nxt).alias("valid_to"), "price",
        "n_batches", F.lead("valid_from").over(nxt).isNull().alias("is_current"))


def latest_batch_per_listing(bp: DataFrame) -> DataFrame:
    """(key, platform, last) with ``last`` = struct(time, price) of the newest batch."""
    return bp.groupBy(*PAIR).agg(F.max(F.struct(F.col(TS).alias("t"), F.col("price").alias("p"))).alias("last"))


def cross_platform_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Latest batch price on each of the two platforms for keys listed on both."""
    last = latest_batch_per_listing(batch_prices(spark, root))
    both = last.groupBy(KEY).agg(
        F.max(F.when(F.col(PLATFORM) == PLATFORM_A, F.col("last"))).alias("a"),
        F.max(F.when(F.col(PLATFORM) == PLATFORM_B, F.col("last"))).alias("b"))
    both = both.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    pa, pb = F.col("a.p"), F.col("b.p")
    cheaper = (F.when(pa < pb, F.lit(PLATFORM_A)).when(pa > pb, F.lit(PLATFORM_B))
               .otherwise(F.lit("equal")))
    return both.select(KEY, F.col("a.t").alias("time_01"), pa.alias("price_01"),
                       F.col("b.t").alias("time_02"), pb.alias("price_02"),
                       (pb - pa).alias("gap"), cheaper.alias("cheaper"))


def vanished_listings(spark: SparkSession, root: str) -> DataFrame:
    """Per platform batch: listings present, newly appeared, and gone since the previous batch."""
    bp = written(batch_prices(spark, root).select(*PAIR, TS), "listed")
    times = bp.select(PLATFORM, TS).distinct()
    tw = Window.partitionBy(PLATFORM).orderBy(TS)
    # One row per batch: read from files, it is joined without shuffling the
    # listings by their few batch times.
    times = written(times.select(PLATFORM, TS, F.lag(TS).over(tw).alias("prev_time"),
                                 F.lead(TS).over(tw).alias("next_time")), "batch_times")
    own = _series(bp)
    rows = bp.select(*PAIR, TS, F.lag(TS).over(own).alias("own_prev"),
                     F.lead(TS).over(own).alias("own_next"))
    rows = rows.join(times, [PLATFORM, TS])
    present = rows.groupBy(PLATFORM, TS).agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(F.col("prev_time").isNull()
                   | ~F.col("own_prev").eqNullSafe(F.col("prev_time"))).alias("n_new"))
    gone = (rows.where(F.col("next_time").isNotNull()
                       & ~F.col("own_next").eqNullSafe(F.col("next_time")))
            .groupBy(PLATFORM, F.col("next_time").alias(TS))
            .agg(F.count(F.lit(1)).alias("n_vanished")))
    return (times.join(present, [PLATFORM, TS], "left").join(gone, [PLATFORM, TS], "left")
            .select(PLATFORM, TS, "prev_time", F.coalesce("n_present", F.lit(0)).alias("n_present"),
                    F.coalesce("n_new", F.lit(0)).alias("n_new"),
                    F.coalesce("n_vanished", F.lit(0)).cast("bigint").alias("n_vanished")))


def table_vs_feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Listings in the current-price table, in the feed's batch prices, or both."""
    table = (read_table(spark, root, "current_prices")
             .where(F.col(KEY).isNotNull() & F.col(PLATFORM).isNotNull())
             .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("table_rows")))
    feed = batch_prices(spark, root).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("feed_batches"))
    both = table.join(feed, PAIR, "full_outer")
    return both.select(*PAIR, F.col("table_rows").isNotNull().alias("in_table"),
                       F.col("feed_batches").isNotNull().alias("in_feed"),
                       F.coalesce("table_rows", F.lit(0)).alias("table_rows"),
                       F.coalesce("feed_batches", F.lit(0)).alias("feed_batches"))


def platform_price_index(spark: SparkSession, root: str) -> DataFrame:
    """100 x mean(day price / first batch price) per platform and day."""
    bp = batch_prices(spark, root).withColumn("day", F.to_date(TS))
    series = Window.partitionBy(*PAIR).orderBy(TS).rowsBetween(Window.unboundedPreceding, 0)
    in_day = Window.partitionBy(*PAIR, "day").orderBy(F.col(TS).desc())
    priced = bp.select(*PAIR, "day", "price",
                       F.first("price").over(series).alias("base"),
                       F.row_number().over(in_day).alias("_last"))
    days = priced.where((F.col("_last") == 1) & (F.col("base") > 0))
    return days.groupBy(PLATFORM, "day").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        (F.avg(F.col("price") / F.col("base")) * 100).alias("price_index"))


def product_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """First and last batch of each listing, with counts and prices at both ends."""
    bp = batch_prices(spark, root)
    at = F.struct(F.col(TS).alias("t"), F.col("price").alias("p"))
    agg = bp.groupBy(*PAIR).agg(
        F.min(at).alias("first"), F.max(at).alias("last"),
        F.count(F.lit(1)).alias("n_batches"), F.count_distinct(F.to_date(TS)).alias("n_days"))
    return agg.select(*PAIR, F.col("first.t").alias("first_seen"), F.col("last.t").alias("last_seen"),
                      "n_batches", "n_days", F.col("first.p").alias("first_price"),
                      F.col("last.p").alias("last_price"))


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of batch prices."""
    bp = batch_prices(spark, root)
    agg = bp.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_batches"),
                                F.avg("price").alias("mean_price"),
                                F.stddev_samp("price").alias("stddev_price"))
    agg = agg.where(F.col("n_batches") >= 2)
    cv = F.when(F.col("mean_price") != 0, F.col("stddev_price") / F.col("mean_price"))
    return agg.select(*PAIR, "n_batches", "mean_price", "stddev_price", cv.alias("cv"))


def top_price_drops(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` steepest relative drops between consecutive batches (a top-k report)."""
    drops = price_changes(spark, root).where(F.col("change_pct") < 0)
    order = [F.col("change_pct").asc(), F.col(KEY).asc(), F.col(PLATFORM).asc(), F.col(TS).asc()]
    top = drops.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("drop_rank"),
                      *PAIR, TS, "prev_price", "price", "change_pct")


def platform_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many product keys are on one platform only or on both."""
    v = valid_observations(spark, root)
    per_key = v.groupBy(KEY).agg(
        F.max((F.col(PLATFORM) == PLATFORM_A).cast("int")).alias("a"),
        F.max((F.col(PLATFORM) == PLATFORM_B).cast("int")).alias("b"),
        F.count(F.lit(1)).alias("n"))
    category = (F.when((F.col("a") == 1) & (F.col("b") == 1), F.lit("both"))
                .when(F.col("a") == 1, F.lit(f"{PLATFORM_A}_only"))
                .otherwise(F.lit(f"{PLATFORM_B}_only")))
    counts = per_key.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n").alias("n_obs"))
    labels = spark.createDataFrame(
        [(f"{PLATFORM_A}_only",), (f"{PLATFORM_B}_only",), ("both",)], "category string")
    return labels.join(counts, "category", "left").select(
        "category", F.coalesce("n_keys", F.lit(0)).alias("n_keys"),
        F.coalesce("n_obs", F.lit(0)).cast("bigint").alias("n_obs"))


def nearest_rank(values: DataFrame, groups: list[str], value: str,
                 quantiles: dict[str, str]) -> DataFrame:
    """Exact nearest-rank quantiles: the smallest value v with at least
    ceil(p * n) values <= v.

    Values are first counted per distinct value (map-side combined), so the
    window only sees each group's distinct values, not all its rows.
    """
    counted = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    ranked = counted.select(*groups, value, "_c",
                            F.sum("_c").over(upto).alias("_cum"),
                            F.sum("_c").over(whole).alias("_n"))
    aggs = [F.sum("_c").alias("n"), F.min(value).alias("_min"), F.max(value).alias("_max")]
    for name, p in quantiles.items():
        need = F.ceil(F.col("_n").cast("decimal(38,0)") * F.lit(Decimal(p)))
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(name))
    return ranked.groupBy(*groups).agg(*aggs)


def price_percentiles_daily(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-rank median and 90th percentile of batch prices per platform and day."""
    bp = batch_prices(spark, root).select(PLATFORM, F.to_date(TS).alias("day"), "price")
    q = nearest_rank(bp, [PLATFORM, "day"], "price", {"p50": "0.5", "p90": "0.9"})
    return q.select(PLATFORM, "day", "n", "p50", "p90",
                    F.col("_min").alias("min_price"), F.col("_max").alias("max_price"))


def stale_listings(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """Listings whose last batch is more than ``days`` days before the latest batch."""
    bp = batch_prices(spark, root)
    t_end = bp.agg(F.max(TS)).scalar()
    last = latest_batch_per_listing(bp)
    since = F.datediff(F.to_date(t_end), F.to_date("last.t"))
    return (last.select(*PAIR, F.col("last.t").alias("last_seen"), F.col("last.p").alias("last_price"),
                        since.alias("days_since"))
            .where(F.col("days_since") > days))


def smoothed_price_trend(spark: SparkSession, root: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed batch price per listing, batch by batch.

    A listing's batches are bounded by the number of batch times, so each
    listing's series is folded in one JVM-side ``aggregate`` without Python.
    """
    bp = batch_prices(spark, root)
    series = bp.groupBy(*PAIR).agg(
        F.array_sort(F.collect_list(F.struct(F.col(TS).alias("t"), F.col("price").alias("p")))).alias("s"))
    a = F.lit(float(alpha))

    def step(acc, x):
        prev = acc["last"]
        cur = F.when(prev.isNull(), x["p"]).otherwise(a * x["p"] + (F.lit(1.0) - a) * prev)
        return F.struct(cur.alias("last"), F.array_append(acc["out"], cur).alias("out"))

    start = F.struct(F.lit(None).cast("double").alias("last"),
                     F.array().cast("array<double>").alias("out"))
    folded = series.select(*PAIR, "s", F.aggregate("s", start, step)["out"].alias("sm"))
    zipped = folded.select(*PAIR, F.posexplode(F.arrays_zip("s", "sm")).alias("i", "z"))
    return zipped.select(*PAIR, F.col("z.s.t").alias(TS), (F.col("i") + 1).cast("int").alias("k"),
                         F.col("z.s.p").alias("price"), F.col("z.sm").alias("smoothed"))


def price_outliers_robust(spark: SparkSession, root: str, min_obs: int = 5,
                          threshold: float = 5.0) -> DataFrame:
    """Observations more than ``threshold`` median absolute deviations from
    their listing's median price."""
    v = valid_observations(spark, root).select(*PAIR, TS, "sale_price")
    whole = Window.partitionBy(*PAIR)
    with_med = v.select("*", F.count(F.lit(1)).over(whole).alias("_n"),
                        F.median("sale_price").over(whole).alias("med"))
    with_med = with_med.where(F.col("_n") >= min_obs)
    dev = F.abs(F.col("sale_price") - F.col("med"))
    with_mad = with_med.select("*", F.median(dev).over(whole).alias("mad"))
    out = with_mad.where((F.col("mad") > 0) & (dev > F.lit(threshold) * F.col("mad")))
    return out.select(*PAIR, TS, "sale_price", "med", "mad", (dev / F.col("mad")).alias("score"))


def batch_volume_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Delivery volume per ingest folder and platform code as delivered."""
    return volume_counts(observations(spark, root))


def volume_counts(obs: DataFrame) -> DataFrame:
    return obs.groupBy("ingest_date", PLATFORM).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct("product_name").alias("n_titles"),
        F.count_if(F.col("sale_price").isNull()).alias("n_null_price"))



# Reference SQL (DuckDB) for the queries above, over views named as the tables.

BATCH_VOLUME_MONITOR_SQL = """SELECT ingest_date, ecommerce_name, count(*)::BIGINT AS n_rows,
       count(DISTINCT source_file)::BIGINT AS n_files,
       count(DISTINCT product_name)::BIGINT AS n_titles,
       count(*) FILTER (WHERE sale_price IS NULL)::BIGINT AS n_null_price
FROM price_observations GROUP BY ingest_date, ecommerce_name"""

DAILY_PRICE_SUMMARY_SQL = f"""WITH {S.VALID}
SELECT product_name_sha256, ecommerce_name, CAST(ingest_timestamp_utc AS DATE) AS day,
       count(*)::BIGINT AS n_obs, count(DISTINCT ingest_timestamp_utc)::BIGINT AS n_batches,
       min(sale_price) AS min_price, max(sale_price) AS max_price, avg(sale_price) AS avg_price
FROM valid GROUP BY ALL"""

_SERIES = """series AS (
  SELECT *, lag(ingest_timestamp_utc) OVER w AS prev_time, lag(price) OVER w AS prev_price
  FROM bp WINDOW w AS (PARTITION BY product_name_sha256, ecommerce_name ORDER BY ingest_timestamp_utc)),
changes AS (
  SELECT product_name_sha256, ecommerce_name, ingest_timestamp_utc, prev_time, prev_price, price,
         CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price * 100 END AS change_pct
  FROM series WHERE prev_price IS NOT NULL AND price <> prev_price)"""

PRICE_CHANGES_SQL = f"""WITH {S.VALID}, {_SERIES}
SELECT * FROM changes"""

TOP_PRICE_DROPS_SQL = f"""WITH {S.VALID}, {_SERIES}
SELECT row_number() OVER (ORDER BY change_pct, product_name_sha256, ecommerce_name,
                          ingest_timestamp_utc)::INTEGER AS drop_rank,
       product_name_sha256, ecommerce_name, ingest_timestamp_utc, prev_price, price, change_pct
FROM changes WHERE change_pct < 0
ORDER BY change_pct, product_name_sha256, ecommerce_name, ingest_timestamp_utc LIMIT 20"""

PRICE_HISTORY_INTERVALS_SQL = f"""WITH {S.VALID},
marked AS (
  SELECT *, CASE WHEN lag(price) OVER w = price THEN 0 ELSE 1 END AS new_run
  FROM bp WINDOW w AS (PARTITION BY product_name_sha256, ecommerce_name ORDER BY ingest_timestamp_utc)),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY product_name_sha256, ecommerce_name
                               ORDER BY ingest_timestamp_utc) AS run FROM marked),
grouped AS (
  SELECT product_name_sha256, ecommerce_name, run, min(ingest_timestamp_utc) AS valid_from,
         any_value(price) AS price, count(*)::BIGINT AS n_batches
  FROM runs GROUP BY ALL)
SELECT product_name_sha256, ecommerce_name, valid_from,
       lead(valid_from) OVER w AS valid_to, price, n_batches, lead(valid_from) OVER w IS NULL AS is_current
FROM grouped WINDOW w AS (PARTITION BY product_name_sha256, ecommerce_name ORDER BY valid_from)"""

CROSS_PLATFORM_PRICE_GAP_SQL = f"""WITH {S.VALID},
last AS (
  SELECT product_name_sha256, ecommerce_name, max(ingest_timestamp_utc) AS t,
         arg_max(price, ingest_timestamp_utc) AS p
  FROM bp GROUP BY ALL)
SELECT a.product_name_sha256, a.t AS time_01, a.p AS price_01, b.t AS time_02, b.p AS price_02,
       b.p - a.p AS gap,
       CASE WHEN a.p < b.p THEN 'ecommerce_01' WHEN a.p > b.p THEN 'ecommerce_02' ELSE 'equal' END AS cheaper
FROM last a JOIN last b ON a.product_name_sha256 = b.product_name_sha256
WHERE a.ecommerce_name = 'ecommerce_01' AND b.ecommerce_name = 'ecommerce_02'"""

VANISHED_LISTINGS_SQL = f"""WITH {S.VALID},
times AS (SELECT DISTINCT ecommerce_name, ingest_timestamp_utc FROM bp),
tl AS (SELECT *, lag(ingest_timestamp_utc) OVER (PARTITION BY ecommerce_name
                                                 ORDER BY ingest_timestamp_utc) AS prev_time FROM times)
SELECT tl.ecommerce_name, tl.ingest_timestamp_utc, tl.prev_time,
  (SELECT count(*) FROM bp c WHERE c.ecommerce_name = tl.ecommerce_name
     AND c.ingest_timestamp_utc = tl.ingest_timestamp_utc)::BIGINT AS n_present,
  (SELECT count(*) FROM bp c WHERE c.ecommerce_name = tl.ecommerce_name
     AND c.ingest_timestamp_utc = tl.ingest_timestamp_utc
     AND NOT EXISTS (SELECT 1 FROM bp p WHERE p.ecommerce_name = c.ecommerce_name
                     AND p.product_name_sha256 = c.product_name_sha256
                     AND p.ingest_timestamp_utc = tl.prev_time))::BIGINT AS n_new,
  (SELECT count(*) FROM bp p WHERE p.ecommerce_name = tl.ecommerce_name
     AND p.ingest_timestamp_utc = tl.prev_time
     AND NOT EXISTS (SELECT 1 FROM bp c WHERE c.ecommerce_name = p.ecommerce_name
                     AND c.product_name_sha256 = p.product_name_sha256
                     AND c.ingest_timestamp_utc = tl.ingest_timestamp_utc))::BIGINT AS n_vanished
FROM tl"""

TABLE_VS_FEED_COVERAGE_SQL = f"""WITH {S.VALID},
t AS (SELECT product_name_sha256, ecommerce_name, count(*)::BIGINT AS n FROM current_prices
      WHERE product_name_sha256 IS NOT NULL AND ecommerce_name IS NOT NULL GROUP BY ALL),
f AS (SELECT product_name_sha256, ecommerce_name, count(*)::BIGINT AS n FROM bp GROUP BY ALL)
SELECT coalesce(t.product_name_sha256, f.product_name_sha256) AS product_name_sha256,
       coalesce(t.ecommerce_name, f.ecommerce_name) AS ecommerce_name,
       t.n IS NOT NULL AS in_table, f.n IS NOT NULL AS in_feed,
       coalesce(t.n, 0)::BIGINT AS table_rows, coalesce(f.n, 0)::BIGINT AS feed_batches
FROM t FULL OUTER JOIN f ON t.product_name_sha256 = f.product_name_sha256
                        AND t.ecommerce_name = f.ecommerce_name"""

PLATFORM_PRICE_INDEX_SQL = f"""WITH {S.VALID},
based AS (
  SELECT *, CAST(ingest_timestamp_utc AS DATE) AS day,
         first_value(price) OVER (PARTITION BY product_name_sha256, ecommerce_name
                                  ORDER BY ingest_timestamp_utc) AS base
  FROM bp),
days AS (
  SELECT ecommerce_name, day, arg_max(price, ingest_timestamp_utc) AS day_price, any_value(base) AS base
  FROM based GROUP BY product_name_sha256, ecommerce_name, day)
SELECT ecommerce_name, day, count(*)::BIGINT AS n_pairs, avg(day_price / base) * 100 AS price_index
FROM days WHERE base > 0 GROUP BY ecommerce_name, day"""

PRODUCT_LIFESPAN_SQL = f"""WITH {S.VALID}
SELECT product_name_sha256, ecommerce_name, min(ingest_timestamp_utc) AS first_seen,
       max(ingest_timestamp_utc) AS last_seen, count(*)::BIGINT AS n_batches,
       count(DISTINCT CAST(ingest_timestamp_utc AS DATE))::BIGINT AS n_days,
       arg_min(price, ingest_timestamp_utc) AS first_price, arg_max(price, ingest_timestamp_utc) AS last_price
FROM bp GROUP BY ALL"""

PRICE_VOLATILITY_SQL = f"""WITH {S.VALID}
SELECT product_name_sha256, ecommerce_name, count(*)::BIGINT AS n_batches, avg(price) AS mean_price,
       stddev_samp(price) AS stddev_price,
       CASE WHEN avg(price) <> 0 THEN stddev_samp(price) / avg(price) END AS cv
FROM bp GROUP BY ALL HAVING count(*) >= 2"""

PLATFORM_OVERLAP_SQL = f"""WITH {S.VALID},
per_key AS (
  SELECT product_name_sha256, bool_or(ecommerce_name = 'ecommerce_01') AS a,
         bool_or(ecommerce_name = 'ecommerce_02') AS b, count(*) AS n
  FROM valid GROUP BY product_name_sha256),
cat AS (
  SELECT CASE WHEN a AND b THEN 'both' WHEN a THEN 'ecommerce_01_only' ELSE 'ecommerce_02_only' END AS category, n
  FROM per_key),
labels AS (SELECT * FROM (VALUES ('ecommerce_01_only'), ('ecommerce_02_only'), ('both')) v(category))
SELECT l.category, count(c.n)::BIGINT AS n_keys, coalesce(sum(c.n), 0)::BIGINT AS n_obs
FROM labels l LEFT JOIN cat c USING (category) GROUP BY l.category"""

PRICE_PERCENTILES_DAILY_SQL = f"""WITH {S.VALID},
ranked AS (
  SELECT ecommerce_name, CAST(ingest_timestamp_utc AS DATE) AS day, price,
         row_number() OVER w AS rn, count(*) OVER (PARTITION BY ecommerce_name,
                                                   CAST(ingest_timestamp_utc AS DATE)) AS n
  FROM bp WINDOW w AS (PARTITION BY ecommerce_name, CAST(ingest_timestamp_utc AS DATE) ORDER BY price))
SELECT ecommerce_name, day, any_value(n)::BIGINT AS n,
       min(price) FILTER (WHERE rn >= ceil(n * 0.5)) AS p50,
       min(price) FILTER (WHERE rn >= ceil(n * 0.9)) AS p90,
       min(price) AS min_price, max(price) AS max_price
FROM ranked GROUP BY ecommerce_name, day"""

STALE_LISTINGS_SQL = f"""WITH {S.VALID},
last AS (
  SELECT product_name_sha256, ecommerce_name, max(ingest_timestamp_utc) AS last_seen,
         arg_max(price, ingest_timestamp_utc) AS last_price
  FROM bp GROUP BY ALL)
SELECT product_name_sha256, ecommerce_name, last_seen, last_price,
       ((SELECT CAST(max(ingest_timestamp_utc) AS DATE) FROM bp) - CAST(last_seen AS DATE))::INTEGER AS days_since
FROM last
WHERE (SELECT CAST(max(ingest_timestamp_utc) AS DATE) FROM bp) - CAST(last_seen AS DATE) > 14"""

PRICE_OUTLIERS_ROBUST_SQL = f"""WITH {S.VALID},
med AS (
  SELECT product_name_sha256, ecommerce_name, median(sale_price) AS med
  FROM valid GROUP BY ALL HAVING count(*) >= 5),
dev AS (
  SELECT v.*, m.med, abs(v.sale_price - m.med) AS d
  FROM valid v JOIN med m USING (product_name_sha256, ecommerce_name)),
mad AS (SELECT product_name_sha256, ecommerce_name, median(d) AS mad FROM dev GROUP BY ALL)
SELECT product_name_sha256, ecommerce_name, ingest_timestamp_utc, sale_price, med, mad, d / mad AS score
FROM dev JOIN mad USING (product_name_sha256, ecommerce_name)
WHERE mad > 0 AND d > 5 * mad"""
