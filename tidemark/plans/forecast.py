"""Forecasting each listing's next batch price from its batch-price history.

Every listing's batches form one short array (bounded by the number of batch
times, not by the data volume), so candidate forecasters run as JVM-side
array functions: the last price, exponential smoothing, and the median of
the last few prices, which ignores short promotions. Each candidate is
scored on held-out data: the last batch of every listing with at least three
batches is forecast from the batches before it. The candidate with the
lowest mean absolute error then forecasts the batch after the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.observations import KEY, PAIR, PLATFORM, TS, batch_prices


def _last(prices: Column) -> Column:
    return F.element_at(prices, -1)


def _smoothed(prices: Column, alpha: float) -> Column:
    a = F.lit(float(alpha))
    return F.aggregate(prices, F.lit(None).cast("double"),
                       lambda acc, x: F.when(acc.isNull(), x).otherwise(a * x + (F.lit(1.0) - a) * acc))


def _recent_median(prices: Column, k: int) -> Column:
    recent = F.array_sort(F.slice(prices, F.greatest(F.size(prices) - k + 1, F.lit(1)), k))
    m = F.size(recent)
    low = F.element_at(recent, F.floor((m + 1) / 2).cast("int"))
    high = F.element_at(recent, F.floor(m / 2).cast("int") + 1)
    return (low + high) / 2


def candidates(alpha: float = 0.3, k: int = 5) -> dict[str, callable]:
    return {
        "last_price": _last,
        f"smoothed_{int(round(alpha * 100))}pct": lambda p: _smoothed(p, alpha),
        f"median_last_{k}": lambda p: _recent_median(p, k),
    }


def series(bp: DataFrame) -> DataFrame:
    """One row per listing: its batches as time-ordered arrays."""
    s = bp.groupBy(*PAIR).agg(F.array_sort(F.collect_list(
        F.struct(F.col(TS).alias("t"), F.col("price").alias("p")))).alias("s"))
    return s.select(*PAIR, F.transform("s", lambda x: x["t"]).alias("times"),
                    F.transform("s", lambda x: x["p"]).alias("prices"))


def holdout_errors(s: DataFrame, methods: dict) -> DataFrame:
    """Mean absolute error of each method on every listing's held-out last batch."""
    usable = s.where(F.size("prices") >= 3)
    hist = F.slice("prices", 1, F.size("prices") - 1)
    actual = _last(F.col("prices"))
    errs = usable.select(*[F.abs(fn(hist) - actual).alias(name) for name, fn in methods.items()])
    means = errs.agg(*[F.avg(name).alias(name) for name in methods], F.count(F.lit(1)).alias("_n"))
    return means.unpivot("_n", list(methods), "method", "mae").withColumnRenamed("_n", "n_listings")


def price_forecast_next_batch(spark: SparkSession, root: str) -> DataFrame:
    """Next-batch price forecast per listing with the best held-out method."""
    s = series(batch_prices(spark, root))
    methods = candidates()
    scores = holdout_errors(s, methods).orderBy("mae", "method").collect()
    best = scores[0]["method"] if scores and scores[0]["mae"] is not None else "last_price"
    mae = scores[0]["mae"] if scores else None
    n = F.size("times")
    gap = F.element_at("times", -1) - F.element_at("times", -2)
    return s.select(
        KEY, PLATFORM, n.cast("bigint").alias("n_batches"),
        F.element_at("times", -1).alias("last_time"), _last(F.col("prices")).alias("last_price"),
        F.when(n >= 2, F.element_at("times", -1) + gap).alias("next_time"),
        methods[best](F.col("prices")).alias("forecast_price"),
        F.lit(best).alias("method"), F.lit(mae).cast("double").alias("holdout_mae"))
