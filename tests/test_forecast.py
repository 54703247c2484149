"""Next-batch price forecasts: each method on made-up series, and held-out scoring."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import forecast

T0 = dt.datetime(2025, 1, 1, 3)


def series_df(spark, prices):
    rows = [(b"k", "ecommerce_01", T0 + dt.timedelta(hours=12 * i), p) for i, p in enumerate(prices)]
    bp = spark.createDataFrame(rows, "product_name_sha256 binary, ecommerce_name string, "
                                     "ingest_timestamp_utc timestamp_ntz, price double")
    return forecast.series(bp)


@pytest.mark.parametrize("prices,expect", [
    ([10.0, 10.0, 4.0, 10.0, 10.0], {"last_price": 10.0, "median_last_5": 10.0}),
    ([1.0, 2.0, 3.0, 4.0], {"last_price": 4.0, "median_last_5": 2.5}),
    ([5.0], {"last_price": 5.0, "median_last_5": 5.0, "smoothed_30pct": 5.0}),
])
def test_methods(spark, prices, expect):
    s = series_df(spark, prices)
    methods = forecast.candidates()
    got = s.select(*[fn(F.col("prices")).alias(n) for n, fn in methods.items()]).first().asDict()
    for name, value in expect.items():
        assert got[name] == pytest.approx(value)
    smoothed = prices[0]
    for p in prices[1:]:
        smoothed = 0.3 * p + 0.7 * smoothed
    assert got["smoothed_30pct"] == pytest.approx(smoothed)


def test_holdout_prefers_the_method_that_fits(spark):
    # Made-up listing: a steady price with single-batch promotions.
    prices = [100.0, 100.0, 60.0, 100.0, 100.0, 100.0, 60.0, 100.0, 100.0]
    scores = {r["method"]: r["mae"] for r in forecast.holdout_errors(series_df(spark, prices),
                                                                     forecast.candidates()).collect()}
    assert scores["median_last_5"] == pytest.approx(0.0)
    assert scores["median_last_5"] <= min(scores.values())


def test_query_covers_every_listing(spark, small):
    from tidemark.plans.observations import batch_prices
    out = forecast.price_forecast_next_batch(spark, small)
    pairs = batch_prices(spark, small).select("product_name_sha256", "ecommerce_name").distinct()
    assert out.count() == pairs.count()
    assert out.where(F.col("forecast_price").isNull()).count() == 0
