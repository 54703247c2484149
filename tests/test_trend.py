"""Smoothed price trends against a plain recursion."""

from __future__ import annotations

import os
from itertools import groupby

import pytest

from tidemark.plans.analytics import smoothed_price_trend
from tidemark.plans.observations import batch_prices

LISTING = ("product_name_sha256", "ecommerce_name")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("alpha", [0.3, 1.0])
def test_trend_follows_the_recursion(spark, data_dir, folder, alpha):
    root = os.path.join(data_dir, folder)
    rows = sorted((bytes(r[LISTING[0]]), r[LISTING[1]], r["ingest_timestamp_utc"], r["price"])
                  for r in batch_prices(spark, root).collect())
    want = {}
    for listing, batches in groupby(rows, key=lambda r: r[:2]):
        smoothed = None
        for k, (*_, time, price) in enumerate(batches, 1):
            smoothed = price if smoothed is None else alpha * price + (1 - alpha) * smoothed
            want[(*listing, time)] = (k, price, pytest.approx(smoothed))
    got = {(bytes(r[LISTING[0]]), r[LISTING[1]], r["ingest_timestamp_utc"]): (r["k"], r["price"], r["smoothed"])
           for r in smoothed_price_trend(spark, root, alpha).collect()}
    assert got == want
