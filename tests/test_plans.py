"""Plan shape: work stays in the JVM and filters reach the Parquet scan."""

from __future__ import annotations

import os

from tidemark.plans import analytics, diagnostics, observations
from tidemark.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_hot_paths(spark, small):
    for q in (observations.latest_prices, observations.batch_prices, analytics.price_changes,
              diagnostics.rank_product_rows, analytics.smoothed_price_trend):
        text = plan(q(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, q.__name__


def test_filters_and_columns_reach_the_scan(spark, small):
    text = plan(observations.latest_prices(spark, small))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    assert "IsNotNull(product_name)" in pushed and "IsNotNull(ecommerce_name)" in pushed
    assert "source_file" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_rank_rows_laws(spark, small):
    from pyspark.sql import functions as F
    r = diagnostics.rank_product_rows(spark, small)
    n_input = spark.read.parquet(os.path.join(small, "price_observations.parquet")).count()
    assert r.count() == n_input
    assert r.select("source_file", "line_no").distinct().count() == n_input
    per_key = r.groupBy("product_name_sha256").agg(
        F.count(F.lit(1)).alias("n"), F.min("rn").alias("lo"), F.max("rn").alias("hi"),
        F.count_distinct("rn").alias("d"))
    assert per_key.where("lo != 1 OR hi != n OR d != n").count() == 0
    from pyspark.sql import Window
    w = Window.partitionBy("product_name_sha256").orderBy("rn")
    steps = r.withColumn("prev", F.lag("ingest_timestamp_utc").over(w))
    assert steps.where("prev IS NULL AND rn > 1 AND ingest_timestamp_utc IS NOT NULL").count() == 0
    assert steps.where("ingest_timestamp_utc > prev").count() == 0


def test_large_products_are_ranked_like_small_ones(spark, small):
    whole = diagnostics.rank_product_rows(spark, small)
    cut = diagnostics.rank_product_rows(spark, small, rows_per_task=20, buckets=3)
    for ranked in (whole, cut):
        rows = ranked.toPandas()
        rows["key"] = rows["product_name_sha256"].map(lambda k: b"" if k is None else bytes(k))
        time = rows["ingest_timestamp_utc"]
        for _, group in rows.assign(time=time).sort_values("rn").groupby("key"):
            assert list(group["rn"]) == list(range(1, len(group) + 1))
            known = group["time"].dropna()
            assert known.is_monotonic_decreasing and group["time"].iloc[:len(known)].notna().all()
    # Offsets are counted for large keys only.
    assert diagnostics.large_keys(read_table(spark, small, "price_observations"), 1_000_000).count() == 0
