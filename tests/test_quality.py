"""Data-quality checks on the current-price table."""

from __future__ import annotations

import pytest

from tidemark.operators import quality

# Short text stands in for the binary key.
ROWS = [
    ("a", "a", 0.0, "ecommerce_01", "2024-03-01 03:00:00"),
    ("a", "a", 10000.0, "ecommerce_02", "2024-03-01 03:00:00"),
    ("b", "b", -0.01, "ecommerce_01", "2024-03-01 03:00:00"),
    ("b", "b", 10000.01, "ecommerce_01", "2024-03-01 03:00:00"),
    ("c", "c", None, "ecommerce_03", "2024-03-01 03:00:00"),
    ("d", "d", 1.0, "ECOMMERCE_01", None),
    ("e", "e", 1.0, "ecommerce_03", "2024-03-01 03:00:00"),
    (None, None, 1.0, None, "2024-03-01 03:00:00"),
]
SCHEMA = ("product_name_sha256 string, product_name string, sale_price double, "
          "ecommerce_name string, ingest_timestamp_utc string")


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_report(table):
    report = {r["check_name"]: (r["failures"], r["failing_rows"], r["passed"])
              for r in quality.check_report(table).collect()}
    for c in quality.TABLE_COLUMNS:
        assert report[f"not_null_{c}"] == (1, 1, False)
    assert report["price_in_range"] == (2, 2, False)
    assert report["accepted_platform"] == (2, 3, False)
    assert report["unique_product_platform"] == (1, 2, False)
    assert len(report) == 8
    with pytest.raises(quality.QualityCheckError):
        quality.assert_checks(quality.check_report(table))


def test_single_checks(spark, table):
    assert quality.between_violations(table, "sale_price", 0, 10000).count() == 2
    nan = spark.createDataFrame([("x", "x", float("nan"), "ecommerce_01", None)], SCHEMA)
    assert quality.between_violations(nan, "sale_price", 0, 10000).count() == 1
    acc = {r["ecommerce_name"]: r["n_rows"] for r in
           quality.accepted_values_violations(table, "ecommerce_name", quality.ACCEPTED).collect()}
    assert acc == {"ecommerce_03": 2, "ECOMMERCE_01": 1}
    dup = quality.unique_violations(table, quality.PAIR).collect()
    assert [(r["product_name_sha256"], r["n_rows"]) for r in dup] == [("b", 2)]
    nn = {r["column_name"]: r["failures"] for r in quality.not_null_summary(table).collect()}
    assert set(nn.values()) == {1}


def test_clean_table_passes(spark):
    ok = spark.createDataFrame([("a", "a", 1.0, "ecommerce_01", "2024-03-01 03:00:00")], SCHEMA)
    quality.assert_checks(quality.check_report(ok))
