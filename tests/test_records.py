"""Parsing landed CSV records (all records below are made up for the test)."""

from __future__ import annotations

from tidemark.sources.landing import file_summary, landing_records

FILE = "ingest_date=2025-04-01/ecommerce_product_20250401T030027_000.csv"
LINES = [
    (1, "﻿product_name,sale_price,ingest_timestamp_utc,ecommerce_name"),
    (2, "Tea 50g,10.5,2025-04-01 3:00:27,ecommerce_01"),
    (3, '"Tea, ""green""",11,2025-04-01 3:00:27,ecommerce_02'),
    (4, '"\tTea\nTwo lines",1e3,2025-04-01 03:00:27 ,ecommerce_01\r'),
    (5, ",,,"),
    (6, '"Tea" x,1,2025-04-01 3:00:27,ecommerce_01'),
    (7, '"Tea,1,2025-04-01 3:00:27,ecommerce_01'),
    (8, "Tea,1,2025-04-01 3:00:27"),
    (9, "Tea,1,2025-04-01 3:00:27,ecommerce_01,"),
    (10, "Tea,N/A,2025-04-01 3:00:27,ecommerce_01"),
    (11, 'Tea,"1,299.00",2025-04-01 3:00:27,ecommerce_01'),
    (12, "Tea, 45,2025-04-01 3:00:27,ecommerce_01"),
    (13, "Tea,฿450.0,2025-04-01 3:00:27,ecommerce_01"),
    (14, "Tea,1,2025-02-30 3:00:27,ecommerce_01"),
    (15, "Tea,1,2025-04-01T03:00:27,ecommerce_01"),
    (16, "product_name,sale_price,ingest_timestamp_utc,ecommerce_name"),
    (17, ""),
    (18, "\r"),
    (19, 'Te"a,"335.50",,ecommerce_02'),
]
EXPECTED = {
    2: (None, "Tea 50g", 10.5, "2025-04-01 3:00:27", "ecommerce_01"),
    3: (None, 'Tea, "green"', 11.0, "2025-04-01 3:00:27", "ecommerce_02"),
    4: (None, "\tTea\nTwo lines", 1000.0, "2025-04-01 03:00:27 ", "ecommerce_01"),
    5: (None, None, None, None, None),
    6: ("bad_quote",), 7: ("bad_quote",), 8: ("field_count",), 9: ("field_count",),
    10: ("bad_price",), 11: ("bad_price",), 12: ("bad_price",), 13: ("bad_price",),
    14: ("bad_timestamp",), 15: ("bad_timestamp",), 16: ("bad_price",),
    19: (None, 'Te"a', 335.5, None, "ecommerce_02"),
}


def test_records(spark):
    feed = spark.createDataFrame([(FILE, n, line) for n, line in LINES],
                                 "file_path string, line_no int, line string")
    got = {r["line_no"]: r for r in landing_records(feed).collect()}
    assert set(got) == set(EXPECTED)
    for n, want in EXPECTED.items():
        r = got[n]
        assert r["reason"] == want[0], n
        assert str(r["ingest_date"]) == "2025-04-01"
        if want[0] is None:
            assert (r["product_name"], r["sale_price"], r["ingest_timestamp_utc"], r["ecommerce_name"]) == want[1:], n
            assert r["line"] is None
        else:
            assert r["product_name"] is None and r["line"] == dict(LINES)[n]
    summary = file_summary(landing_records(feed)).first()
    assert (summary["n_records"], summary["n_good"], summary["n_bad_format"], summary["n_bad_timestamp"]) == \
        (16, 5, 9, 2)
    assert summary["loadable"] is False
