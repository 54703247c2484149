"""Parsing batch-time text."""

from __future__ import annotations

import datetime as dt

from tidemark.functions.times import ingest_ts_ok, parse_ingest_ts

CASES = [
    ("2024-03-05 4:05:06", dt.datetime(2024, 3, 5, 4, 5, 6)),
    ("2024-03-05 04:05:06", dt.datetime(2024, 3, 5, 4, 5, 6)),
    ("2024-03-10 2:30:00", dt.datetime(2024, 3, 10, 2, 30)),
    ("2024-3-5 4:5:6 ", dt.datetime(2024, 3, 5, 4, 5, 6)),
    ("\t2025-06-20 3:03:30\r", dt.datetime(2025, 6, 20, 3, 3, 30)),
    ("2024-02-29 0:00:00", dt.datetime(2024, 2, 29)),
    ("2024-02-30 1:00:00", None),
    ("2025-02-29 1:00:00", None),
    ("2024-03-05T04:05:06", None),
    ("05/03/2024 04:05:06", None),
    ("2024-03-05 04:05", None),
    ("2024-03-05 24:00:00", None),
    ("2024-03-05 23:59:60", None),
    ("2024-03-05 23:60:00", None),
    ("24-03-05 1:00:00", None),
    ("2024-003-05 1:00:00", None),
    ("", None),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES] + [(None,)], "t string")
    got = {r["t"]: (r["p"], r["ok"]) for r in
           df.select("t", parse_ingest_ts("t").alias("p"), ingest_ts_ok("t").alias("ok")).collect()}
    for text, want in CASES:
        parsed, ok = got[text]
        assert parsed == want, text
        assert ok == (want is not None), text
    assert got[None] == (None, None)


def test_session_zone_does_not_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 2:30:00",)], "t string")
        assert df.select(parse_ingest_ts("t")).first()[0] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
