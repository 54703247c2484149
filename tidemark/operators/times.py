"""Batch times parsed from their text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.times import parse_ingest_ts


def with_parsed_times(df: DataFrame, col: str = "ingest_timestamp_utc", out: str = "batch_time") -> DataFrame:
    """``df`` plus ``out``: the lenient parse of text column ``col``."""
    return df.withColumn(out, parse_ingest_ts(col))
