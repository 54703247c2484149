"""Exporting the current-price table to CSV and landing raw rows as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_dir
from tidemark.sources.files import export_csv, exported_schema, land_raw, read_written_csv
from tidemark.sources.tables import read_table, table_path

RAW_COLUMNS = ["product_name", "sale_price", "ingest_timestamp_utc", "ecommerce_name",
               "ingest_date", "source_file", "line_no"]


def export_table_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the whole current-price table to CSV and read the files back."""
    source = table_path(root, "current_prices")
    out = work_dir(spark, "export")
    export_csv(spark, source, out)
    schema = exported_schema(spark.read.parquet(source).schema)
    return read_written_csv(spark, out, schema)


def land_raw_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Land every delivered row into a table partitioned by ingest date."""
    out = work_dir(spark, "landed_raw")
    land_raw(read_table(spark, root, "price_observations").select(*RAW_COLUMNS), out)
    return spark.read.parquet(out).select(*RAW_COLUMNS)
