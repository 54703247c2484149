"""Validating and landing newly delivered CSV files given as raw records.

Each landed file arrives as its records (one row per CSV record, header
included). Every record is parsed where it lies, with no shuffle: good
records go to a table partitioned by ingest date, malformed ones to a
quarantine table with the reason and the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.records import parse_records, strip_cr
from tidemark.session import work_dir
from tidemark.sources.tables import read_table, spread

RECORD_COLUMNS = ["file_path", "line_no", "ingest_date", "reason", "line", "product_name",
                  "sale_price", "ingest_timestamp_utc", "ecommerce_name"]
FORMAT_REASONS = ("bad_quote", "field_count", "bad_price")


def ingest_date_of(path_col: str = "file_path"):
    """The date of the ``ingest_date=YYYY-MM-DD`` folder in a file path."""
    return F.regexp_extract(F.col(path_col), r"ingest_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1) \
        .try_cast("date")


def landing_records(feed: DataFrame) -> DataFrame:
    """Every non-empty record after each file's first, parsed and checked."""
    lines = spread(feed.select("file_path", "line_no", "line"))
    body = lines.where((F.col("line_no") > 1) & (strip_cr(F.col("line")) != ""))
    parsed = parse_records(body)
    return parsed.select(
        "file_path", "line_no", ingest_date_of().alias("ingest_date"), "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "product_name", "sale_price", "ingest_timestamp_utc", "ecommerce_name")


LANDED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("product_name", T.StringType()), T.StructField("sale_price", T.DoubleType()),
    T.StructField("ingest_timestamp_utc", T.StringType()),
    T.StructField("ecommerce_name", T.StringType()),
    T.StructField("outcome", T.StringType()), T.StructField("ingest_date", T.DateType())])


def land_records(records: DataFrame, out: str) -> str:
    """Write every record once under ``out/outcome=good|quarantine/ingest_date=...``.

    One pass over the parsed records writes both outcomes, so the parse is
    never repeated per output. Good records carry their four fields,
    quarantined ones their reason and raw text. Returns ``out``.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    (records.withColumn("outcome", outcome)
     .select(*LANDED_SCHEMA.names)
     .write.mode("overwrite").partitionBy("outcome", "ingest_date").parquet(out))
    return out


def read_landed(spark: SparkSession, out: str, outcome: str | None = None) -> DataFrame:
    """Landed records in the landing layout; only one outcome when given
    (the other outcome's folders are pruned, not read)."""
    landed = spark.read.schema(LANDED_SCHEMA).parquet(out)
    if outcome is not None:
        landed = landed.where(F.col("outcome") == outcome)
    return landed.select(*RECORD_COLUMNS)


def file_summary(records: DataFrame) -> DataFrame:
    """Per file: record counts by outcome and whether a strict read accepts it."""
    reason = F.col("reason")
    per_file = records.groupBy("file_path").agg(
        F.first("ingest_date").alias("ingest_date"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(reason.isNull()).alias("n_good"),
        F.count_if(reason.isin(*FORMAT_REASONS)).alias("n_bad_format"),
        F.count_if(reason == "bad_timestamp").alias("n_bad_timestamp"))
    return per_file.withColumn("loadable", F.col("n_bad_format") == 0)


def ingest_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Parse the landed files, write good and quarantined records, return both."""
    records = landing_records(read_table(spark, root, "feed_files"))
    return read_landed(spark, land_records(records, work_dir(spark, "landing")))


def validate_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: would a strict fixed-schema read accept it."""
    records = landing_records(read_table(spark, root, "feed_files"))
    files = read_table(spark, root, "feed_files").select("file_path").distinct()
    summary = file_summary(records)
    # Files with only a header still get a row, with zero counts.
    out = files.join(summary, "file_path", "left").select(
        "file_path", F.coalesce("ingest_date", ingest_date_of()).alias("ingest_date"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_records", "n_good", "n_bad_format", "n_bad_timestamp")])
    return out.withColumn("loadable", F.col("n_bad_format") == 0)
