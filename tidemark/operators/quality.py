"""Data-quality checks on the current-price table.

Each check returns the violations as a DataFrame and passes when that is
empty. ``check_report`` evaluates all eight declared checks with one scan for
the row-level checks and one aggregation for key uniqueness; it changes no
data. A load counts the row-level checks while it writes the table instead
(``watched``), which saves that scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

TABLE_COLUMNS = ["product_name_sha256", "product_name", "sale_price",
                 "ecommerce_name", "ingest_timestamp_utc"]
ACCEPTED = ("ecommerce_01", "ecommerce_02")
PAIR = ["product_name_sha256", "ecommerce_name"]


class QualityCheckError(RuntimeError):
    """Raised by ``assert_checks`` when any check finds violations."""


def out_of_range(col: str, lo: float, hi: float) -> Column:
    """Below ``lo``, above ``hi`` or NaN; bounds inclusive; NULL passes."""
    c = F.col(col)
    return F.coalesce(F.isnan(c) | (c < lo) | (c > hi), F.lit(False))


def not_accepted(col: str, values: Sequence[str]) -> Column:
    """Not exactly one of ``values`` (case and spaces count); NULL passes."""
    return F.coalesce(~F.col(col).isin(*values), F.lit(False))


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def between_violations(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    return df.where(out_of_range(col, lo, hi))


def accepted_values_violations(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct failing value with the number of rows holding it."""
    return df.where(not_accepted(col, values)).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def unique_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations occurring more than once (NULLs group together)."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def not_null_summary(df: DataFrame, cols: Sequence[str] = TABLE_COLUMNS) -> DataFrame:
    """One row per column: NULL count and pass flag, from a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], list(cols), "column_name", "failures")
    return long.select("column_name", "failures", (F.col("failures") == 0).alias("passed"))


def row_counts(price_lo: float, price_hi: float, platforms: Sequence[str]) -> list[Column]:
    """Failing rows of each check that looks at one row at a time."""
    return [*[F.count_if(F.col(c).isNull()).alias(f"not_null_{c}") for c in TABLE_COLUMNS],
            F.count_if(out_of_range("sale_price", price_lo, price_hi)).alias("price_in_range"),
            F.count_if(not_accepted("ecommerce_name", platforms)).alias("accepted_platform")]


def _duplicates(df: DataFrame) -> DataFrame:
    return unique_violations(df, PAIR).agg(
        F.lit("unique_product_platform").alias("check_name"), F.count(F.lit(1)).alias("failures"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("failing_rows"))


def check_report(df: DataFrame, price_lo: float = 0.0, price_hi: float = 10000.0,
                 platforms: Sequence[str] = ACCEPTED) -> DataFrame:
    """All eight checks with failure counts and the rows involved."""
    values = F.count_distinct(F.when(not_accepted("ecommerce_name", platforms), F.col("ecommerce_name")))
    counts = df.agg(*row_counts(price_lo, price_hi, platforms), values.alias("_values"))
    names = [c for c in counts.columns if c != "_values"]
    stack = counts.select(F.explode(F.array(*[F.struct(
        F.lit(n).alias("check_name"), F.col("_values" if n == "accepted_platform" else n).alias("failures"),
        F.col(n).alias("failing_rows")) for n in names])).alias("c")).select("c.*")
    report = _duplicates(df).unionByName(stack)
    return report.select("check_name", "failures", "failing_rows", (F.col("failures") == 0).alias("passed"))


def watched(df: DataFrame, price_lo: float = 0.0, price_hi: float = 10000.0,
            platforms: Sequence[str] = ACCEPTED) -> tuple[DataFrame, Observation]:
    """``df`` that counts the failing rows of its row-level checks while it is
    written, and where the counts can be read afterwards."""
    seen = Observation()
    return df.observe(seen, *row_counts(price_lo, price_hi, platforms)), seen


def watched_report(table: DataFrame, seen: Observation, platforms: Sequence[str] = ACCEPTED) -> DataFrame:
    """:func:`check_report` of a table just written through :func:`watched`.

    Only uniqueness still reads the table, and only its key columns; where
    platforms were refused, their distinct codes are counted too.
    """
    found = seen.get
    values = accepted_values_violations(table, "ecommerce_name", platforms).count() if found["accepted_platform"] else 0
    rows = [(n, values if n == "accepted_platform" else rows, rows) for n, rows in found.items()]
    counted = table.sparkSession.createDataFrame(rows, "check_name string, failures bigint, failing_rows bigint")
    return _duplicates(table).unionByName(counted).select("*", (F.col("failures") == 0).alias("passed"))


def assert_checks(report: DataFrame) -> None:
    """Raise ``QualityCheckError`` when any check in ``report`` failed.

    Only the failing check names (at most eight rows) reach the driver.
    """
    failed = [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityCheckError("quality checks failed: " + ", ".join(sorted(failed)))


def _table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "current_prices")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return not_null_summary(_table(spark, root))


def check_price_range(spark: SparkSession, root: str) -> DataFrame:
    return between_violations(_table(spark, root), "sale_price", 0.0, 10000.0).select(*TABLE_COLUMNS)


def check_accepted_platforms(spark: SparkSession, root: str) -> DataFrame:
    return accepted_values_violations(_table(spark, root), "ecommerce_name", ACCEPTED)


def check_unique_product_platform(spark: SparkSession, root: str) -> DataFrame:
    return unique_violations(_table(spark, root), PAIR)


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return check_report(_table(spark, root))


# Reference SQL (DuckDB) for the checks above, over a view named current_prices.

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS failures, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM current_prices" for c in TABLE_COLUMNS)

CHECK_PRICE_RANGE_SQL = """SELECT * FROM current_prices
WHERE isnan(sale_price) OR sale_price < 0 OR sale_price > 10000"""

CHECK_ACCEPTED_PLATFORMS_SQL = """SELECT ecommerce_name, count(*)::BIGINT AS n_rows FROM current_prices
WHERE ecommerce_name NOT IN ('ecommerce_01', 'ecommerce_02') GROUP BY ecommerce_name"""

CHECK_UNIQUE_PRODUCT_PLATFORM_SQL = """SELECT product_name_sha256, ecommerce_name, count(*)::BIGINT AS n_rows
FROM current_prices GROUP BY ALL HAVING count(*) > 1"""

RUN_QUALITY_CHECKS_SQL = """WITH dup AS (
  SELECT count(*) AS n FROM current_prices GROUP BY product_name_sha256, ecommerce_name HAVING count(*) > 1),
checks AS (
  SELECT 'unique_product_platform' AS check_name, (SELECT count(*) FROM dup) AS failures,
         (SELECT coalesce(sum(n), 0) FROM dup) AS failing_rows
""" + "".join(
    f"""  UNION ALL SELECT 'not_null_{c}', count(*) FILTER (WHERE {c} IS NULL),
         count(*) FILTER (WHERE {c} IS NULL) FROM current_prices
""" for c in TABLE_COLUMNS) + """  UNION ALL SELECT 'price_in_range',
         count(*) FILTER (WHERE isnan(sale_price) OR sale_price < 0 OR sale_price > 10000),
         count(*) FILTER (WHERE isnan(sale_price) OR sale_price < 0 OR sale_price > 10000)
  FROM current_prices
  UNION ALL SELECT 'accepted_platform',
         count(DISTINCT ecommerce_name) FILTER (WHERE ecommerce_name NOT IN ('ecommerce_01', 'ecommerce_02')),
         count(*) FILTER (WHERE ecommerce_name NOT IN ('ecommerce_01', 'ecommerce_02'))
  FROM current_prices)
SELECT check_name, failures::BIGINT AS failures, failing_rows::BIGINT AS failing_rows,
       failures = 0 AS passed FROM checks"""
