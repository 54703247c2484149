"""Parsing one CSV record of the price feed with native column expressions.

A record is split at commas. A field that starts with a double quote is
quoted: it runs to the next quote that is not part of a doubled quote (which
stands for one quote) and that quote must end the record or be followed by a
comma. Other fields are taken literally. The patterns use possessive
quantifiers, so matching is linear and cannot backtrack into another reading
of the same record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import ingest_ts_ok

# One field: a quoted field (doubled quotes inside) or a literal field that
# does not start with a quote.
_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'

# A whole record whose quoting is well formed.
RECORD_SHAPE = rf'^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z'

# Each field with its terminating comma; applied to the record plus one comma.
FIELD_WITH_COMMA = r'\G("(?:[^"]++|"")*+"|[^,]*+),'

# A plain decimal number: sign, digits, one point, optional exponent.
PLAIN_NUMBER = r'^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z'

N_FIELDS = 4


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(record: Column) -> Column:
    """Raw field texts (quotes still on) of a well-formed record."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_WITH_COMMA), 1)


def unquote(field: Column) -> Column:
    """Field value: quotes removed, doubled quotes undone, empty text as NULL."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def parse_records(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``reason`` and the four fields parsed from column ``line``.

    reason is the first that applies of 'bad_quote', 'field_count',
    'bad_price', 'bad_timestamp', or NULL for a good record, whose fields are
    then filled (empty fields are NULL). The steps are separate projections,
    so each regex runs once per record.
    """
    staged = df.withColumn("_rec", strip_cr(F.col(line)))
    staged = staged.withColumn("_raw", split_fields(F.col("_rec")))
    staged = staged.select(
        "*", F.col("_rec").rlike(RECORD_SHAPE).alias("_shape"), F.size("_raw").alias("_n"),
        *[unquote(F.try_element_at(F.col("_raw"), F.lit(i + 1))).alias(f"_f{i}")
          for i in range(N_FIELDS)])
    price, ts = F.col("_f1"), F.col("_f2")
    reason = (F.when(~F.col("_shape"), F.lit("bad_quote"))
              .when(F.col("_n") != N_FIELDS, F.lit("field_count"))
              .when(price.isNotNull() & ~price.rlike(PLAIN_NUMBER), F.lit("bad_price"))
              .when(ts.isNotNull() & ~ingest_ts_ok(ts), F.lit("bad_timestamp")))
    staged = staged.withColumn("reason", reason)
    good = F.col("reason").isNull()
    out = staged.select(
        "*",
        F.when(good, F.col("_f0")).alias("product_name"),
        F.when(good, price.try_cast("double")).alias("sale_price"),
        F.when(good, ts).alias("ingest_timestamp_utc"),
        F.when(good, F.col("_f3")).alias("ecommerce_name"))
    return out.drop("_rec", "_raw", "_shape", "_n", *[f"_f{i}" for i in range(N_FIELDS)])
