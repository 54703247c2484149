"""The cleaning and parsing rules written as DuckDB SQL text.

These spell the same rules as ``names`` and ``times`` in another engine, so
reference SQL for the queries can be checked against the Spark plans. DuckDB
differences: ``regexp_replace`` needs the 'g' flag, the Thai class is
``\\p{Thai}``, ``trim`` needs the explicit character set, ``sha256`` returns hex.
"""

from __future__ import annotations

# The five trimmed space characters: space, tab, LF, FF, CR.
WS = "(chr(32) || chr(9) || chr(10) || chr(12) || chr(13))"

KEY_CLASS = r"[^a-z0-9 \t\n\f\r\p{Thai}+&\-]"
NAME_CLASS = r"[^a-z0-9 \t\n\f\r\p{Thai}+&()\-]"
TS_SHAPE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"


def key_text(c: str) -> str:
    return f"trim(regexp_replace(lower({c}), '{KEY_CLASS}', '', 'g'), {WS})"


def display_name(c: str) -> str:
    return f"trim(regexp_replace(lower({c}), '{NAME_CLASS}', '', 'g'), {WS})"


def product_key(c: str) -> str:
    return f"from_hex(sha256({key_text(c)}))"


def parse_ts(c: str) -> str:
    t = f"trim({c}, {WS})"
    return (f"(CASE WHEN regexp_full_match({t}, '{TS_SHAPE}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)")


# Every observation row with its key, display name and lenient batch time.
KEYED = f"""keyed AS (
  SELECT *, {product_key('product_name')} AS key, {display_name('product_name')} AS display_name,
         {parse_ts('ingest_timestamp_utc')} AS batch_time
  FROM price_observations)"""

# Valid rows, distinct observations and batch prices.
VALID = KEYED + """,
valid_rows AS (
  SELECT key AS product_name_sha256, ecommerce_name, batch_time AS ingest_timestamp_utc, sale_price
  FROM keyed
  WHERE product_name IS NOT NULL AND ecommerce_name IN ('ecommerce_01', 'ecommerce_02')
    AND sale_price IS NOT NULL AND NOT isnan(sale_price) AND sale_price >= 0 AND sale_price <= 10000
    AND batch_time IS NOT NULL),
valid AS (
  SELECT product_name_sha256, ecommerce_name, ingest_timestamp_utc, sale_price,
         count(*)::BIGINT AS n_rows
  FROM valid_rows GROUP BY ALL),
bp AS (
  SELECT product_name_sha256, ecommerce_name, ingest_timestamp_utc, min(sale_price) AS price,
         count(*)::BIGINT AS n_prices
  FROM valid GROUP BY ALL)"""

# Rows in the current-price layout with ingest_date and a bad-text flag.
CLEANED = f"""cleaned AS (
  SELECT {product_key('product_name')} AS product_name_sha256,
         {display_name('product_name')} AS product_name, sale_price, ecommerce_name,
         {parse_ts('ingest_timestamp_utc')} AS ingest_timestamp_utc, ingest_date,
         (ingest_timestamp_utc IS NOT NULL AND {parse_ts('ingest_timestamp_utc')} IS NULL) AS bad
  FROM price_observations)"""

# Order that decides ties among rows of one key and time, as the Spark plans
# do: lowest price first (NaN before numbers, NULL last), then the greatest
# display name, then the greatest platform.
TIE_ORDER = ("ingest_timestamp_utc DESC NULLS LAST, -sale_price DESC NULLS LAST, "
             "product_name DESC NULLS LAST, ecommerce_name DESC NULLS LAST")
