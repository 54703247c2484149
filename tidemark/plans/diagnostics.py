"""Row-level diagnostics of the delivered observations: what cleaning merges,
what parsing rejects, what arrives late or twice, and what a load would drop.

Wherever a result is per distinct title, rows are first reduced to distinct
(title, ...) with counts, so the regex cleaning and hashing run once per
distinct title instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import sql_text as S
from tidemark.functions.names import clean_name, key_text, product_key, raw_name_hash
from tidemark.functions.times import bad_ingest_ts, ingest_ts_ok, parse_ingest_ts
from tidemark.operators.numbering import number_by_blocks, salt
from tidemark.plans.observations import (
    ACCEPTED_PLATFORMS, KEY, PLATFORM, PRICE_MAX, PRICE_MIN, TS, keyed, observations)
from tidemark.sources.tables import read_table, written


def raw_name_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Hex SHA-256 of every distinct raw title, exactly as delivered."""
    names = observations(spark, root).select("product_name").distinct()
    return names.select("product_name", raw_name_hash("product_name").alias(KEY))


def parsed_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct batch-time text with its parsed value and a parse flag."""
    texts = observations(spark, root).select(TS).distinct()
    return texts.select(TS, parse_ingest_ts(TS).alias("parsed"), ingest_ts_ok(TS).alias("ok"))


def _title_counts(obs: DataFrame, *extra: str) -> DataFrame:
    """Rows with a title, reduced to distinct (title, extra...) with row counts."""
    return (obs.where(F.col("product_name").isNotNull())
            .groupBy("product_name", *extra).agg(F.count(F.lit(1)).alias("_rows")))


def name_variants_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings, display names and platforms behind each product key."""
    titles = _title_counts(observations(spark, root), PLATFORM)
    titles = titles.select("*", product_key("product_name").alias(KEY),
                           clean_name("product_name").alias("_display"))
    return titles.groupBy(KEY).agg(
        F.sum("_rows").alias("n_rows"),
        F.count_distinct("product_name").alias("n_spellings"),
        F.count_distinct("_display").alias("n_display_names"),
        F.count_distinct(PLATFORM).alias("n_platforms"))


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys shared by two or more different display names."""
    titles = _title_counts(observations(spark, root))
    titles = titles.select("_rows", key_text("product_name").alias("key_text"),
                           clean_name("product_name").alias("_display"))
    per_key = titles.groupBy("key_text").agg(
        F.array_sort(F.collect_set("_display")).alias("display_names"),
        F.sum("_rows").alias("n_rows"))
    return (per_key.where(F.size("display_names") >= 2)
            .select(F.unhex(F.sha2("key_text", 256)).alias(KEY), "key_text", "display_names", "n_rows"))


def empty_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw titles whose key text is empty, so all of them share one key."""
    titles = _title_counts(observations(spark, root), "source_file")
    empty = titles.where(key_text("product_name") == "")
    return empty.groupBy("product_name").agg(F.sum("_rows").alias("n_rows"),
                                             F.count(F.lit(1)).alias("n_files"))


def timestamp_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Batch times written in more than one exact text form."""
    texts = (observations(spark, root).where(F.col(TS).isNotNull())
             .groupBy(TS).agg(F.count(F.lit(1)).alias("_rows")))
    parsed = texts.select(TS, "_rows", parse_ingest_ts(TS).alias("batch_time")).where(
        F.col("batch_time").isNotNull())
    per_time = parsed.groupBy("batch_time").agg(
        F.array_sort(F.collect_list(TS)).alias("texts"), F.sum("_rows").alias("n_rows"))
    return per_time.where(F.size("texts") >= 2)


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered in a folder dated after their own batch date."""
    rows = observations(spark, root).select(
        "source_file", "line_no", "ingest_date", parse_ingest_ts(TS).alias("batch_time"))
    late = rows.where(F.to_date("batch_time") < F.col("ingest_date"))
    return late.select("source_file", "line_no", "ingest_date", "batch_time",
                       F.datediff("ingest_date", F.to_date("batch_time")).alias("days_late"))


def timestamp_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose non-NULL batch-time text does not parse."""
    obs = observations(spark, root)
    return obs.where(bad_ingest_ts(TS)).select("source_file", "line_no", "ingest_date", TS)


def invalid_price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose price is missing, NaN, negative or above the maximum."""
    p = F.col("sale_price")
    reason = (F.when(p.isNull(), F.lit("null")).when(F.isnan(p), F.lit("nan"))
              .when(p < PRICE_MIN, F.lit("negative")).when(p > PRICE_MAX, F.lit("above_max")))
    rows = observations(spark, root).select("source_file", "line_no", "sale_price", reason.alias("reason"))
    return rows.where(F.col("reason").isNotNull())


def unknown_platform_rows(spark: SparkSession, root: str) -> DataFrame:
    """Platform codes outside the accepted list (NULL included), with counts."""
    obs = observations(spark, root)
    bad = obs.where(F.col(PLATFORM).isNull() | ~F.col(PLATFORM).isin(*ACCEPTED_PLATFORMS))
    return bad.groupBy(PLATFORM).agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_distinct("source_file").alias("n_files"))


def dedup_observations(spark: SparkSession, root: str) -> DataFrame:
    """One row per exact (raw title, timestamp text, platform); NULLs group together."""
    return dedup_rows(observations(spark, root))


def dedup_rows(obs: DataFrame) -> DataFrame:
    """Exact-text deduplication; the surviving price is the group's lowest."""
    return obs.groupBy("product_name", TS, PLATFORM).agg(
        F.min("sale_price").alias("sale_price"), F.count(F.lit(1)).alias("n_rows"))


def select_batch(spark: SparkSession, root: str, batch_text: str | None = None) -> DataFrame:
    """Rows whose timestamp text equals ``batch_text`` exactly.

    By default the text is the first split target's, read as a scalar
    subquery so no value passes through the driver.
    """
    obs = observations(spark, root)
    if batch_text is None:
        targets = read_table(spark, root, "split_targets")
        value = targets.where(F.col("target_id") == 1).select("batch_text").scalar()
    else:
        value = F.lit(batch_text)
    return obs.where(F.col(TS) == value)


def large_keys(obs: DataFrame, rows: int) -> DataFrame:
    """Keys (NULL included) that hold more than ``rows`` rows. Rows are counted
    by title first, so each title is cleaned and hashed once."""
    titles = obs.groupBy("product_name").agg(F.count(F.lit(1)).alias("_rows"))
    return titles.groupBy(product_key("product_name").alias("_large")).agg(F.sum("_rows").alias("_rows")).where(
        F.col("_rows") > rows).select("_large", F.lit(True).alias("_cut"))


def rank_product_rows(spark: SparkSession, root: str, rows_per_task: int = 1_000_000, buckets: int = 32) -> DataFrame:
    """Number each key's rows newest first (NULL times last).

    A key with more than ``rows_per_task`` rows is numbered by many tasks: its
    rows of one time are spread over ``buckets`` salted blocks.
    """
    obs = observations(spark, root)
    k = keyed(obs).select("source_file", "line_no", F.col("key").alias(KEY), F.col("batch_time").alias(TS))
    k = k.join(large_keys(obs, rows_per_task), F.col(KEY).eqNullSafe(F.col("_large")), "left").select(
        *k.columns, F.coalesce("_cut", F.lit(False)).alias("_large"), salt(["source_file", "line_no"], buckets).alias("_salt"))
    ranked = number_by_blocks(
        k, [KEY], [TS, "_salt"],
        block_order=[F.col(TS).desc_nulls_last(), F.col("_salt")],
        within_order=[F.col(TS).desc_nulls_last(), F.col("source_file"), F.col("line_no")], cut=F.col("_large"))
    return ranked.select("source_file", "line_no", KEY, TS, "rn")


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First ``n`` rows in file order with the raw-title hash prepended."""
    obs = observations(spark, root)
    order = [F.col("source_file").asc(), F.col("line_no").asc()]
    top = obs.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("pos"),
                      raw_name_hash("product_name").alias(KEY), "product_name", "sale_price",
                      TS, PLATFORM)


def day_marks(obs: DataFrame, target: DataFrame) -> DataFrame:
    """Per ingest folder: its row stats and the mark an in-order replay would
    see before loading it (greatest of the table's mark and every parseable
    time of earlier folders).

    The per-folder table has one row per delivery day, so the running maximum
    over it is a window on a small, calendar-sized input.
    """
    m0 = target.agg(F.max("ingest_timestamp_utc")).scalar()
    per_day = obs.select("ingest_date", parse_ingest_ts(TS).alias("_t")).groupBy("ingest_date").agg(
        F.max("_t").alias("_day_max"))
    earlier = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select("ingest_date", F.greatest(m0, F.max("_day_max").over(earlier)).alias("mark"))


def watermark_dropped_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows an in-order daily replay drops: no time, or not after the mark."""
    obs = observations(spark, root)
    marks = day_marks(obs, read_table(spark, root, "current_prices"))
    rows = obs.select("source_file", "line_no", "ingest_date", parse_ingest_ts(TS).alias("batch_time"))
    rows = rows.join(F.broadcast(marks), "ingest_date")
    reason = (F.when(F.col("batch_time").isNull(), F.lit("no_time"))
              .when(F.col("batch_time") <= F.col("mark"), F.lit("not_after_mark")))
    out = rows.select("source_file", "line_no", "ingest_date", "batch_time", "mark", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def daily_load_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest folder: would its strict load run, and what would it consider."""
    obs = observations(spark, root)
    marks = day_marks(obs, read_table(spark, root, "current_prices"))
    rows = obs.select("ingest_date", TS, parse_ingest_ts(TS).alias("_t"),
                      product_key("product_name").alias("_k"))
    rows = rows.join(F.broadcast(marks), "ingest_date")
    new = F.col("_t") > F.col("mark")
    per_day = rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(TS).isNull()).alias("n_null_time"),
        F.count_if(F.col(TS).isNotNull() & F.col("_t").isNull()).alias("n_bad_time"),
        F.first("mark").alias("mark"),
        F.count_if(new).alias("n_new"),
        F.count_distinct(F.when(new, F.col("_k"))).alias("_keys"),
        F.max(new & F.col("_k").isNull()).alias("_null_key"))
    return per_day.select(
        "ingest_date", "n_rows", "n_null_time", "n_bad_time",
        (F.col("n_bad_time") == 0).alias("loadable"), "mark", "n_new",
        (F.col("_keys") + F.coalesce(F.col("_null_key").cast("long"), F.lit(0))).alias("n_new_keys"))


def possible_copies(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Files whose rows, in any order, seem to be those of another file too:
    equal in number and in the sums of both halves of the row hashes."""
    row = F.xxhash64(*fields)
    sums = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.shiftrightunsigned(row, 32)).alias("_high"),
        F.sum(row.bitwiseAND(0xFFFFFFFF)).alias("_low"))
    same = Window.partitionBy("_n", "_high", "_low")
    return sums.withColumn("_files", F.count(F.lit(1)).over(same)).where("_files > 1").select("source_file")


def resent_files(spark: SparkSession, root: str, line_block: int = 1_000_000) -> DataFrame:
    """Files that are line-by-line copies of another file.

    One aggregation finds the files that may be copies; only their rows are
    read again, numbered and written out. Each of these files gets a 128-bit,
    order-aware fingerprint (two XOR-folded row hashes over position and
    values) and its row count; files sharing both are candidates, and each
    candidate is then compared row by row with the smallest file name of its
    group, so the grouping is exact. Positions are numbered in blocks of
    ``line_block`` lines, so a very large file is not numbered by one task.
    """
    obs = observations(spark, root)
    fields = ["product_name", "sale_price", TS, PLATFORM]
    rows = obs.join(possible_copies(obs, fields), "source_file", "left_semi").select(
        "source_file", "line_no", *fields, F.floor(F.col("line_no") / line_block).alias("_blk"))
    rows = written(number_by_blocks(rows, ["source_file"], ["_blk"], [F.col("_blk")],
                                    [F.col("line_no")], out="_pos"), "possible_copies")
    prints = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bit_xor(F.xxhash64("_pos", *fields)).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("second-hash"), "_pos", *fields)).alias("_h2"))
    group = Window.partitionBy("n_rows", "_h1", "_h2")
    cands = prints.select("source_file", "n_rows", F.count(F.lit(1)).over(group).alias("_g"),
                          F.min("source_file").over(group).alias("copy_of")).where(F.col("_g") >= 2)
    # Exact check of each candidate against its group's representative.
    mine = rows.join(cands.select("source_file", "copy_of"), "source_file")
    rep = rows.select(F.col("source_file").alias("copy_of"), F.col("_pos").alias("_rpos"),
                      *[F.col(c).alias(f"_r_{c}") for c in fields])
    same = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in fields]
    matched = (mine.join(rep, (mine["copy_of"] == rep["copy_of"]) & (F.col("_pos") == F.col("_rpos")))
               .where(same[0] & same[1] & same[2] & same[3])
               .groupBy(mine["source_file"]).agg(F.count(F.lit(1)).alias("_m")))
    verified = cands.join(matched, "source_file").where(F.col("_m") == F.col("n_rows"))
    sizes = Window.partitionBy("copy_of")
    return verified.select("source_file", "copy_of",
                           F.count(F.lit(1)).over(sizes).alias("n_copies"), "n_rows").where(
        F.col("n_copies") >= 2)


# Reference SQL (DuckDB) for the queries above, over views named as the tables.

RAW_NAME_HASH_SQL = """SELECT product_name, sha256(product_name) AS product_name_sha256
FROM (SELECT DISTINCT product_name FROM price_observations)"""

PARSE_INGEST_TIMESTAMP_SQL = f"""SELECT ingest_timestamp_utc, {S.parse_ts('ingest_timestamp_utc')} AS parsed,
       CASE WHEN ingest_timestamp_utc IS NULL THEN NULL
            ELSE {S.parse_ts('ingest_timestamp_utc')} IS NOT NULL END AS ok
FROM (SELECT DISTINCT ingest_timestamp_utc FROM price_observations)"""

DEDUP_OBSERVATIONS_SQL = """SELECT product_name, ingest_timestamp_utc, ecommerce_name,
       min(sale_price) AS sale_price, count(*)::BIGINT AS n_rows
FROM price_observations GROUP BY ALL"""

SELECT_BATCH_SQL = """SELECT product_name, sale_price, ingest_timestamp_utc, ecommerce_name,
       ingest_date, source_file, line_no
FROM price_observations
WHERE ingest_timestamp_utc = (SELECT batch_text FROM split_targets WHERE target_id = 1)"""

PREVIEW_ROWS_SQL = """SELECT row_number() OVER (ORDER BY source_file, line_no)::INTEGER AS pos,
       sha256(product_name) AS product_name_sha256, product_name, sale_price,
       ingest_timestamp_utc, ecommerce_name
FROM price_observations ORDER BY source_file, line_no LIMIT 5"""

NAME_VARIANTS_PER_KEY_SQL = f"""WITH {S.KEYED}
SELECT key AS product_name_sha256, count(*)::BIGINT AS n_rows,
       count(DISTINCT product_name)::BIGINT AS n_spellings,
       count(DISTINCT display_name)::BIGINT AS n_display_names,
       count(DISTINCT ecommerce_name)::BIGINT AS n_platforms
FROM keyed WHERE product_name IS NOT NULL GROUP BY key"""

KEY_COLLISIONS_SQL = f"""WITH {S.KEYED}
SELECT key AS product_name_sha256, {S.key_text('any_value(product_name)')} AS key_text,
       list_sort(list(DISTINCT display_name)) AS display_names, count(*)::BIGINT AS n_rows
FROM keyed WHERE product_name IS NOT NULL GROUP BY key
HAVING count(DISTINCT display_name) >= 2"""

EMPTY_KEY_ROWS_SQL = f"""SELECT product_name, count(*)::BIGINT AS n_rows,
       count(DISTINCT source_file)::BIGINT AS n_files
FROM price_observations
WHERE product_name IS NOT NULL AND {S.key_text('product_name')} = ''
GROUP BY product_name"""

TIMESTAMP_TEXT_VARIANTS_SQL = f"""WITH {S.KEYED}
SELECT batch_time, list_sort(list(DISTINCT ingest_timestamp_utc)) AS texts, count(*)::BIGINT AS n_rows
FROM keyed WHERE batch_time IS NOT NULL GROUP BY batch_time
HAVING count(DISTINCT ingest_timestamp_utc) >= 2"""

LATE_DELIVERIES_SQL = f"""WITH {S.KEYED}
SELECT source_file, line_no, ingest_date, batch_time,
       (ingest_date - CAST(batch_time AS DATE))::INTEGER AS days_late
FROM keyed WHERE CAST(batch_time AS DATE) < ingest_date"""

TIMESTAMP_QUARANTINE_SQL = f"""SELECT source_file, line_no, ingest_date, ingest_timestamp_utc
FROM price_observations
WHERE ingest_timestamp_utc IS NOT NULL AND {S.parse_ts('ingest_timestamp_utc')} IS NULL"""

INVALID_PRICE_ROWS_SQL = """SELECT source_file, line_no, sale_price,
       CASE WHEN sale_price IS NULL THEN 'null' WHEN isnan(sale_price) THEN 'nan'
            WHEN sale_price < 0 THEN 'negative' ELSE 'above_max' END AS reason
FROM price_observations
WHERE sale_price IS NULL OR isnan(sale_price) OR sale_price < 0 OR sale_price > 10000"""

UNKNOWN_PLATFORM_ROWS_SQL = """SELECT ecommerce_name, count(*)::BIGINT AS n_rows,
       count(DISTINCT source_file)::BIGINT AS n_files
FROM price_observations
WHERE ecommerce_name IS NULL OR ecommerce_name NOT IN ('ecommerce_01', 'ecommerce_02')
GROUP BY ecommerce_name"""

_MARKS = f"""per_day AS (
  SELECT ingest_date, max({S.parse_ts('ingest_timestamp_utc')}) AS day_max
  FROM price_observations GROUP BY ingest_date),
m0 AS (SELECT max(ingest_timestamp_utc) AS m0 FROM current_prices),
marks AS (
  SELECT d.ingest_date,
         (SELECT CASE WHEN m0.m0 IS NULL THEN max(e.day_max)
                      WHEN max(e.day_max) IS NULL THEN m0.m0
                      ELSE greatest(m0.m0, max(e.day_max)) END
          FROM per_day e WHERE e.ingest_date < d.ingest_date) AS mark
  FROM per_day d, m0)"""

WATERMARK_DROPPED_ROWS_SQL = f"""WITH {_MARKS},
rows AS (
  SELECT o.source_file, o.line_no, o.ingest_date, {S.parse_ts('o.ingest_timestamp_utc')} AS batch_time, m.mark
  FROM price_observations o JOIN marks m USING (ingest_date))
SELECT source_file, line_no, ingest_date, batch_time, mark,
       CASE WHEN batch_time IS NULL THEN 'no_time' ELSE 'not_after_mark' END AS reason
FROM rows WHERE batch_time IS NULL OR batch_time <= mark"""

DAILY_LOAD_READINESS_SQL = f"""WITH {_MARKS},
rows AS (
  SELECT o.ingest_date, o.ingest_timestamp_utc AS text, {S.parse_ts('o.ingest_timestamp_utc')} AS t,
         {S.product_key('o.product_name')} AS k, m.mark
  FROM price_observations o JOIN marks m USING (ingest_date))
SELECT ingest_date, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE text IS NULL)::BIGINT AS n_null_time,
       count(*) FILTER (WHERE text IS NOT NULL AND t IS NULL)::BIGINT AS n_bad_time,
       count(*) FILTER (WHERE text IS NOT NULL AND t IS NULL) = 0 AS loadable,
       any_value(mark) AS mark,
       count(*) FILTER (WHERE t > mark)::BIGINT AS n_new,
       (count(DISTINCT k) FILTER (WHERE t > mark)
        + CASE WHEN bool_or(t > mark AND k IS NULL) THEN 1 ELSE 0 END)::BIGINT AS n_new_keys
FROM rows GROUP BY ingest_date"""

RESENT_FILES_SQL = """WITH rows AS (
  SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS pos,
         product_name, sale_price, ingest_timestamp_utc, ecommerce_name
  FROM price_observations),
sizes AS (SELECT source_file, count(*) AS n FROM rows GROUP BY source_file),
same AS (
  SELECT a.source_file AS f, b.source_file AS g
  FROM sizes a JOIN sizes b ON a.n = b.n
  WHERE NOT EXISTS (
    SELECT 1 FROM rows x JOIN rows y ON x.pos = y.pos
    WHERE x.source_file = a.source_file AND y.source_file = b.source_file
      AND NOT (x.product_name IS NOT DISTINCT FROM y.product_name
               AND (x.sale_price IS NOT DISTINCT FROM y.sale_price
                    OR (isnan(x.sale_price) AND isnan(y.sale_price)))
               AND x.ingest_timestamp_utc IS NOT DISTINCT FROM y.ingest_timestamp_utc
               AND x.ecommerce_name IS NOT DISTINCT FROM y.ecommerce_name))),
groups AS (SELECT f, min(g) AS copy_of, count(*)::BIGINT AS n_copies FROM same GROUP BY f)
SELECT g.f AS source_file, g.copy_of, g.n_copies, s.n::BIGINT AS n_rows
FROM groups g JOIN sizes s ON s.source_file = g.f WHERE g.n_copies >= 2"""
