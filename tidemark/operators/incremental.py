"""High-water mark, keyed upsert and the daily incremental load.

The current-price table is rewritten as a whole on every load: the new state
is computed from the old one and written to a new location, never over the
files being read. A load run keeps only source rows strictly newer than the
table's newest time (a single, global mark), keeps the newest row per product
key, and upserts on (key, platform) with plain equality, so a NULL in either
key column never matches and every duplicate of a matched pair is updated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key, lowest_price_first

TABLE_COLUMNS = ["product_name_sha256", "product_name", "sale_price",
                 "ecommerce_name", "ingest_timestamp_utc"]
PAIR = ["product_name_sha256", "ecommerce_name"]
TS = "ingest_timestamp_utc"


def high_water_mark(target: DataFrame, ts: str = TS) -> DataFrame:
    """One row: ``mark`` = newest non-NULL time, ``n_rows`` = all rows."""
    return target.agg(F.max(ts).alias("mark"), F.count(F.lit(1)).alias("n_rows"))


def newer_than_mark(source: DataFrame, target: DataFrame, ts: str = TS) -> DataFrame:
    """Rows of ``source`` strictly newer than the newest time in ``target``.

    The mark is an uncorrelated scalar subquery, evaluated once on the
    executors; a NULL mark (empty target) lets no row through.
    """
    mark = target.agg(F.max(ts)).scalar()
    return source.where(F.col(ts) > mark)


def keep_latest(source: DataFrame, per_platform: bool = False) -> DataFrame:
    """The source rows a run applies: the newest per key, or per (key, platform)."""
    keys = PAIR if per_platform else ["product_name_sha256"]
    return latest_per_key(source, keys, TS,
                          tie_break=[lowest_price_first(), F.col("product_name")])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str] = tuple(PAIR)) -> DataFrame:
    """Merge ``source`` (unique on ``keys``) into ``target``.

    Every target row equal to a source row on all keys takes all of that row's
    values, NULLs included; source rows matching nothing are appended; other
    target rows are kept, duplicates included. Keys compare with plain
    equality, so NULL keys never match.

    ``source`` is used three times and is best read from files: Spark then
    knows its size, and where that is small enough to broadcast, the target is
    only scanned, never shuffled.
    """
    cols, keys = target.columns, list(keys)
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_hit"))
    cond = [F.col(k) == F.col(f"_s_{k}") for k in keys]
    updated = target.join(s, cond, "left").select(
        *[F.when(F.col("_hit"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in cols])
    # Keys of the source rows that found a partner; the other rows are inserted.
    hit = target.select(*keys).join(s.select(*[f"_s_{k}" for k in keys]), cond).select(*keys).distinct()
    return updated.unionByName(source.join(hit, keys, "left_anti").select(*cols))


def upsert_bucketed(target: DataFrame, source: DataFrame, keys: Sequence[str] = tuple(PAIR)) -> DataFrame:
    """:func:`upsert` for a target stored in buckets of ``keys``.

    One full outer join does the whole merge. The target's buckets are the
    join's partitions, so only ``source`` is shuffled, however large the two
    are, and the result comes out in the same buckets.
    """
    cols = target.columns
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_hit"))
    merged = target.join(s, [F.col(k) == F.col(f"_s_{k}") for k in keys], "full_outer")
    return merged.select(*[F.when(F.col("_hit"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in cols])
