"""Row numbering that does not put a whole group into one task.

A plain ``row_number() OVER (PARTITION BY key ...)`` sends every row of a key
to one task; a key or file holding a third of all rows would then be one
enormous task. Here large groups are cut into blocks that are contiguous in the
requested order (for example a time plus a hash salt, or a range of line
numbers). Rows are numbered inside their block, a running sum over the small
table of block sizes gives each block's offset, and the offset is added to
each row's number. Groups of ordinary size stay whole and need no offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_by_blocks(df: DataFrame, keys: Sequence[str], blocks: Sequence[str],
                     block_order: Sequence[Column], within_order: Sequence[Column],
                     out: str = "rn", cut: Column | None = None) -> DataFrame:
    """Number each key's rows 1..n.

    ``blocks`` are columns that cut a key's rows into pieces; ``block_order``
    orders the pieces (it must only use ``blocks`` columns) and
    ``within_order`` orders rows inside a piece. The result equals a single
    row_number over ``keys`` whenever pieces are contiguous in that order.
    ``cut`` says which rows belong to keys that are cut up at all (by default
    every key is); it must be the same for all rows of a key.

    Rows are shuffled once, by key and block. Sizes are counted only for blocks
    of keys that are cut up, so the table of offsets follows the number of
    large keys, not of rows. Blocks are compared as structs, which treat NULL
    fields as equal, so NULL keys and times form blocks like any value.
    """
    keys, blocks = list(keys), list(blocks)
    cut = F.lit(True) if cut is None else cut
    block = F.struct(*keys, *[F.when(cut, F.col(c)).alias(c) for c in blocks], cut.alias("_cut"))
    staged = df.withColumn("_blk_id", block)
    inside = Window.partitionBy("_blk_id").orderBy(*within_order)
    counts = staged.where("_blk_id._cut").groupBy("_blk_id").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*[F.col(f"_blk_id.{k}") for k in keys]).orderBy(
        *block_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk_id", "_n", "_blk_id.*").select(
        F.col("_blk_id").alias("_b_id"), F.sum("_n").over(before).alias("_off"))
    joined = staged.withColumn("_r", F.row_number().over(inside)).join(offsets, F.col("_blk_id") == F.col("_b_id"), "left")
    return joined.select(*df.columns, (F.coalesce("_off", F.lit(0)) + F.col("_r")).cast("int").alias(out))


def salt(cols: Sequence[str], buckets: int) -> Column:
    """A stable bucket in [0, buckets) from a row's identifying columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")
