"""Keeping the newest row per key, and numbering rows newest first.

``latest_per_key`` is an aggregation, not a window: every map task first
reduces its rows to one candidate per key, so a key holding a large share of
all rows is shuffled as a handful of candidates rather than as all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str,
                   tie_break: Sequence[Column] = ()) -> DataFrame:
    """One row per distinct ``keys`` (NULLs group together): the row with the
    greatest ``ts``, NULL times losing to any time.

    Rows tied on ``ts`` are decided by the largest ``tie_break`` values, then by
    the remaining columns in order, so the survivor is deterministic and all of
    its values come from one input row.
    """
    cols = df.columns
    rest = [c for c in cols if c not in keys]
    order = [F.col(ts).alias("_o0")] + [c.alias(f"_o{i + 1}") for i, c in enumerate(tie_break)]
    packed = F.struct(*order, *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*cols)


def lowest_price_first(price: str = "sale_price") -> Column:
    """Tie-break column for ``latest_per_key``: the lowest price wins, NULL last."""
    return -F.col(price)


def number_newest_first(df: DataFrame, keys: Sequence[str], ts: str,
                        tie_break: Sequence[Column] = (), out: str = "rn") -> DataFrame:
    """Number each key's rows 1..n by ``ts`` descending, NULL times last."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc_nulls_last(), *tie_break)
    return df.withColumn(out, F.row_number().over(w))
