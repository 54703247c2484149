"""Helpers shared by the corpus operators: input table, settled
intermediates, and texts compressed for a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import work_dir
from tidemark.sources.tables import read_table

# A word: a run of anything but space and the control characters tab to
# carriage return. Python's bytes.split() cuts at the same six characters.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def settle(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files: they repeat no work, survive lost
    executors, and Spark knows the real size when it picks a join.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack_text(text: str | None) -> bytes | None:
    if text is None:
        return None
    raw = text.encode()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack_text(packed: bytes | None) -> str | None:
    if packed is None:
        return None
    size = int.from_bytes(packed[:8], "little")
    return pa.decompress(packed[8:], decompressed_size=size, codec="zstd", asbytes=True).decode()


@F.pandas_udf(T.BinaryType())
def packed(text: pd.Series) -> pd.Series:
    """Texts compressed for a shuffle; about two thirds of what the shuffle's
    own compression leaves."""
    return text.map(pack_text, na_action="ignore")


def text_key() -> F.Column:
    """With the id, tells apart rows that repeat an id with another text."""
    return F.coalesce(F.xxhash64("text"), F.lit(0))


def slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``most`` bytes of ``column``, one row at least."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    if not len(sizes):
        return
    group = (np.cumsum(sizes) - sizes) // most
    cuts = [0, *np.flatnonzero(np.diff(group)) + 1, len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)
