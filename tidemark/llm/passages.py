"""Passages repeated across documents, found by difference-cover anchors.

A window of ``WINDOW`` words is repeated if it also starts in an earlier
document. Hashing every window would shuffle one row per word. Instead only
anchors are hashed: runs of seven words that start at places whose remainder
modulo seven is 0, 1 or 3. Every difference modulo seven occurs between two of
these remainders, so wherever two equal windows stand, they share an anchor
that starts at the same one of their first seven words. Anchors that several
documents have are then extended to whole windows, which are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.work import documents, packed, settle, text_key, unpack_text

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
_NO_ID = (1 << 63) - 1


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int, starts: np.ndarray, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of the ``length`` words from each of ``starts`` on."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(length):
        out = (out ^ hashes[starts + i]) * np.uint64(factor)
        out ^= out >> np.uint64(29)
    return out


def anchors(hashes: np.ndarray, at: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and 48-bit hashes of the anchors among words that stand ``at`` a
    place in their document with ``left`` words from there on."""
    rest = at % PERIOD
    starts = np.flatnonzero(np.logical_or.reduce([rest == r for r in COVER]) & (left >= ANCHOR))
    return starts, (run_hashes(hashes, ANCHOR, starts) >> np.uint64(16)).view(np.int64)


def first_and_last(values: tuple[np.ndarray, ...], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest and the largest of ``docs`` among the rows
    with equal ``values``."""
    order = np.lexsort((docs, *values))
    new = np.logical_or.reduce([np.diff(v[order], prepend=v[order[:1]] - 1) != 0 for v in values]) if len(docs) else np.zeros(0, bool)
    starts = np.flatnonzero(new)
    sizes = np.diff(np.r_[starts, len(docs)])
    first, last = np.zeros_like(docs), np.zeros_like(docs)
    first[order] = np.repeat(docs[order][starts], sizes)
    last[order] = np.repeat(docs[order][starts + sizes - 1], sizes)
    return first, last


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("doc").to_numpy(), batch.column("text").cast(pa.binary())
        for some in range(0, len(ids), 256):
            words = [t.split() for t in texts.slice(some, 256).to_pylist()]
            sizes = np.array([len(w) for w in words])
            left = np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())
            starts, found = anchors(word_hashes(list(chain.from_iterable(words))), np.repeat(sizes, sizes) - left, left)
            docs = np.repeat(ids[some:some + 256], sizes)[starts]
            # An anchor that several documents here have is known to be shared.
            # The first and last of them tell the other tasks; the rest are
            # listed by document, so that they do not all meet in one task.
            first, last = first_and_last((found,), docs)
            inner = (first < docs) & (docs < last)
            told = ~inner
            yield pa.RecordBatch.from_arrays([pa.array(found[told]), pa.array(docs[told]), pa.nulls(int(told.sum()), pa.list_(pa.int64()))],
                                             names=["anchor", "doc", "shared"])
            own, place = np.unique(docs[inner], return_inverse=True)
            sort = np.argsort(place, kind="stable")
            ends = np.cumsum(np.bincount(place, minlength=len(own)))
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(found[inner][sort]))
            # Anchors are not negative, so these meet none of them.
            yield pa.RecordBatch.from_arrays([pa.array(-1 - (own & ((1 << 40) - 1))), pa.array(own), lists],
                                             names=["anchor", "doc", "shared"])


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows around shared anchors, each with two hashes of its words. The
    number of the text among those of its id stands in the place's upper half."""
    for batch in batches:
        parts = [(np.zeros(0, np.int64),) * 4]
        for doc, key, raw, texts, shared in zip(*(batch[c] for c in ("doc", "text_key", "packed", "texts", "shared"))):
            number = np.flatnonzero(np.asarray(texts) == key)
            if not len(number):
                continue  # a copy of an earlier document
            hashes = word_hashes(unpack_text(raw).encode().split())
            n = len(hashes)
            at, own = anchors(hashes, np.arange(n), n - np.arange(n))
            open_ = np.zeros(n + PERIOD, bool)
            at = at[np.isin(own, shared)]
            for before in range(PERIOD):
                open_[at - before] = True  # below 0 wraps into the padding
            starts = np.flatnonzero(open_[:max(n - WINDOW + 1, 0)])
            parts.append((run_hashes(hashes, WINDOW, starts).view(np.int64),
                          (run_hashes(hashes, WINDOW, starts, 0xD6E8FEB86659FD93) >> np.uint64(33)).view(np.int64),
                          np.full(len(starts), doc), starts + (int(number[0]) << 32)))
        a, b, docs, places = map(np.concatenate, zip(*parts))
        # Windows that an earlier document here has are known to be repeated.
        # They are dealt out by document and place, so that a passage of very
        # many documents does not meet in one task, nor does a very long text.
        repeated = first_and_last((a, b), docs)[0] < docs
        yield pd.DataFrame({"a": np.where(repeated, docs * 65537 + (places >> 9), a), "b": np.where(repeated, -1, b).astype(np.int32),
                            "doc": docs, "place": places})


def kept_words(words: list[bytes], starts: np.ndarray) -> list[bytes]:
    """``words`` without those in a window that begins at one of ``starts``."""
    if not len(starts):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return [w for w, inside in zip(words, np.cumsum(edges)) if not inside]


_RESULT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("kept", T.StringType())])


@F.pandas_udf(_RESULT)
def _kept(docs: pd.Series, keys: pd.Series, raws: pd.Series, texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = []
    for doc, key, raw, firsts, found in zip(docs, keys, raws, texts, places):
        words = unpack_text(raw).encode().split()
        kept = words
        if doc != _NO_ID:
            number = np.flatnonzero(np.asarray([] if firsts is None else firsts) == key)
            if not len(number):  # a copy: every window started in the earlier document
                kept = words if len(words) < WINDOW else []
            elif found is not None:
                found = np.asarray(found)
                kept = kept_words(words, found[found >> 32 == number[0]] & 0xFFFFFFFF)
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=_RESULT.names)


def dedup_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``, one row per row of
    ``docs(doc_id, text)``; ``kept`` holds the remaining words, joined by one space.

    A word is removed if it lies in a window of ``WINDOW`` words that also
    starts in a document with a smaller id. Windows are judged on the input.
    Null, empty and shorter texts lose nothing, nor do documents without an
    id; rows that repeat an id do not count as earlier than each other.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    known = rows.where(F.col("doc") < _NO_ID)
    # Of equal texts only the earliest can be the first to have a window.
    texts = settle(known.groupBy(text_key().alias("text_key"), F.length("text").alias("n")).agg(
        F.min("doc").alias("doc")).groupBy("doc").agg(F.collect_list("text_key").alias("texts")), "first-texts")

    found = known.mapInArrow(_anchors, "anchor long, doc long, shared array<long>")
    first, last = (f("doc").over(Window.partitionBy("anchor")) for f in (F.min, F.max))
    shared = found.select("anchor", "doc", "shared", first.alias("first"), last.alias("last")).where(
        "shared is not null or first < last").groupBy("doc").agg(F.concat(
            F.collect_list(F.when(F.isnull("shared"), F.col("anchor"))), F.flatten(F.collect_list("shared"))).alias("shared"))
    # Both joins below deal the texts out by id, so Spark does that once.
    full = rows.select("doc", text_key().alias("text_key"), packed("text").alias("packed"))
    windows = full.join(shared.join(texts, "doc"), "doc").mapInPandas(_windows, "a long, b int, doc long, place long")
    earliest = F.min("doc").over(Window.partitionBy("a", "b"))
    places = windows.select("doc", "place", "b", earliest.alias("earliest")).where("b < 0 or earliest < doc").groupBy("doc").agg(
        F.collect_list("place").alias("places"))
    return full.join(texts.join(places, "doc", "left"), "doc", "left").select(
        F.when(F.col("doc") < _NO_ID, F.col("doc")).alias("doc_id"),
        _kept("doc", "text_key", "packed", "texts", "places").alias("k")).select("doc_id", "k.*")


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeat earlier documents, and a digest of
    those that stay."""
    return dedup_passages(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
