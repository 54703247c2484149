"""Importance resampling towards a target distribution.

Documents are drawn so that their words resemble a target corpus. Runs of
words are hashed into buckets, and every bucket gets a gain: how much likelier
it is in the target than in the documents. A document's weight is the mean gain
of its features. Weights plus Gumbel noise are scores whose highest values are
a draw without replacement in proportion to the exponential of the weights.

Texts are cut into words by Arrow kernels, one batch at a time. Words become
numbers of a dictionary, runs become pairs of such numbers, and only distinct
runs are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.work import documents, settle, slices
from tidemark.sources.tables import read_table

# ASCII characters other than digits and small letters end a word.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST = 1
BUCKETS = 10_000
SEED = 2024
# Percent of the documents drawn, and words that a document needs for it.
PERCENT, LEAST_WORDS = 10, 20
# Bytes of text cut up at once, which bounds a task's memory.
CHUNK = 4 << 20


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the bucket of each run and the
    text that holds it. A bucket is the CRC-32 of the words joined by a space."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), BREAK)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    some = pc.not_equal(pc.binary_length(words), 0)  # a text may start or end with a break
    coded, owner = words.filter(some).dictionary_encode(), owner[some.to_numpy(zero_copy_only=False)]
    index, spelled = coded.indices.to_numpy().astype(np.int64), [w.encode() for w in coded.dictionary.to_pylist()]
    run, sums = index, np.array([zlib.crc32(w) for w in spelled], np.int64)
    for order in range(1, longest + 1):
        if order > 1:
            # The runs one word shorter, each with the word that follows it.
            pairs = run[:-1] * max(len(spelled), 1) + index[order - 1:]
            inside = owner[:len(pairs)] == owner[order - 1:]
            distinct, place = np.unique(pairs, return_inverse=True)
            before, last = np.divmod(distinct, max(len(spelled), 1))
            sums = np.array([zlib.crc32(b" " + spelled[w], s) for s, w in zip(sums[before].tolist(), last.tolist())], np.int64)
            run = place.astype(np.int64)
            yield (sums % buckets)[run[inside]], owner[:len(pairs)][inside]
        else:
            yield (sums % buckets)[run], owner


def bucket_counts(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all ``docs(text)`` by bucket. The tasks add up their own
    texts; one row per bucket reaches the driver."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text", CHUNK):
                for found, _ in features(part.column("text"), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(total[some])], names=["bucket", "n"])

    sums = docs.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(buckets, np.int64)
    total[sums["bucket"].to_numpy(np.int64)] = sums["n"]
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat by which each bucket is likelier in the target;
    every bucket counts once more than it was seen."""
    many, few = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * many / ((s + 1) * few)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for every row of
    ``docs(doc_id, text)``; a text without words, or null, weighs 0."""
    sent = docs.sparkSession.sparkContext.broadcast(gain)

    def weighed(part: pa.RecordBatch) -> pa.RecordBatch:
        total, counts = np.zeros(len(part), np.int64), []
        for found, owner in features(part.column("text"), longest, len(sent.value)):
            counts.append(np.bincount(owner, minlength=len(part)))
            # Texts hold their features in a row: a running sum gives each text's part.
            upto, ends = np.r_[0, np.cumsum(sent.value[found])], np.cumsum(counts[-1])
            total += upto[ends] - upto[ends - counts[-1]]
        n = sum(counts)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts[0], pa.int64()), pa.array(n, pa.int64()), pa.array(total // np.maximum(n, 1))],
            names=["doc_id", "n_words", "n_features", "weight"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(weighed, slices(batch, "text", CHUNK))

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int):
    """Gumbel noise in thousandths, from the id alone; rows without an id share one value."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(share)))


def draw(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scored(doc_id, n_words, score, ...)`` with ``rank``: 1, 2, 3... for the
    drawn rows from the highest score down, null for all others.

    Ties go to the smaller id, rows without an id last. ``scored`` should be
    read from files, as it is used several times. Rows are counted by score
    first: scores are whole numbers within a few ten thousands, however many
    rows there are, so the table of counts is small, tells above which score
    the draw ends, and gives every score the rank its rows start from.
    """
    able = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    size = total * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("score").alias("at"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above")).where(
        F.col("above") < size)
    lowest = starts.agg(F.min("at")).first()[0]
    near = able & (F.col("score") >= F.lit(lowest).cast("long")) if lowest is not None else F.lit(False)
    same = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"))
    place = F.col("above") + F.row_number().over(same)
    ranked = scored.where(near).join(starts, F.col("score") == F.col("at")).select(
        *scored.columns, place.alias("place")).select(*scored.columns, F.when(F.col("place") <= size, F.col("place")).alias("rank"))
    return ranked.unionByName(scored.where(~near).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` for every row of
    ``docs(doc_id, text)``, drawn towards the words of ``target(text)``.

    Null and empty texts have no features and weigh 0. Repeated rows get equal
    scores and ranks of their own. Without any target text all buckets are as
    likely there, and without documents the result is empty.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    scored = weigh(docs, gain, longest).withColumn("score", F.col("weight") + noise(seed))
    return draw(settle(scored, "importance"), percent, least_words)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight and score, and its rank if it is among the tenth
    drawn towards the benchmark's words."""
    return resample(documents(spark, root), read_table(spark, root, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
