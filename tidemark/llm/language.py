"""Language identification: multinomial naive Bayes over hashed character
n-grams.

Training counts the n-grams of every labelled text inside the tasks and sums
the counts by language and hash bucket. The matrix of log-probabilities has a
fixed number of buckets per language, so it is small enough to send to every
task; scoring looks up the n-grams of many texts at once and adds their rows
in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.work import documents

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
# Code points scored at once, which bounds a task's memory.
CHUNK = 1 << 20
# N-grams of a text count as this many independent ones at most, so that the
# score stays a usable confidence for long texts.
EVIDENCE = 40
HELD_OUT = (3, 1)


def grams(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of the code points, order by order."""
    mixed = np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        mixed = (mixed[:len(codes) - order + 1] * np.uint32(0x01000193)) ^ codes[order - 1:]
        if order in ORDERS:
            yield ((mixed * np.uint32(2654435769)) >> np.uint32(32 - 15)).astype(np.int32)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _pieces(text: str) -> Iterator[np.ndarray]:
    """A text's code points in pieces that overlap by the longest n-gram less one."""
    codes = _codes(text)
    for at in range(0, max(len(codes), 1), CHUNK):
        yield codes[at:at + CHUNK + max(ORDERS) - 1]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            total[BUCKETS] += len(texts)
            for piece in _pieces("\n".join(texts)):
                for found in grams(piece):
                    total[:BUCKETS] += np.bincount(found, minlength=BUCKETS)
    for lang, total in counts.items():
        some = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": some.astype(np.int32), "n": total[some]})


class Model:
    """Languages, their log-priors and log-probabilities by bucket."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        table = np.zeros((len(self.langs), BUCKETS + 1))
        table[[self.langs.index(x) for x in counts["lang"]], counts["bucket"]] = counts["n"]
        self.prior = np.log(table[:, BUCKETS] / max(table[:, BUCKETS].sum(), 1))
        seen = table[:, :BUCKETS] + 0.5
        self.logs = np.log(seen / seen.sum(1, keepdims=True)).astype(np.float32)

    def sums(self, pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities by piece and language, and n-grams by piece."""
        sizes = np.array([len(p) for p in pieces])
        starts, flat = np.cumsum(sizes) - sizes, np.concatenate(pieces)
        total, n = np.zeros((len(pieces), len(self.langs))), np.zeros(len(pieces), np.int64)
        for order, found in zip(ORDERS, grams(flat)):
            inside = np.maximum(sizes - order + 1, 0)  # n-grams that do not run into the next piece
            low = np.minimum(starts, len(found))
            for lang, row in enumerate(self.logs):
                upto = np.r_[0.0, np.cumsum(row[found], dtype=np.float64)]
                total[:, lang] += upto[low + inside] - upto[low]
            n += inside
        return total, n

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text and its probability; ``und`` and 0
        for a text that is null or has no letter, or if nothing was learned.

        The texts are scored together, ``CHUNK`` code points at a time.
        """
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        able = [i for i, t in enumerate(texts) if self.langs and t and any(map(str.isalpha, t))]
        total, n = np.zeros((len(texts), len(self.langs))), np.zeros(len(texts), np.int64)
        owner: list[int] = []
        together: list[np.ndarray] = []
        size = 0
        for i, piece in chain(((i, p) for i in able for p in _pieces(texts[i])), [(None, np.zeros(0, np.uint32))]):
            if together and (i is None or size + len(piece) > CHUNK):
                some, grams_ = self.sums(together)
                np.add.at(total, owner, some)
                np.add.at(n, owner, grams_)
                owner, together, size = [], [], 0
            if i is not None:
                owner.append(i)
                together.append(piece)
                size += len(piece)
        if able:
            # The prior is scaled too, or it would outweigh a long text in a rare language.
            share = (self.prior + total[able]) * np.minimum(1.0, EVIDENCE / np.maximum(n[able], 1))[:, None]
            share = np.exp(share - share.max(1, keepdims=True))
            best = share.argmax(1)
            scores[able] = share.max(1) / share.sum(1)
            for i, lang in zip(able, best):
                names[i] = self.langs[lang]
        return names, scores


def train(labelled: DataFrame) -> Model:
    """A model of ``labelled(text, lang)``; rows with a null in either are left out."""
    counts = labelled.where("text is not null and lang is not null").select("text", "lang").mapInPandas(
        _counted, "lang string, bucket int, n long")
    return Model(counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())


def predictor(spark: SparkSession, model: Model):
    """A column function: text to ``struct<lang_pred, score>``."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        langs, scores = sent.value.predict(text.tolist())
        return pd.DataFrame({"lang_pred": langs, "score": scores})
    return predict


def held_out() -> F.Column:
    """Rows kept out of training: one third, by checksum of the id. Rows
    without an id are not held out, and not learned from either."""
    parts, kept = HELD_OUT
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == kept


def identify(docs: DataFrame) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of
    ``docs(doc_id, text, lang)``, learned from the rows not held out.

    Only the text decides a prediction. Texts that are null or have no letter
    give ``und`` with score 0, as does every text if no label is known.
    """
    model = train(docs.where(~held_out()))
    predict = predictor(docs.sparkSession, model)
    return docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                       predict("text").alias("p")).select("doc_id", "held_out", "p.lang_pred", "p.score")


def keep_identified(docs: DataFrame, least_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` in a language that the model knows; texts without
    a letter and texts of no clear language go. All columns stay as they are."""
    predict = predictor(docs.sparkSession, train(docs.where(~held_out())))
    judged = docs.select(F.struct("*").alias("row"), predict("text").alias("p"))
    return judged.where((F.col("p.lang_pred") != UNKNOWN) & (F.col("p.score") >= least_score)).select("row.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return identify(documents(spark, root))
