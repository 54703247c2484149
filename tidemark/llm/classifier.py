"""Quality classifier: a small convolutional network over the bytes of a text.

A text is covered by overlapping chunks. Learned filters of eight bytes slide
over every chunk, and each filter keeps its strongest answer there. The answers
are averaged over the chunks, and a small dense layer turns them into one
probability. A byte enters as its eight bits, which already tell letters,
capitals, digits and signs apart.

The network learns on Spark's driver, from a sample of labelled texts of a fixed
size; scoring runs in the tasks, over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.work import documents, slices
from tidemark.sources.tables import read_table

# Bytes of a filter, of its step and of a chunk. Chunks overlap by a filter's
# length less one step, so that no place between two chunks is missed.
WIDTH, STEP, CHUNK = 8, 4, 256
ADVANCE = CHUNK - WIDTH + STEP
FILTERS, HIDDEN = 64, 16
# Bytes of text scored at once, which bounds a task's memory.
TOGETHER = 1 << 19
# Labelled texts learned from at most, and chunks of each, evenly spaced.
SAMPLE, CHUNKS = 4000, 8
PASSES, UPDATES, BATCH, RATE, DECAY = 12, 200, 64, 3e-3, 2e-3
HELD_OUT = 5
GOOD_FROM = 0.3


def chunk_count(size: np.ndarray) -> np.ndarray:
    """Chunks that cover a text of ``size`` bytes, one at least."""
    return np.maximum(-(-(size - CHUNK) // ADVANCE), 0) + 1


def cut(raw: bytes) -> np.ndarray:
    """The chunks of one text, one per row; the last is filled up with zeros."""
    n = int(chunk_count(len(raw)))
    padded = np.frombuffer(raw.ljust((n - 1) * ADVANCE + CHUNK, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::ADVANCE]


def steps(chunks: np.ndarray) -> np.ndarray:
    """Bits as -1 and 1, by chunk and step."""
    bits = np.unpackbits(chunks, axis=1).reshape(len(chunks), CHUNK // STEP, 8 * STEP)
    return bits.astype(np.float32) * 2 - 1


class Network:
    """Weights by name: ``first`` and ``second`` half of the filters with
    ``bias``, then ``dense`` with ``dense_bias`` and ``out`` with ``out_bias``."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"first": (8 * STEP, FILTERS), "second": (8 * STEP, FILTERS), "dense": (FILTERS, HIDDEN), "out": (HIDDEN,)}
        self.weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shapes.items()}
        self.weights |= {"bias": np.zeros(FILTERS, np.float32), "dense_bias": np.zeros(HIDDEN, np.float32),
                         "out_bias": np.zeros(1, np.float32)}

    def answers(self, x: np.ndarray) -> np.ndarray:
        """Every filter's answer at every step of every chunk."""
        return x[:, :-1] @ self.weights["first"] + x[:, 1:] @ self.weights["second"]

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        return np.maximum(self.answers(steps(chunks)).max(1) + self.weights["bias"], 0)

    def judge(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden layer and probability of each text's averaged answers."""
        hidden = np.maximum(features @ self.weights["dense"] + self.weights["dense_bias"], 0)
        return hidden, 1 / (1 + np.exp(-(hidden @ self.weights["out"] + self.weights["out_bias"])))

    def gradients(self, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log-loss of texts whose chunks are given in a row."""
        w, x, n = self.weights, steps(chunks), np.bincount(owner)
        answers = self.answers(x)
        best = answers.argmax(1)
        top = np.take_along_axis(answers, best[:, None], 1)[:, 0] + w["bias"]
        features = np.add.reduceat(np.maximum(top, 0), np.cumsum(n) - n) / n[:, None]
        hidden, p = self.judge(features)
        d_out = (p - labels) / len(labels)
        d_hidden = np.outer(d_out, w["out"]) * (hidden > 0)
        # Only the step with the strongest answer passes the error on.
        d_top = (d_hidden @ w["dense"].T / n[:, None])[owner] * (top > 0)
        row = np.arange(len(chunks))[:, None]
        return {"out": hidden.T @ d_out, "out_bias": d_out.sum(keepdims=True),
                "dense": features.T @ d_hidden, "dense_bias": d_hidden.sum(0), "bias": d_top.sum(0),
                "first": np.einsum("cf,cfk->kf", d_top, x[row, best], optimize=True),
                "second": np.einsum("cf,cfk->kf", d_top, x[row, best + 1], optimize=True)}

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> None:
        """Fit the weights to ``texts``, each given by its chunks, with Adam."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        time = 0
        # A small sample is gone through more often.
        for _ in range(max(PASSES, UPDATES * BATCH // len(texts))):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                some, time = order[at:at + BATCH], time + 1
                owner = np.repeat(np.arange(len(some)), [len(texts[i]) for i in some])
                found = self.gradients(np.concatenate([texts[i] for i in some]), owner, labels[some])
                for k, weight in self.weights.items():
                    slope = found[k] + DECAY * weight
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                    scale = np.sqrt(square[k] / (1 - 0.999 ** time)) + 1e-8
                    self.weights[k] = (weight - RATE * mean[k] / (1 - 0.9 ** time) / scale).astype(np.float32)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text; 0 for an empty one."""
        sizes = np.array([len(t) for t in texts], np.int64)
        n = chunk_count(sizes)
        total, rows, done = np.zeros((len(texts), FILTERS)), np.repeat(np.arange(len(texts)), n), 0
        flat = np.concatenate([cut(t) for t in texts])
        most = TOGETHER // CHUNK
        for done in range(0, len(flat), most):
            owner = rows[done:done + most]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            total[owner[starts]] += np.add.reduceat(self.pooled(flat[done:done + most]), starts)
        return np.where(sizes > 0, self.judge(total / n[:, None])[1], 0.0)


def sampled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Chunks and labels of at most ``most`` labelled texts.

    The labels to learn from are picked by a hash of their ids before they meet
    the texts, so the joined side has a fixed size, and only a few chunks of
    each text leave its task.
    """
    picked = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(
        F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("id"), "label").limit(most)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                chunks = cut(text.as_buffer().to_pybytes())
                found.append(chunks[np.unique(np.linspace(0, len(chunks) - 1, CHUNKS).astype(int))].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(found, pa.binary())],
                                             names=["id", "label", "chunks"])

    joined = docs.where("text <> ''").select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
    rows = joined.select("id", "label", "text").mapInArrow(chosen, "id long, label int, chunks binary").collect()
    rows.sort(key=lambda r: (r.id, r.label, r.chunks))
    return [np.frombuffer(r.chunks, np.uint8).reshape(-1, CHUNK) for r in rows], np.array([r.label for r in rows], np.float32)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = SAMPLE) -> Network | None:
    """A network that tells ``label`` 1 from 0, learned from the rows not held
    out; None if there is no labelled text."""
    texts, marks = sampled(docs, labels, label, most)
    if not texts:
        return None
    network = Network()
    network.learn(texts, marks)
    return network


def held_out():
    """Documents that are never learned from: one fifth, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, label: str = "quality", good_from: float = GOOD_FROM,
             most: int = SAMPLE) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of
    ``docs(doc_id, text)``, learned from ``labels(doc_id, <label>)``.

    Only the text decides a score. Null and empty texts score 0. Without any
    labelled text all others score 0.5. Repeated rows get equal results.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train(docs, labels, label, most))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", TOGETHER):
                texts = [(t or "").encode() for t in part.column("text").to_pylist()]
                scores = sent.value.score(texts) if sent.value else np.array([0.5 if t else 0.0 for t in texts])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(scores, pa.float64())],
                                                 names=["doc_id", "held_out", "score"])

    return docs.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(
        rows, "doc_id long, held_out boolean, score double").withColumn("predicted", (F.col("score") >= good_from).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that a document is of good quality."""
    return classify(documents(spark, root), read_table(spark, root, "labels"))
