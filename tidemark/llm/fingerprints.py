"""Document fingerprints from prefix polynomial hashes.

The prefix hashes of a text give the hash of any of its spans. A fingerprint
holds the length and hash of the whole text, and a sketch of its spans of
``SPAN`` characters: of each of ``SLOTS`` classes of spans, the smallest hash.
Texts that share most spans share most of the sketch, wherever the spans stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.polynomials import BASES, codes, common_extension, prefix, span
from tidemark.llm.work import documents, packed, unpack_text

SPAN = 12
SLOTS = 64
_LAST = (1 << 63) - 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Fingerprint:
    """Prefix hashes of a text and the fingerprint made of them."""

    def __init__(self, text: str):
        points = codes(text)
        self.prefixes = [prefix(points, base) for base in BASES]
        size = len(points)
        # Texts shorter than a span are one span.
        starts = np.arange(size - SPAN + 1) if size > SPAN else np.zeros(min(size, 1), np.int64)
        mixed = span(self.prefixes[0], starts, np.minimum(starts + SPAN, size)) * _MIX
        least = np.full(SLOTS, np.iinfo(np.uint64).max)
        np.minimum.at(least, (mixed >> np.uint64(58)).astype(np.intp), mixed & np.uint64((1 << 58) - 1))
        filled = least != np.iinfo(np.uint64).max
        self.sketch = np.where(filled, least % np.uint64(65535) + np.uint64(1), 0).astype(">u2")
        self.whole = (size, *(int(p[-1]) for p in self.prefixes))

    def __str__(self) -> str:
        """Length, whole-text hash and sketch in hex; the sketch is 4 digits a slot."""
        return "{:x}-{:08x}{:08x}-".format(*self.whole) + self.sketch.tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """Estimated share of common spans (their Dice coefficient); 1 for equal texts."""
        if self.whole == other.whole:
            return 1.0
        some = (self.sketch > 0) | (other.sketch > 0)
        share = float(((self.sketch == other.sketch) & some).sum() / max(some.sum(), 1))
        return 2 * share / (1 + share)


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of ``following``."""
    quarter = len(text) // 4
    return text[:len(text) - quarter] + following[:quarter]


def _placed(bounds: np.ndarray, lent: dict[int, int]):
    """Rows with their block; the first document of a block is also lent to the
    block before it, where it comes last."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch.assign(block=np.searchsorted(bounds, batch["doc"], side="right"), lent=False)
            to = batch["doc"].map(lent)
            also = batch[to.notna()].assign(block=to.dropna(), lent=True)
            yield pd.concat([own, also]).astype({"block": "int32"})
    return rows


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
            "common_start"]


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document with the next one of its block, in order."""
    last = None
    for batch in batches:
        out = []
        for block, lent, doc, raw in zip(batch["block"], batch["lent"], batch["doc"], batch["packed"]):
            if last is not None and last[:2] == (block, True):
                continue  # more rows with the id of the lent document
            text = unpack_text(raw)
            print_ = Fingerprint(text)
            if last is not None and last[0] == block:
                _, _, before, old, old_print = last
                new = edited(old, text)
                new_print = Fingerprint(new)
                out.append((None if before == _LAST else before, len(old), hashlib.sha256(new.encode()).hexdigest(),
                            str(old_print), str(new_print), old_print.likeness(new_print), old_print.likeness(print_),
                            common_extension(old_print.prefixes, new_print.prefixes)))
            last = (block, lent, doc, text, print_)
        yield pd.DataFrame(out, columns=_COLUMNS).astype({"doc_id": "Int64"})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs(doc_id, text)`` and of an edited
    copy of it, and how alike they are; one row per row of ``docs``.

    The edited copy ends with the beginning of the next document by id, the
    last one's with that of the first. ``near_edited`` and ``near_next`` give
    the likeness to the edited copy and to the next document, from 0 to 1, and
    ``common_start`` the length of what text and copy have in common at their
    beginning. Null texts count as empty; rows without an id come last, and
    rows that repeat an id are ordered by a hash of their text.

    Documents are dealt to blocks by ranges of their id, so each task reads a
    run of them in order and holds two at a time.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = docs.rdd.getNumPartitions()
    parts = [i / blocks for i in range(1, blocks)]
    bounds = np.unique(np.array(rows.approxQuantile("doc", parts, 0.1 / blocks) if parts else [], np.float64))
    ids = rows.select("doc")
    firsts = dict(ids.mapInPandas(lambda batches: (
        b.groupby(np.searchsorted(bounds, b["doc"], side="right"))["doc"].min().rename_axis("block").reset_index()
        for b in batches), "block int, doc long").groupBy("block").agg(F.min("doc")).collect())
    # At most one entry per block: the id it lends, and the block that needs it.
    order = sorted(firsts)
    lent = {firsts[block]: before for before, block in zip([order[-1], *order[:-1]], order)} if order else {}
    placed = rows.select("doc", F.xxhash64("text").alias("tie"), packed("text").alias("packed")).mapInPandas(
        _placed(bounds, lent), "doc long, tie long, packed binary, block int, lent boolean")
    return placed.repartitionById(max(blocks, 1), "block").sortWithinPartitions("block", "lent", "doc", "tie").mapInPandas(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                   "near_edited double, near_next double, common_start long")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_documents(documents(spark, root))
