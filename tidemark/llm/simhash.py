"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per majority vote of its shingles'
hashes. Documents whose fingerprints differ in few bits are linked, and
linked documents form a group.

Fingerprints are compared by a self-join of their binary trie: pairs of nodes
are walked down together, the bits in which they differ are added up, and a
pair is dropped as soon as it differs in more bits than allowed. To spread
the trie over tasks, the 64 bits are cut into ``max_bits + 3`` blocks; two
fingerprints within ``max_bits`` agree on at least three of them, so each
choice of three blocks is one set of subtrees, and a subtree only meets itself.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import merge_roots
from tidemark.llm.work import documents, settle, text_key
from tidemark.operators.similarity import connected_labels

SHINGLE = 3
MAX_BITS = 2
SEED = 42
# Node pairs walked down at once, and fingerprints per task.
SLAB = 1 << 19
PER_TASK = 200_000


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Fingerprint of a text as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, SLAB):
        part = words[at:at + SLAB + size - 1]
        count = len(part) - size + 1
        grams = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, count)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint_column(shingle: int = SHINGLE):
    @F.pandas_udf("long")
    def fingerprint(text: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle) for t in text), np.uint64, len(text))
        return pd.Series(values.view(np.int64))
    return fingerprint


def shared_masks(max_bits: int) -> list[int]:
    """Masks of every choice of three of ``max_bits + 3`` blocks of bits."""
    cuts = np.linspace(0, 64, max_bits + 4).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, 3)]


def trie_links(prints: np.ndarray, mask: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints that agree on the bits of ``mask``
    and differ in at most ``max_bits`` others: one link from every linked
    fingerprint to the first of its group."""
    shared = prints & np.uint64(mask)
    order = np.lexsort((prints, shared))
    prints, shared = prints[order], shared[order]
    n = len(prints)
    start = np.flatnonzero(np.r_[True, shared[1:] != shared[:-1]])
    end = np.r_[start[1:], n]
    several = end - start > 1
    start, end = start[several], end[several]
    bits = [b for b in range(63, -1, -1) if not mask >> b & 1]
    # A trie node is a range of the sorted fingerprints; the running count of
    # ones in the next bit tells where its two children part.
    ones = [np.r_[0, np.cumsum((prints >> np.uint64(b)) & np.uint64(1), dtype=np.int64)] for b in bits]
    root, stack = np.arange(n), [(0, start, end, start, end, np.zeros(len(start), np.int8))]
    while stack:
        depth, a0, a1, b0, b1, differ = stack.pop()
        if len(a0) > SLAB:
            half = len(a0) // 2
            parts = (a0, a1, b0, b1, differ)
            stack += [(depth, *(x[:half] for x in parts)), (depth, *(x[half:] for x in parts))]
            continue
        if depth == len(bits):
            root = merge_roots(root, a0, b0)
            continue
        ones_at = ones[depth]
        am, bm = a1 - (ones_at[a1] - ones_at[a0]), b1 - (ones_at[b1] - ones_at[b0])
        other = a0 != b0
        pairs = [(a0, am, b0, bm, differ), (am, a1, bm, b1, differ), (a0, am, bm, b1, differ + 1),
                 (am[other], a1[other], b0[other], bm[other], differ[other] + 1)]
        a0, a1, b0, b1, differ = (np.concatenate(x) for x in zip(*pairs))
        keep = (a0 < a1) & (b0 < b1) & (differ <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        if keep.any():
            stack.append((depth + 1, *(x[keep] for x in (a0, a1, b0, b1, differ))))
    linked = np.flatnonzero(root != np.arange(n))
    return prints[linked], prints[root[linked]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` that join all fingerprints of ``prints(fingerprint)``
    (distinct longs) which lie within ``max_bits`` of each other."""
    masks = shared_masks(max_bits)
    signed = [int(np.array(m, np.uint64).view(np.int64)) for m in masks]
    tasks = prints.count() * len(masks) // PER_TASK + 1
    spread = prints.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "shared")).select(
        "fingerprint", "choice", F.pmod(F.xxhash64("choice", "shared"), F.lit(tasks)).alias("part"))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        a, b = trie_links(group["fingerprint"].to_numpy(np.int64).view(np.uint64),
                          masks[int(group["choice"].iloc[0])], max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return spread.groupBy("choice", "part").applyInPandas(links, "a long, b long")


def near_groups(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, text_key, fingerprint, component_id)``, one row per row of
    ``docs(doc_id, text)``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included; null only where no row of the group has an id. Texts that are
    null, empty or blank have fingerprint 0 and are linked like any other.
    Repeated rows get equal results; an empty table gives an empty result.
    """
    marked = settle(docs.select("doc_id", text_key().alias("text_key"),
                                fingerprint_column(shingle)("text").alias("fingerprint")), "fingerprints")
    firsts = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-firsts")
    labels = connected_labels(fingerprint_links(firsts.select("fingerprint"), max_bits))
    rooted = firsts.join(labels.withColumnRenamed("id", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with
    the smallest id stays (a row without an id only if no other has one),
    with all its columns."""
    groups = near_groups(docs, shingle, max_bits)
    kept = groups.groupBy(F.coalesce("component_id", "fingerprint").alias("g"), F.isnull("component_id").alias("n")).agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")).alias("k")).select(
        F.col("k.doc_id").alias("id"), F.col("k.text_key").alias("key"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), text_key().alias("row_key"))
    one = rows.join(kept, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("key")), "left_semi")
    # Repeated rows share id and text; only the first of them stays.
    return one.dropDuplicates(["row_id", "row_key"]).select("row.*") if _repeats(groups) else one.select("row.*")


def _repeats(groups: DataFrame) -> bool:
    return not groups.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_groups(documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
