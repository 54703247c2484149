"""Fill-in-the-middle training texts.

A text is cut into units (lines by default) and two places between units are
drawn for it. What lies between them moves to the end, so that a model reading
left to right learns to fill a gap from both of its sides:

- ``psm``: prefix mark, prefix, suffix mark, suffix, middle mark, middle;
- ``spm``: suffix mark, suffix, prefix mark, prefix, middle mark, middle;
- ``plain``: the text as it is.

Each Arrow batch is cut, dealt to the three roles and joined again as a whole,
by Arrow's own kernels. The draws depend on the seed and the document's id
alone, so every run gives the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.work import documents, slices

SEED = 7
# Percent of the texts that are rearranged, and of these that put the suffix first.
REARRANGED, SUFFIX_FIRST = 100, 50
# Marks of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
UNIT_END = "\n"
# Bytes of text cut up at once, which bounds a task's memory.
CHUNK = 4 << 20


def draws(seed: int) -> list[Column]:
    """Four pseudo-random 32-bit numbers of a document; one without an id
    draws as if its id were empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def cut_units(texts: pa.Array, end: str) -> tuple[pa.Array, np.ndarray]:
    """The units of all texts in a row, and the text that each belongs to.

    A unit ends with ``end``; what follows the last one is a unit too, unless
    it is empty.
    """
    lists = pc.split_pattern(texts, end)
    pieces, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    last = np.diff(owner, append=-1) != 0
    units = pc.binary_join_element_wise(pieces, pc.if_else(pa.array(last), "", end).cast(pieces.type), pa.scalar("", pieces.type))
    some = pc.not_equal(pc.binary_length(units), 0)
    return units.filter(some), owner[some.to_numpy(zero_copy_only=False)]


def joined(units: pa.Array, owner: np.ndarray, chosen: np.ndarray, n: int) -> pa.Array:
    """The chosen units of each of ``n`` texts, joined."""
    ends = np.cumsum(np.bincount(owner[chosen], minlength=n))
    lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), units.filter(pa.array(chosen)))
    return pc.binary_join(lists, pa.scalar("", units.type))


def rearranged(part: pa.RecordBatch, marks: tuple[str, str, str], end: str) -> pa.RecordBatch:
    texts, n = part.column("text").fill_null(""), len(part)
    units, owner = cut_units(texts, end)
    counts = np.bincount(owner, minlength=n)
    places = np.stack([part.column(c).to_numpy() % (counts + 1) for c in ("place_a", "place_b")])
    first, second = places.min(0), places.max(0)
    ordinal = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    before, after = ordinal < first[owner], ordinal >= second[owner]
    prefix, suffix = joined(units, owner, before, n), joined(units, owner, after, n)
    middle = joined(units, owner, ~before & ~after, n)

    plain = reduce(pc.or_, [pc.match_substring(texts, m) for m in marks], pc.equal(texts, ""))
    form = pc.if_else(plain, "plain", part.column("form"))
    p, s, m = (pa.scalar(x, texts.type) for x in marks)
    none = pa.scalar("", texts.type)
    output = pc.case_when(
        pc.make_struct(pc.equal(form, "psm"), pc.equal(form, "spm")),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, none),
        pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, none), texts)
    sizes = [pc.if_else(pc.equal(form, "plain"), None, pc.utf8_length(x)).cast(pa.int64()) for x in (prefix, middle)]
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.array(counts, pa.int64()), form, *sizes, output.cast(pa.string())],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = SEED, percent: int = REARRANGED, suffix_first: int = SUFFIX_FIRST,
                   marks: tuple[str, str, str] = MARKS, unit_end: str = UNIT_END) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row
    of ``docs(doc_id, text)``; ``n`` counts the text's units.

    A null text counts as empty. Empty texts and texts that hold a mark stay
    plain, whatever they drew; the lengths are null there. Repeated rows get
    equal results, and rows that only share a text differ by their ids.
    """
    a, b, c, d = draws(seed)
    form = F.when(c % 100 >= percent, "plain").when(d % 100 < suffix_first, "spm").otherwise("psm")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", CHUNK):
                yield rearranged(part, marks, unit_end)

    return docs.select("doc_id", "text", a.alias("place_a"), b.alias("place_b"), form.alias("form")).mapInArrow(
        rows, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text, rebuilt from a rearranged one and its form.

    Marks must hold their first character nowhere else; then none can arise
    where a piece and a mark meet.
    """
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks))
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with digests of the text made of it
    and of the text rebuilt from that."""
    return fill_in_middle(documents(spark, root)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(), 256).alias("restored_sha256"))
