"""Near-duplicate lines: every line that repeats an earlier one, or differs
from it by one inserted, deleted or replaced character, is removed.

Lines that are equal are found by their digests. For the others the method is
a deletion-neighbourhood join: a line emits the hash of itself and of each
variant with one character deleted. Two lines within one edit share a variant,
so lines with an equal variant are joined, the edit distance of the pair is
verified on their texts, and the earliest line stays.

One edit leaves either the first or the second half of a line as it was. Lines
that share neither half with any other line have no neighbour, and need not
emit their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.polynomials import BASES, PRIME, codes, powers, prefix
from tidemark.llm.work import documents, packed, settle, unpack_text

# Shorter lines are too alike to be matched by one edit; only their exact repeats go.
MIN_CHARS = 12
EDITS = 1
# Share of a document's text that has to be its own for it to stay.
LEAST_LEFT = 0.2
# Stands for a missing id, after all others.
NO_ID = (1 << 63) - 1


def _digest(line: str) -> bytes:
    return xxhash.xxh3_128_digest(line.encode())


def _halves(line: str) -> list[int]:
    """Hashes of both halves, as seen from a partner as long as the line, one
    longer or one shorter. Even hashes are first halves, odd ones second."""
    found = set()
    for size in {len(line) // 2, (len(line) - 1) // 2}:
        for second, half in ((0, line[:size]), (1, line[-size:])):
            found.add((xxhash.xxh3_64_intdigest(half.encode(), size) >> 2 << 1) | second)
    return list(found)


def _compared(line: str, least: int) -> bool:
    """Whether repeats of ``line`` go: it has ``least`` characters, or is a phrase.
    Brackets, list marks, numbers and single words repeat by nature and stay."""
    return len(line) >= least or (sum(any(map(str.isalnum, word)) for word in line.split()) > 1
                                  and any(map(str.isalpha, line)))


def _compared_lines(text: str | None, least: int) -> dict[str, int]:
    """Each line whose repeats go, with its first place."""
    found: dict[str, int] = {}
    for at, line in enumerate((text or "").split("\n")):
        if line not in found and _compared(line, least):
            found[line] = at
    return found


def _occurrences(least: int):
    """Lines by document. Those that an earlier document in the same batch has
    are marked as lost at once, so a line that very many documents share leaves
    few rows to compare."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc, _digest(line), line) for doc, text in zip(batch["doc"], batch["text"])
                     for line in _compared_lines(text, least)]
            first: dict[bytes, int] = {}
            for doc, digest, _ in found:
                if doc < first.get(digest, NO_ID + 1):
                    first[digest] = doc
            yield pd.DataFrame([(doc, digest, lost, _halves(line) if len(line) >= least and not lost else [])
                                for doc, digest, line in found for lost in (doc > first[digest],)],
                               columns=["doc", "line", "lost", "halves"])
    return rows


def variants(line: str, first: int, last: int) -> np.ndarray:
    """Hashes of ``line`` itself, and of it with the character at each place
    from ``first`` to before ``last`` deleted."""
    points = codes(line)
    n, out = len(points), np.zeros(last - first + 1, np.uint64)
    for base in BASES:
        before = prefix(points, base)
        # What follows a deleted character moves one place to the front.
        moved = np.r_[np.uint64(0), points[1:] * powers(base, n)[:n - 1] % PRIME]
        after = (moved.sum() - np.cumsum(moved)) % PRIME
        out = (out << np.uint64(31)) | np.r_[before[n], ((before[:n] + after) % PRIME)[first:last]]
    return out.view(np.int64)


def _wanted_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, wanted in zip(batch["doc"], batch["packed"], batch["wanted"]):
            sides = {x["line"]: (x["first"], x["second"]) for x in wanted}
            for line, at in _compared_lines(unpack_text(text), 0).items():
                if (found := sides.get(_digest(line))) is not None:
                    rows.append((doc, at, _digest(line), line, *found))
        yield pd.DataFrame(rows, columns=["doc", "at", "line", "text", "first", "second"])


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in range(0, batch.num_rows, 256):
            part = batch.slice(some, 256)
            hashes, places = [], []
            for text, first_shared, second_shared in zip(*(part.column(c).to_pylist() for c in ("text", "first", "second"))):
                n = len(text)
                # Where the first half is shared, the edit is in the second, and vice versa.
                first, last = 0 if second_shared else (n - 1) // 2, n if first_shared else n - (n - 1) // 2
                hashes.append(variants(text, first, last))
                places.append(np.r_[-1, first:last].astype(np.int32))
            rows = part.select(["doc", "at", "line"]).take(np.repeat(np.arange(len(hashes)), [len(h) for h in hashes]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(hashes)), pa.array(np.concatenate(places)), *rows.columns],
                names=["variant", "deleted", "doc", "at", "line"])


def near_lines(docs: DataFrame, seen: DataFrame) -> DataFrame:
    """``(line)``: digests of the lines that are one edit away from an earlier
    line. ``docs(doc, packed)``; ``seen(doc, line, halves)`` as from
    :func:`_occurrences`."""
    halves = seen.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min(F.xxhash64("line")).alias("a"), F.max(F.xxhash64("line")).alias("b")).where(
        "a <> b").select("half")
    second = F.col("half") % 2 != 0
    sides = halves.join(shared, "half").groupBy("line").agg(
        F.bool_or(~second).alias("first"), F.bool_or(second).alias("second"))
    # A line's text is fetched from the earliest document that has it.
    wanted = seen.select("doc", "line").join(sides, "line").groupBy("line", "first", "second").agg(
        F.min("doc").alias("doc")).groupBy("doc").agg(F.collect_list(F.struct("line", "first", "second")).alias("wanted"))
    texts = settle(docs.join(wanted, "doc").select("doc", "packed", "wanted").mapInPandas(
        _wanted_lines, "doc long, at int, line binary, text string, first boolean, second boolean"), "line-texts")

    place = F.struct("doc", "at", "line")
    spread = texts.repartition("line").mapInArrow(
        _neighbourhoods, "variant long, deleted int, doc long, at int, line binary")
    # Lines that differ in the character at one place share the variant and the
    # place, so at most an alphabet of lines meets here. A line that is itself a
    # variant is one edit from all who emit it.
    together = Window.partitionBy("variant")
    itself = F.min(F.when(F.col("deleted") < 0, place)).over(together)
    earliest = F.when(F.col("deleted") < 0, F.min(place).over(together)).otherwise(
        F.least(itself, F.min(place).over(Window.partitionBy("variant", "deleted"))))
    pairs = spread.select("line", place.alias("place"), earliest.alias("earlier")).where(
        (F.col("earlier") < F.col("place")) & (F.col("earlier.doc") < NO_ID)).select(
        "line", F.col("earlier.line").alias("other")).distinct()
    text, other = texts.select("line", "text"), texts.select(F.col("line").alias("other"), F.col("text").alias("before"))
    return pairs.join(text, "line").join(other, "other").where(
        F.levenshtein("text", "before", EDITS).between(0, EDITS)).select("line").distinct()


def _cleaner(least: int):
    @F.pandas_udf("text string, n_lines int, n_removed int, left double")
    def clean(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(map(unpack_text, texts), lost):
            lines = [] if text is None else text.split("\n")
            gone, kept, seen = set(() if gone is None else gone), [], set()
            for line in lines:
                if _compared(line, least):
                    if line in seen or gone and _digest(line) in gone:
                        continue
                    seen.add(line)
                kept.append(line)
            sizes = [sum(map(len, "".join(some).split())) for some in (kept, lines)]
            rows.append((None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept), sizes[0] / max(sizes[1], 1)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_removed", "left"])
    # Or Spark would run it a second time for a filter on its result.
    return clean.asNondeterministic()


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(row, text, n_lines, n_removed, left)``: each row of ``docs`` as a struct,
    with its text without the lines that an earlier line makes superfluous, and
    the share of its characters, white space aside, that is left.

    A line goes if it equals an earlier line or is one edit away from one;
    earlier means in a document with a smaller ``doc_id``, or higher up in the
    same one. What counts is the input: a line also goes if the earlier one
    goes itself. Of lines under ``min_chars`` characters only exact repeats go,
    and those without letters or of a single word stay. Documents without
    an id come last and leave each other's lines alone. Rows that repeat an id
    keep what they have in common, but of nearly equal lines the lower goes.
    A null text stays null and has no lines.
    """
    doc = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc")
    found = settle(docs.select(doc, "text").where("text is not null").mapInPandas(
        _occurrences(min_chars), "doc long, line binary, lost boolean, halves array<long>"), "lines")
    seen = found.where("not lost")
    near = near_lines(docs.where("text is not null").select(doc, packed("text").alias("packed")), seen)
    firsts = seen.groupBy("line").agg(F.min("doc").alias("first")).join(
        near.withColumn("near", F.lit(True)), "line", "left")
    later = seen.select("doc", "line").join(firsts, "line").where("near or doc > first").select("doc", "line")
    lost = later.union(found.where("lost").select("doc", "line")).groupBy("doc").agg(F.collect_set("line").alias("lost"))
    rows = docs.select(doc, F.struct(*(c for c in docs.columns if c != "text")).alias("row"), packed("text").alias("packed"))
    return rows.join(lost, "doc", "left").select("row", _cleaner(min_chars)("packed", "lost").alias("c")).select("row", "c.*")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, least_left: float = LEAST_LEFT) -> DataFrame:
    """``docs`` with cleaned texts, all columns kept and ``n_chars``, if there,
    brought up to date.

    A document that loses more than all but ``least_left`` of its text is a near
    copy of what came before. It goes as a whole, since the few lines that set
    it apart make no text of their own.
    """
    cleaned = dedup_lines(docs, min_chars).where((F.col("n_removed") == 0) | (F.col("left") >= least_left))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return cleaned.select(*(new[c].cast(kind).alias(c) if c in new else F.col(f"row.`{c}`") for c, kind in docs.dtypes))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated and nearly repeated lines."""
    return dedup_lines(documents(spark, root)).select("row.doc_id", "text", "n_lines", "n_removed")
