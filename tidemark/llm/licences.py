"""Licence scan by canonical digests.

A licence text is recognised whatever its letter case, line breaks,
punctuation, comment marks, copyright lines or spelling variants: all of these
are normalised before a text is hashed. A known text is given by its first
words, its length and a digest. Entire documents are joined to the known texts
on these three. For licences within longer texts, the known first words are
looked for: wherever a document has them, as much text as the licence has is
hashed and compared, over however many lines and paragraphs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.licence_texts import FULL_TEXTS, LICENCES
from tidemark.llm.work import documents

# Spellings that licence texts use for the same word, as patterns and what
# replaces them. The words can stand on two lines.
SPELLINGS = [
    (r"licenc(e|ing)", "licens$1"),
    (r"\b(sub|non|share)[ \n](licens|commercial|infringement|alike)", "$1$2"),
    (r"acknowledgement", "acknowledgment"),
    (r"copyright([ \n])owner", "copyright$1holder"),
    (r"\bhttps\b", "http"),
]
# "(c) You must ..." is an item of the Apache License.
_COPYRIGHT_LINE = r"(?m)^[\s*#/;-]*(?:(?:portions\s+)?copyright\b(?=[^\n]*(?:\(c\)|©|\d{4}|yyyy))|©|\(c\)\s(?!you must))[^\n]*$|^[\s*#/;-]*all rights reserved\.?\s*$"
# Short lines above a licence that name it, its version, or where it is published.
_TITLES = r"^\n(?:(?=[^\n]*\b(?:license|version|http|creative commons|cc0|boston)\b)[^ \n]+(?: [^ \n]+){0,9}\n)*"
# First words by which a licence's places are found.
OPENING = 5
# Shorter notices can be part of another statement, so they must fill their lines.
SENTENCE = 120


def canonical(text: Column) -> Column:
    """``text`` in the form that is hashed, but with its line breaks: lower case,
    without copyright lines and empty lines, every run of other characters than
    letters and digits as one space, and one spelling of each word. A line break
    stands before and after each line."""
    lower = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    plain = F.regexp_replace(F.regexp_replace(lower, _COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    plain = F.btrim(F.regexp_replace(plain, r" ?\n[ \n]*", "\n"), F.lit(" \n"))
    for other, usual in SPELLINGS:
        plain = F.regexp_replace(plain, other, usual)
    return F.concat(F.lit("\n"), plain, F.lit("\n"))


def _digested(lines: Column) -> list[Column]:
    """Opening, length and digest of a text given in its canonical form: its
    first words below the title, and the length and digest of what follows."""
    body = F.translate(F.regexp_replace(lines, _TITLES + r"(?=[^\n])", "\n"), "\n", " ")
    opening = F.regexp_extract(body, rf"^(?: [^ ]+){{1,{OPENING}}}", 0)
    rest = F.substring(body, F.length(opening) + 1, F.length(body))
    return [opening.alias("opening"), F.length(rest).alias("length"), F.sha2(rest.cast("binary"), 256).alias("digest")]


def digests(texts: DataFrame) -> DataFrame:
    """``(licence, opening, length, digest)`` of ``texts(licence, text)``."""
    return texts.select("licence", canonical(F.col("text")).alias("lines")).select("licence", *_digested(F.col("lines")))


def known_licences(spark: SparkSession, licences: list[tuple[str, str]] = LICENCES,
                   full_texts: list[tuple[str, str, int, str]] = FULL_TEXTS) -> DataFrame:
    """:func:`digests` of the known texts, given as (licence, text), and those
    of longer texts, given as such."""
    def rows(values: list[tuple], *names: str) -> DataFrame:
        return spark.range(1).select(F.inline(F.array(*(
            F.struct(*(F.lit(v).alias(n) for v, n in zip(row, names))) for row in values))))
    known = digests(rows(licences, "licence", "text"))
    return (known.union(rows(full_texts, *known.columns)) if full_texts else known).distinct()


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _places(text: Column, known: Column) -> Column:
    """Where ``text(lines, flat)`` has the known licence: structs of start, end,
    licence and digest."""
    flat, lines, opening = text["flat"], text["lines"], known["opening"]
    size = F.length(opening) + known["length"]
    count = (F.length(flat) - F.length(F.replace(flat, opening, F.lit("")))) / F.length(opening)

    def place(nth: Column) -> Column:
        return _with(F.call_function("substring_index", flat, opening, -nth), lambda rest: _with(
            F.length(flat) - F.length(rest) - F.length(opening), lambda start: F.struct(
                start.alias("start"), (start + size).alias("end"), known["licence"].alias("licence"),
                F.sha2(F.left(rest, known["length"]).cast("binary"), 256).alias("digest"))))

    def fills_lines(at: Column) -> Column:
        return (F.substring(lines, at["start"] + 1, F.lit(1)) == "\n") & (F.substring(lines, at["end"], F.lit(1)) == "\n")
    # None if the first words are only found from within another word on.
    nths = F.slice(F.sequence(F.lit(0), count.cast("int")), 2, F.length(flat))
    return F.filter(F.transform(nths, place), lambda at: (
        at["digest"] == known["digest"]) & ((size > SENTENCE) | fills_lines(at)))


def _outermost(places: Column) -> Column:
    """``places`` without those that lie within a longer one."""
    def size(at: Column) -> Column:
        return at["end"] - at["start"]
    return _with(F.filter(places, lambda at: size(at) > SENTENCE), lambda long: F.filter(places, lambda at: ~F.exists(
        long, lambda o: (o["start"] <= at["start"]) & (o["end"] >= at["end"]) & (size(o) > size(at)))))


def _summary(places: Column) -> Column:
    return F.struct(
        F.array_sort(F.array_distinct(F.transform(places, lambda at: at["licence"]))).alias("licences"),
        F.size(F.array_distinct(F.transform(places, lambda at: F.struct(at["start"], at["end"])))).alias("n_found"))


def scan(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(doc_id, whole_licence, licences, n_found)``, one row per row of
    ``docs(doc_id, text)``.

    ``whole_licence`` names the licence if the entire text is one, but for its
    title, else null (of equal texts the last name); ``licences`` lists those found anywhere in the text, and
    ``n_found`` counts their places. What lies within a longer known text, such
    as the sample notice at the end of a licence, does not count. A null or
    empty text has none. The known licences are a given list, so they are sent
    to every task.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    texts = docs.select("doc_id", canonical(F.coalesce("text", F.lit(""))).alias("lines")).select(
        "doc_id", "lines", *_digested(F.col("lines")))
    names = known.groupBy("opening", "length", "digest").agg(F.max("licence").alias("whole_licence"))
    judged = texts.join(F.broadcast(names), ["opening", "length", "digest"], "left")
    # Many texts share their first words, which are looked for once.
    listed = known.agg(F.collect_list(F.struct(*known.columns)).alias("known"), F.collect_set("opening").alias("openings"))

    def found(text: Column) -> Column:
        openings = F.filter("openings", lambda o: F.contains(text["flat"], F.ltrim(o)))
        near = _with(openings, lambda some: F.filter("known", lambda k: F.array_contains(some, k["opening"])))
        places = F.flatten(F.transform(near, lambda k: _places(text, k)))
        return _with(_with(places, _outermost), _summary)
    summary = _with(F.struct("lines", F.translate("lines", "\n", " ").alias("flat")), found)
    return judged.crossJoin(F.broadcast(listed)).select("doc_id", "whole_licence", summary.alias("s")).select(
        # Two notices in a row are not one licence with a title.
        "doc_id", F.when(F.col("s.n_found") == 1, F.col("whole_licence")).alias("whole_licence"), "s.*")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Known licence texts in every document."""
    return scan(documents(spark, root))
