"""Grouping product keys whose cleaned titles share nearly all words.

Two keys are linked when the Jaccard similarity of their word sets is at
least a threshold; clusters are the connected components of the links.

Links are found exactly without forming pairs inside a group. Keys with the
same word set are merged first (they are always linked). Then every set of
``n`` words emits its deletion signatures: each subset left after deleting
``d <= n * (1 - t)`` of its words. If two sets share a signature of ``c``
words after ``d1`` and ``d2`` deletions with ``d1 + d2 <= c * (1 - t) / t``,
their similarity is at least ``c / (c + d1 + d2) >= t``, so they are
linked; and every linked pair shares its intersection as such a signature.
Within a signature every qualifying set is therefore linked to one centre,
the set with the fewest deletions (ties by id), which keeps the components
exact while each set produces one edge per signature. The number of
signatures grows exponentially with the number of deletions, so sets of more
than ``max_signature_words`` words take the prefix-filtering path instead:
words are ordered rarest first, two sets can only reach the threshold if
they share a word among the first ``n - ceil(t * n) + 1`` of either, and
each candidate pair is verified with exact integer arithmetic. Components
are found in rounds over the links, each written to files so the plan stays short.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import key_text
from tidemark.sources.tables import written

SPACES = "[ \t\n\f\r]"


def word_sets(titles: DataFrame, title: str = "product_name") -> DataFrame:
    """(key, words) for every distinct key with a non-empty key text."""
    texts = titles.select(key_text(title).alias("_text")).where(
        F.col("_text").isNotNull() & (F.col("_text") != "")).distinct()
    words = F.array_sort(F.array_distinct(F.filter(F.split("_text", SPACES), lambda w: w != "")))
    return texts.select(F.unhex(F.sha2("_text", 256)).alias("key"), words.alias("words"))


def _prefix_length(n, t: Fraction):
    """n - ceil(t * n) + 1 with exact integer arithmetic."""
    num, den = t.numerator, t.denominator
    return n - F.floor((n * num + den - 1) / den) + 1


def similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs (a, b), a < b, of distinct word sets with Jaccard >= ``threshold``.

    ``sets`` has one row per distinct word set: ``set_id`` and ``words``.
    """
    num, den = threshold.numerator, threshold.denominator
    sized = sets.select("set_id", "words", F.size("words").alias("n"))
    exploded = sized.select("set_id", "n", F.explode("words").alias("word"))
    freq = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    order = Window.partitionBy("set_id").orderBy("df", "word")
    ranked = (exploded.join(freq, "word")
              .select("set_id", "n", "word", F.row_number().over(order).alias("pos")))
    prefix = ranked.where(F.col("pos") <= _prefix_length(F.col("n"), threshold))
    a, b = prefix.alias("a"), prefix.alias("b")
    cand = (a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("a.set_id") < F.col("b.set_id")))
            # Size bound: t * |B| <= |A| and t * |A| <= |B|.
            .where((F.col("a.n") * den >= F.col("b.n") * num) & (F.col("b.n") * den >= F.col("a.n") * num))
            .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct())
    words = sized.select("set_id", "words")
    both = (cand.join(words.withColumnRenamed("set_id", "a").withColumnRenamed("words", "wa"), "a")
            .join(words.withColumnRenamed("set_id", "b").withColumnRenamed("words", "wb"), "b"))
    inter = F.size(F.array_intersect("wa", "wb"))
    union = F.size(F.array_union("wa", "wb"))
    return both.where(inter * den >= union * num).select("a", "b")


def signature_links(sets: DataFrame, threshold: Fraction, max_words: int) -> DataFrame:
    """Links (a, b) between distinct word sets of at most ``max_words`` words,
    found through shared deletion signatures; linked pairs end up connected.

    ``sets`` has ``set_id`` and ``words`` (sorted, distinct).
    """
    num, den = threshold.numerator, threshold.denominator
    sized = (sets.select("set_id", "words", F.size("words").alias("n"))
             .where(F.col("n") <= max_words)
             # Most words a set may lose: floor(n * (1 - t)).
             .withColumn("d_max", F.floor(F.col("n") * (den - num) / den).cast("int")))
    deepest = int(max_words * (den - num) // den)
    level = sized.select("set_id", "words", "n", "d_max", F.array().cast("array<int>").alias("gone"),
                         F.lit(-1).alias("last"))
    levels = [level]
    for _ in range(deepest):
        level = (level.where(F.size("gone") < F.col("d_max"))
                 .select("set_id", "words", "n", "d_max", "gone",
                         F.explode(F.sequence(F.col("last") + 1, F.col("n") - 1)).alias("next"))
                 .where(F.col("next") < F.col("n"))
                 .select("set_id", "words", "n", "d_max",
                         F.array_append("gone", F.col("next")).alias("gone"), F.col("next").alias("last")))
        levels.append(level)
    every = levels[0]
    for more in levels[1:]:
        every = every.unionByName(more)
    members = every.select(
        "set_id", F.size("gone").alias("d"),
        F.filter("words", lambda w, i: ~F.array_contains(F.col("gone"), i)).alias("sig"))
    centres = members.groupBy("sig").agg(F.min(F.struct("d", "set_id")).alias("c"))
    c = F.size("sig")
    # d1 + d2 <= c * (1 - t) / t, in integers.
    fits = (F.col("d") + F.col("c.d")) * num <= c * (den - num)
    return (members.join(centres, "sig")
            .where(fits & (F.col("set_id") != F.col("c.set_id")))
            .select(F.col("set_id").alias("a"), F.col("c.set_id").alias("b")))


def long_set_pairs(sets: DataFrame, threshold: Fraction, max_words: int) -> DataFrame:
    """Verified pairs in which at least one set has more than ``max_words`` words."""
    num, den = threshold.numerator, threshold.denominator
    # The shortest set that can reach the threshold with a longer one.
    shortest = (max_words + 1) * num // den
    # Few titles are so long: their words are then sent to the pairs, not the pairs to them.
    near = written(sets.where(F.size("words") >= shortest), "long-sets")
    pairs = similar_pairs(near, threshold)
    sizes = near.select("set_id", F.size("words").alias("n"))
    return (pairs.join(sizes.withColumnRenamed("set_id", "a").withColumnRenamed("n", "na"), "a")
            .join(sizes.withColumnRenamed("set_id", "b").withColumnRenamed("n", "nb"), "b")
            .where(F.greatest("na", "nb") > max_words).select("a", "b"))


def connected_labels(edges: DataFrame) -> DataFrame:
    """``(id, label)`` for every node of ``edges(a, b)``: the smallest node of
    its component.

    Each round every node first hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Chains shrink by a factor each round,
    so the number of rounds grows with the logarithm of the longest chain. It
    ends once every node hangs on one label that hangs on no other.
    Null ends and self links are ignored.
    """
    now = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        ends = now.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            now.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        unsettled = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0")
        if unsettled.isEmpty():
            return now.select(F.col("a").alias("id"), F.col("b").alias("label")).unionByName(
                now.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct())
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        now = written(smaller.select("e.a", "e.b").where("a <> b").distinct(), "edges")


def title_clusters(titles: DataFrame, threshold: Fraction = Fraction(4, 5),
                   title: str = "product_name", max_signature_words: int = 20) -> DataFrame:
    """(product_name_sha256, cluster_id, cluster_size) for every key."""
    keyed = written(word_sets(titles, title), "title-words")
    # Keys with the same word set are always linked: merge them first.
    sets = written(keyed.groupBy("words").agg(F.min("key").alias("set_id")), "word-sets")
    members = keyed.join(sets, "words").select("key", "set_id")
    edges = (signature_links(sets, threshold, max_signature_words)
             .unionByName(long_set_pairs(sets, threshold, max_signature_words)))
    labels = connected_labels(edges).withColumnRenamed("id", "set_id")
    clustered = members.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    size = Window.partitionBy("label")
    return clustered.select(F.col("key").alias("product_name_sha256"), F.col("label").alias("cluster_id"),
                            F.count(F.lit(1)).over(size).alias("cluster_size"))
