"""Mixing sources to target weights.

Each source gets a word budget. Documents draw a fixed pseudo-random number;
those below their source's cut are taken once more than the others. The cut is
found without sorting: words are summed by source and by the leading bits of
the draw, the bucket in which the budget runs out is found from the running
sum, and only that bucket is summed again by the next bits, until it holds one
draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.work import WORD, documents, settle, text_key

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST = 2.0
# Bits of the draw per histogram, and histograms at most.
BITS, LEVELS = 12, 5


def draw() -> F.Column:
    """60 pseudo-random bits of a row, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", text_key()), 64 - BITS * LEVELS)


def words() -> F.Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``sources(source, source_size)`` with a ``target`` each: ``share`` of all
    words by weight, at most ``most`` times a source's own words; what is above
    goes to the others by weight, until none is above.

    Weights repeat over the sources in code point order, null last. The table
    has one row per source; only sums of it reach the driver.
    """
    place = F.row_number().over(Window.orderBy(F.isnull("source"), "source")) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    weighed = settle(sources.select("source", "source_size", F.get(cycle, place % len(weights)).alias("weight")), "weights")
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= most * F.col("source_size")
        n, used, free = weighed.agg(
            F.count_if(full), F.sum(F.when(full, most * F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not free:
            break
        capped, level = n, (budget - (used or 0)) / free
    target = F.least(most * F.col("source_size"), F.col("weight") * F.lit(level)) if free else most * F.col("source_size")
    return weighed.select("source", "source_size", target.alias("target"))


def cuts(sized: DataFrame, goals: DataFrame) -> DataFrame:
    """``(source, source_size, target, times, cut)``: every document of the
    source is taken ``times`` times, and once more if its draw is below ``cut``."""
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = goals.select("source", "source_size", "target", times.alias("times")).select(
        "*", (F.col("target") - F.col("times") * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("prefix"), F.lit(False).alias("done"))
    state = settle(state, "cuts")
    for level in range(1, LEVELS + 1):
        left = BITS * (LEVELS - level)
        inside = sized.alias("d").join(
            state.where("not done").alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).where(
            F.shiftright("draw", left + BITS) == F.col("prefix"))
        sums = inside.groupBy("s.source", F.shiftright("draw", left).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("draw").alias("low"), F.max("draw").alias("high"))
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        # The first bucket that reaches the rest. All before it are taken.
        edge = sums.select("*", so_far.alias("upto")).join(
            state.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s"))).where(
            (F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("size") < F.col("rest"))).groupBy("source").agg(
            F.min(F.struct("bucket", "size", "upto", "low", "high")).alias("e"))
        joined = state.alias("s").join(edge.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")), "left")
        rest = F.col("rest") - (F.col("e.upto") - F.col("e.size"))
        single = (F.col("e.low") == F.col("e.high")) | F.lit(level == LEVELS)
        # One draw left: take it if that comes nearer to the target.
        over = F.when(single & (rest * 2 >= F.col("e.size")), 1).otherwise(0)
        found = F.col("e.bucket").isNotNull() & ~F.col("done")
        bits = F.lit(1 << BITS).cast("long")
        state = settle(joined.select(
            "s.source", "source_size", "target", "times",
            F.when(found, rest).otherwise(F.col("rest")).alias("rest"),
            F.when(F.col("done"), F.col("prefix") * bits).when(found, F.col("e.bucket") + over).otherwise(
                F.when(F.col("rest") > 0, (F.col("prefix") + 1) * bits).otherwise(F.col("prefix") * bits)).alias("prefix"),
            (F.col("done") | ~found | single).alias("done")), "cuts")
    return state.select("source", "source_size", "target", "times", F.col("prefix").alias("cut"))


def plan(docs: DataFrame, **options) -> tuple[DataFrame, DataFrame]:
    """The sizes and draws of ``docs(doc_id, source, text)``, and the cuts of
    their sources; ``options`` as in :func:`targets`."""
    sized = settle(docs.select("doc_id", "source", words().alias("size"), draw().alias("draw")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, cuts(sized, targets(sources, **options))


def copies() -> F.Column:
    return F.col("times") + (F.col("draw") < F.col("cut")).cast("long")


def mix(docs: DataFrame, **options) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``, one row per row of ``docs``.

    ``taken`` is the document's words times the copies the mix takes of it. A
    source's taken words differ from its target by half a document's words at
    most. Null and empty texts have no words; rows without a source are a
    source of their own; repeated rows are taken or left together.
    """
    sized, per_source = plan(docs, **options)
    return sized.alias("d").join(per_source.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with
    all their columns."""
    _, per_source = plan(docs, **options)
    drawn = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), draw().alias("draw"))
    taken = drawn.join(per_source, F.col("of").eqNullSafe(F.col("source"))).select("row", copies().alias("n"))
    return taken.where("n > 0").select("row", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int")))).select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a 3-1-2 mix of the sources takes."""
    return mix(documents(spark, root))
