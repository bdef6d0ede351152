"""A training mix that gives every source its share of words.

Sources get targets by weight.  Within a source, entropy balancing finds the
rates at which documents enter the mix: of all rates whose words add up to the
target, those that stay closest to taking every document once.  The convex
dual has one unknown for each source, its tilt, and a document of ``n`` words is
taken at the rate ``exp(tilt * n / (n + mean))``, cut off at ``most`` copies.
The cost of a rate counts a document's words plus the source's mean, so long
documents are tilted more than short ones, though never without bound.

Newton's method solves the dual for all sources at once.  Each iteration is an
aggregation over the numbers of documents by source and size, which carry all
that the dual depends on.  Rates are then rounded to whole copies.

Everything here is evaluated by Spark itself.  Sums run over whole numbers, so
that a rerun gives the same mix whatever order its tasks finish in.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from trawl.operators.joins import BROADCAST_MAX_ROWS
from trawl.session import cut_lineage

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UNIT = 1_000_000_000  # rates are whole numbers of this part of a copy
STEPS = 1_024  # steps in which the limit between rounding down and up can move
TOLERANCE = 1e-4  # of a target; what remains is met when rates are rounded
ITERATIONS = 100


def word_count(text: Column) -> Column:
    """Runs of non-blank characters in a whole text; 0 for null."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "x")
    return F.length(F.translate(marks, BLANKS, "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size), one row for each source.

    Sources in code point order, null last, take the weights in turn and
    share ``share`` times all words by them.  No target exceeds ``most`` times
    its source; what a full source leaves goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("turn", turn).withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("turn") % len(weights)).cast("double"))
    rows = rows.withColumn("room", most * F.col("source_size")).withColumn("fills_at", F.col("room") / F.col("weight"))
    # sources fill up in this order as the words per weight rise
    order, everything = Window.orderBy("fills_at", "turn"), Window.partitionBy()
    earlier = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = share * F.sum("source_size").over(everything) - earlier
    rows = rows.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    open_at = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "turn", "level"))).over(everything)["level"]
    target = F.least(F.col("room"), F.coalesce(F.col("weight") * open_at, F.col("room")))
    return rows.withColumn("target", target).drop("turn", "weight", "room", "fills_at", "level")


def _pull(size: Column, mean: Column) -> Column:
    """How strongly a source's tilt acts on a document, from 0 to 1."""
    return size / (size + mean)


def _rate(size: Column, tilt: Column, mean: Column, most: int) -> Column:
    """Copies of a document at a tilt, in units."""
    return F.round(F.least(F.lit(float(most)), F.exp(tilt * _pull(size, mean))) * UNIT).cast("long")


def balance(histogram: DataFrame, targets: DataFrame, most: int, few: bool) -> DataFrame:
    """Adds ``tilt`` and ``mean`` to the targets: the solution of the dual for every source.

    ``histogram`` has (source, size, documents).  Newton's step is taken where
    it stays between the bounds known so far, else their middle is.
    """
    mean = F.sum(F.col("size") * F.col("documents")) / F.sum("documents")
    counts = histogram.groupBy("source").agg(F.when(mean == 0, 1.0).otherwise(mean).alias("mean"))
    ratio, mean = F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0)), F.col("mean")
    least_pull = 1 / (1 + mean)  # that of a single word
    full = math.log(most) / least_pull  # every document is taken ``most`` times
    state = targets.join(counts, targets["source"].eqNullSafe(counts["source"])).drop(counts["source"])
    state = state.withColumn("start", F.when(ratio >= most * (1 - 1e-9), full).otherwise(F.log(ratio)))
    state = state.withColumn("low", F.when(ratio < 1, F.log(ratio) / least_pull).otherwise(F.col("start")))
    state = state.withColumn("high", F.when(ratio < 1, F.col("start")).otherwise(full))
    state = cut_lineage(state.withColumnRenamed("start", "tilt"))
    for _ in range(ITERATIONS):
        duals = state.select(F.col("source").alias("of"), "tilt", "mean")
        tilted = histogram.join(F.broadcast(duals) if few else duals, F.col("source").eqNullSafe(F.col("of")))
        rate = _rate(F.col("size"), F.col("tilt"), F.col("mean"), most)
        words = (F.col("size") * F.col("documents")).cast("decimal(20,0)") * rate
        slope = F.when(rate < most * UNIT, words * F.round(_pull(F.col("size"), F.col("mean")) * 1_000_000).cast("int")).otherwise(0)
        drawn = tilted.groupBy("of").agg((F.sum(words).cast("double") / UNIT).alias("drawn"), (F.sum(slope).cast("double") / UNIT / 1_000_000).alias("slope"))
        now = state.join(drawn, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        missing, tilt = F.col("target") - F.col("drawn"), F.col("tilt")
        now = now.withColumn("low", F.when(missing > 0, tilt).otherwise(F.col("low"))).withColumn("high", F.when(missing > 0, F.col("high")).otherwise(tilt))
        newton = tilt + F.try_divide(missing, F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        solved = F.abs(missing) <= TOLERANCE * F.col("target")
        following = F.when(solved, tilt).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = cut_lineage(now.withColumn("solved", solved).withColumn("tilt", following).select(*state.columns[: len(targets.columns)], "mean", "tilt", "low", "high", "solved"))
        if state.where("NOT solved").isEmpty():
            break
    return state.drop("low", "high", "solved")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often each document enters the mix.

    ``size`` counts words, ``source_size`` and ``target`` are the words of the
    document's source and those the mix should take of it.  ``copies`` is 0 to
    ``most``.  A fixed random number for each document, from its id and text,
    decides whether its rate is rounded up.  The limit is moved for each source until its
    words come closest to the target; one document more or less then fills what is missing.

    Null and empty texts have no words and come once.  Rows that are equal in
    id and text are decided alike.  A null source is a source of its own.
    """
    rows = cut_lineage(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(UNIT)).alias("draw")))
    histogram = cut_lineage(rows.groupBy("source", "size").agg(F.count("*").alias("documents")))
    sizes = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = cut_lineage(source_targets(sizes, weights, share, most))
    few = targets.count() <= BROADCAST_MAX_ROWS
    sources = balance(histogram, targets, most, few).withColumnRenamed("source", "of")

    def with_sources(table: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(table) if few else table, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    rate = _rate(F.col("size"), F.col("tilt"), F.col("mean"), most)
    whole = F.floor(rate / UNIT)
    # how far the document's draw lies above the rest of its rate: below 0, the rate is rounded up
    above = F.when(whole < most, F.floor((F.col("draw") - rate % UNIT) * STEPS / UNIT)).otherwise(STEPS).cast("int")
    rated = with_sources(sources).withColumn("whole", whole).withColumn("above", above)
    steps = rated.groupBy("source", "above").agg(F.first("target").alias("target"), F.sum(F.col("whole") * F.col("size")).alias("sure"), F.sum(F.when(F.col("above") < STEPS, F.col("size")).otherwise(0)).alias("more"))
    every = Window.partitionBy("source")
    sure = F.sum("sure").over(every)
    missing = F.col("target") - sure - F.sum("more").over(every.orderBy("above"))
    steps = steps.select("source", "above", missing.alias("missing"), (F.col("target") - sure).alias("missing_without"))
    best = F.min(F.struct(F.abs("missing").alias("miss"), "above", "missing"))
    limits = steps.groupBy(F.col("source").alias("limited")).agg(best.alias("best"), F.first("missing_without").alias("without"))
    none = F.struct(F.abs("without").alias("miss"), F.lit(-STEPS - 1).alias("above"), F.col("without").alias("missing"))
    limits = limits.select("limited", F.least("best", none).alias("best")).select("limited", F.col("best.above").alias("limit"), "best.missing")
    limited = cut_lineage(sources.join(limits, F.col("of").eqNullSafe(F.col("limited"))).drop("limited"))
    copies = whole + F.when((above <= F.col("limit")) & (above < STEPS), 1).otherwise(0)

    # the one document whose words are closest to what is missing (or too many) comes once more (or less)
    change = F.signum("missing").cast("int")
    after = F.abs(F.col("missing") - change * F.col("size"))
    useful = (copies + change).between(0, most) & (after < F.abs("missing"))
    last = with_sources(limited).where(useful).groupBy(F.col("source").alias("changed"))
    last = last.agg(F.min_by(F.struct("doc_id", "draw"), F.struct(after, "draw")).alias("last"))
    limited = cut_lineage(limited.join(last, F.col("of").eqNullSafe(F.col("changed")), "left").drop("changed"))
    copies = copies + F.when(F.struct("doc_id", "draw").eqNullSafe(F.col("last")), change).otherwise(0)
    return with_sources(limited).select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"))
