"""Mix the documents of several sources to given shares of all words.

Entropy balancing looks for document rates as even as possible that meet a word
target in every source. The rates that solve it are exponentially tilted by
document size, with one multiplier per source, found by Newton's method on the
convex dual. Spark computes the sums of every iteration over counts of equal
sizes. Rates become whole copies by systematic rounding in order of size, so a
source's words stay within about one document of their target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.columns import parked, quoted, unparked, without
from stratus.llm.scratch import Scratch

#: Documents of one source and size are counted off in this many parts.
PARTS = 16
MAX_ITERATIONS = 60
TOLERANCE = 1e-6


def word_count(text: str = "text") -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(quoted(text)), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, size: str, source: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most_copies: int = 2) -> DataFrame:
    """Choose how often the mix takes each document.

    Sources in code point order (null last) get ``weights`` in turn, again and
    again, and share ``share`` times the sum of all sizes accordingly. No
    target exceeds ``most_copies`` times its source's size; what is above is
    shared out among the other sources by weight until none exceeds it.

    Returns the columns of ``docs`` with ``source_size``, ``target`` (both of the
    document's source) and ``copies`` (0 to ``most_copies``); input columns of
    these names are replaced. Documents of size 0 or null count as empty. The
    choice depends on the rows alone, so reruns agree; of rows equal in every
    column any may get the further copy.
    """
    scratch = Scratch(docs.sparkSession, "source-mix")
    docs = without(docs, "source_size", "target", "copies")
    tagged = docs.select(*parked(docs), F.coalesce(F.col(quoted(size)), F.lit(0)).cast("long").alias("_size"),
                         F.col(quoted(source)).alias("_source"), F.xxhash64(*map(quoted, docs.columns)).alias("_hash"))
    tagged = tagged.withColumn("_part", F.pmod("_hash", F.lit(PARTS)))
    counts = scratch.store(tagged.groupBy("_source", "_size", "_part").agg(F.count("*").alias("docs")))
    targets = scratch.store(_targets(counts, weights, share, most_copies))
    sizes = scratch.store(counts.groupBy("_source", "_size").agg(F.sum("docs").alias("docs"))
                          .join(targets, F.col("_source").eqNullSafe(F.col("name")))
                          .select("number", "_size", "docs", "target", "source_size", "mean_size"))
    rated = sizes.join(_multipliers(sizes, most_copies, scratch), "number").withColumn(
        "rate", F.when(F.col("target") >= most_copies * F.col("source_size"), F.lit(float(most_copies)))
        .otherwise(_rate(most_copies)))

    smaller = Window.partitionBy("number").orderBy("_size").rowsBetween(Window.unboundedPreceding, -1)
    rated = rated.withColumn("ahead", F.coalesce(F.sum(F.col("docs") * F.col("rate")).over(smaller), F.lit(0.0)))
    rated = scratch.store(rated)
    rated = rated.join(_offsets(rated), "number")
    earlier = Window.partitionBy("number", "_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    places = scratch.store(
        counts.join(targets.select("name", "number"), F.col("_source").eqNullSafe(F.col("name")))
        .select("name", "number", "_size", "_part", "docs")
        .withColumn("first", F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
        .join(rated.select("number", "_size", "rate", "ahead", "offset", "target", "source_size"), ["number", "_size"])
        .select("name", F.col("_size").alias("size_"), F.col("_part").alias("part_"), "first", "rate",
                (F.col("ahead") + F.col("offset")).alias("ahead"), "source_size", "target"))

    within = Window.partitionBy("_source", "_size", "_part").orderBy("_hash")
    reached = F.col("ahead") + (F.col("first") + F.col("_nth")) * F.col("rate")
    copies = F.least(F.floor(reached) - F.floor(reached - F.col("rate")), F.lit(most_copies))
    joined = tagged.withColumn("_nth", F.row_number().over(within)).join(
        places, F.col("_source").eqNullSafe(F.col("name")) & (F.col("_size") == F.col("size_"))
        & (F.col("_part") == F.col("part_")))
    return joined.select(*unparked(docs), "source_size", "target",
                         copies.cast("int").alias("copies"))


def _offsets(rated: DataFrame) -> DataFrame:
    """Where each source's count of copies starts: of 64 places between two
    whole numbers, the one whose rounded words come nearest to the target."""
    begin = F.col("ahead") + F.col("offset")
    whole = F.floor(begin + F.col("docs") * F.col("rate")) - F.floor(begin)
    return (rated.withColumn("offset", F.explode(F.array(*[F.lit((i + 0.5) / 64) for i in range(64)])))
            .groupBy("number", "offset", "target").agg(F.sum(whole * F.col("_size")).alias("words"))
            .groupBy("number").agg(F.min_by("offset", F.struct(F.abs(F.col("words") - F.col("target")), "offset"))
                                   .alias("offset")))


def _targets(counts: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """One row per source with the words it is to give.

    With sources sorted by how soon they reach their limit, ``level`` is the
    words per weight if all before a source are at theirs; the highest is the
    level at which the others settle.
    """
    by_name = Window.orderBy(F.col("name").asc_nulls_last())
    order = Window.orderBy("ratio", "number")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    names = (counts.groupBy(F.col("_source").alias("name"))
             .agg(F.sum(F.col("_size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("docs"))
             .withColumn("number", F.row_number().over(by_name))
             .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                ((F.col("number") - 1) % len(weights) + 1).cast("int")))
             .withColumn("cap", F.col("source_size") * float(most))
             .withColumn("ratio", F.col("cap") / F.col("weight")))
    spent = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (names.withColumn("level", (share * F.sum("source_size").over(every) - spent) / weight_left)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every)))
            .select("name", "number", "source_size", "target",
                    F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9)).alias("mean_size")))


def _rate(most: int) -> Column:
    """Exponential tilt by size, bounded by ``most``."""
    return most / (1 + F.exp(-F.col("tilt") * F.col("_size") / F.col("mean_size")))


def _multipliers(sizes: DataFrame, most: int, scratch: Scratch) -> DataFrame:
    """Newton's method for every source at once; a step that leaves the bracket
    known to hold the solution is replaced by the bracket's middle."""
    state = scratch.store(sizes.select("number").distinct().select(
        "number", F.lit(0.0).alias("tilt"), F.lit(-1e9).alias("lo"), F.lit(1e9).alias("hi")))
    share = F.col("rate") / most
    words = F.col("_size") * F.col("docs")
    for _ in range(MAX_ITERATIONS):
        sums = (sizes.join(state, "number").withColumn("rate", _rate(most))
                .groupBy("number", "tilt", "lo", "hi", "target", "source_size")
                .agg((F.sum(words * F.col("rate")) - F.col("target")).alias("excess"),
                     F.sum(words * F.col("rate") * (1 - share) * F.col("_size") / F.col("mean_size")).alias("slope")))
        done = (F.abs("excess") <= TOLERANCE * F.col("target")) | (F.col("target") >= most * F.col("source_size"))
        lo = F.when(F.col("excess") < 0, F.col("tilt")).otherwise(F.col("lo"))
        hi = F.when(F.col("excess") > 0, F.col("tilt")).otherwise(F.col("hi"))
        step = F.col("tilt") - F.when(F.col("slope") > 0, F.col("excess") / F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        state = scratch.store(
            sums.select("*", done.alias("done"), lo.alias("low"), hi.alias("high"))
            .select("number", F.when(F.col("done"), F.col("tilt")).when(inside, step)
                    .otherwise((F.greatest("low", F.col("tilt") - 8 - F.abs("tilt"))
                                + F.least("high", F.col("tilt") + 8 + F.abs("tilt"))) / 2).alias("tilt"),
                    F.col("low").alias("lo"), F.col("high").alias("hi"), "done"))
        if state.where("not done").isEmpty():
            break
        state = state.drop("done")
    return state.select("number", "tilt")
