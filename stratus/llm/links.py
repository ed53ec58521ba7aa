"""Connected components of a table of links, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``. In turn, every node hands its larger
    neighbours, then its smaller ones, to the smallest node among them (the
    large-star and small-star steps). Paths shrink to stars in a logarithmic
    number of turns, and no turn makes more links than it gets. Returns
    ``node`` and ``root`` for each node with a link to another.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return scratch.store(pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")))

    edges = scratch.store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                          .where("u > v").distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(lowest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v").distinct())
        large = scratch.store(large)
        small = large.join(lowest(large), "u")
        moved = (small.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
                 .where("u > v").distinct())
        edges = scratch.store(moved)
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
