"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.llm.scratch import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    `links` has columns `a` and `b`. Returns `id, component` for every id whose component is not
    itself. Alternates the large-star and small-star steps of Kiveris et al. (2014): each step hangs
    the neighbours of an id on the smallest of them, so the number of edges never grows and the
    number of steps is about the logarithm of the longest chain.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = staged(edges.distinct(), "links"), None
    while (now := _digest(edges)) != before:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # Dealt anew, so that the join can split the links of an id that has very many.
        large = both.join(lowest.hint("rebalance"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest.hint("rebalance"), "a").where("b <> low").select("b", "low").union(lowest)
        edges, before = staged(small.toDF("a", "b").distinct(), "links"), now
    return edges.toDF("id", "component")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
