"""Connected components of an edge table, without collecting any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpacer.llm.corpus import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b); component is the smallest node reachable.

    Alternates two contractions until the edges no longer change: each
    node's larger neighbours are linked to its smallest neighbour, then each
    node's smaller ones are.  Both keep components intact and leave every
    node linked to its component's smallest node after about log(longest
    path) turns.  Self-loops and repeated edges are ignored.
    """
    links = written(_oriented(edges), "component-edges")
    before = None
    while True:
        links = written(_small_star(_large_star(links)), "component-edges")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node a to its smaller node b."""
    return (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _oriented(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return _oriented(links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest))
