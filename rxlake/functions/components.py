"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least(edges: DataFrame) -> DataFrame:
    """For each node, the least of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_to_least(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lesser neighbours to the least of them. Every edge has a > b."""
    least = _to_least(edges)
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free digest of them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Map each linked node to the least node that it can reach.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, and links with a NULL end are ignored. Returns
    ``node`` and ``component``, one row per node that has a link to another.
    ``store`` writes a table to the shared folder under a name and reads it back.
    Each step stores its edges; the driver sees only their count and digest. The
    number of steps grows with the logarithm of the largest component.
    """
    edges = store(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _state(edges)
    while before[0]:
        edges = store(_small_star(_large_star(edges)), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select("b").distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))
