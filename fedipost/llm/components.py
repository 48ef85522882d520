"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedipost.llm.common import checkpointed


def forest(pairs: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Every node of ``pairs`` with the smallest node it is connected to."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (p := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[p]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def _least(edges: DataFrame) -> DataFrame:
    """Edges with the smallest neighbour of their first node, the node itself included."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b: long) with the smallest node reachable: node, root.

    Alternates two steps until nothing changes: larger neighbours of every node move to
    its smallest neighbour, then smaller ones do.  Rounds grow with the logarithm of the
    longest path.  Each round is checkpointed, and no node's edges meet in one task:
    minima are summed up before the shuffle and joined back.  Self-loops and repeated
    edges are harmless; an empty table gives an empty result.
    """
    edges = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        small = _least(large)
        edges = checkpointed(
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", F.col("low").alias("b")))
            .where("a != b")
            .distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
