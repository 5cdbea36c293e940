"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (a, b) the smallest node it is connected with.

    Returns ``node`` and ``component``.  Links that repeat, point either way or
    from a node to itself are fine.  Every round links the neighbours of a node
    to the smallest of them, which halves long paths, and ends when all nodes
    link straight to their component's smallest.  Rounds are cut off by
    checkpoints, so their plans do not pile up.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("b", "a")).where("a != b")
        links = _to_least(both, F.col("b") > F.col("a"))
        links = _to_least(links.where("a != b"), F.lit(True)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()


def _to_least(links: DataFrame, which) -> DataFrame:
    """Link each node and those of its neighbours that ``which`` selects to the least of them all."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = links.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).where("a != b").distinct()
