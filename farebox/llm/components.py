"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import cut


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Each node hands its neighbours (the larger ones only, or the smaller ones and itself) to its smallest neighbour."""
    if larger_only:
        pairs = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = pairs.join(lowest, "a")
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node that is not its own root.

    ``edges`` holds pairs ``a``, ``b`` of comparable values, in any order and number; loops count
    for nothing. Alternating steps hang nodes under their smallest neighbours until every
    component is a star. Each step is a grouped minimum and a join, so no task needs a
    component whole. Every round's edges go to the shared checkpoint folder.
    """
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = cut(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(edges)
    while before[0]:
        edges = cut(_towards_smallest(_towards_smallest(edges, larger_only=True), larger_only=False))
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
