"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.frames import stored


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Replace edges (a, b) by edges from a's neighbours to the smallest of a and its neighbours."""
    both = edges if larger_only else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("centre"), F.least("a", "low").alias("low"))
    joined = both.join(lowest, F.col("a") == F.col("centre"))
    moved = joined.where("b > a" if not larger_only else "b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if larger_only:
        moved = moved.unionByName(lowest.select(F.col("centre").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def _unsettled(edges: DataFrame) -> bool:
    """Whether any node still has two smaller neighbours, or one that has a smaller neighbour itself."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return not nodes.where("below > 1 OR below = 1 AND above = 1").isEmpty()


def hook(edges: DataFrame) -> DataFrame:
    """One round towards stars: edges (a, b), a > b, that connect the same nodes over shorter paths."""
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return stored(_towards_minimum(_towards_minimum(ordered, False), True))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Alternates between hooking larger neighbours and smaller neighbours to the
    smallest one until every component is a star, which takes about log n
    rounds. Each round writes the edges to the shared checkpoint folder.
    """
    edges = hook(edges)
    while _unsettled(edges):
        edges = hook(edges)
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
