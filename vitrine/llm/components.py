"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def _star(edges: DataFrame, upward: bool) -> DataFrame:
    """Links the larger (``upward``) or smaller neighbours of each node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if upward else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("at"), F.least("a", "least").alias("least"))
    linked = near.join(least, F.col("a") == F.col("at"))
    moved = linked.where("b > a") if upward else linked
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not upward:
        out = out.unionByName(least.select(F.col("at").alias("a"), F.col("least").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node connected to it, for every node with an edge.

    ``edges`` has two columns ``a`` and ``b``. Edges are moved to ever smaller neighbours, which takes a
    number of rounds in the order of the logarithm of the largest component. No node's edges need to be in
    one task, and each round is written to the shared work folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        edges = materialize(_star(_star(edges, upward=True), upward=False), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
