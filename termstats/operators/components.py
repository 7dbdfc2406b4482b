"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termstats.sinks.steps import keep


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
    least = both.groupBy("node").agg(F.least(F.min("hub"), F.first("node")).alias("least"))
    return (
        both.join(least, "node")
        .where("hub > node")
        .select(F.col("hub").alias("node"), F.col("least").alias("hub"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("node").agg(F.min("hub").alias("least"))
    moved = edges.join(least, "node").where("hub > least").select(F.col("hub").alias("node"), F.col("least").alias("hub"))
    return moved.unionByName(least.withColumnRenamed("least", "hub")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges (node, hub)`` with the smallest node that it can reach.

    Edges have no direction and may repeat; an edge from a node to itself is ignored, and
    so is one with a null end. Returns ``node, hub`` for every node but the smallest of its
    component. The edges shrink to stars in a number of rounds that grows with the logarithm
    of the longest chain; each round is grouped counting and joins on the node, and is
    written to the shared folder. The driver sees two numbers a round.
    """
    edges = (
        edges.where("node != hub")
        .select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub"))
        .distinct()
    )
    edges, before = keep(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        edges = keep(_small_star(_large_star(edges)), "edges")
