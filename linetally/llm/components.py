"""Connected components of a graph given by its edges, by repeated stars.

Each round ties every node to the smallest node that it or one of its
neighbours knows, so the rounds grow with the logarithm of the longest path.
Edges stay distributed; each round ends in a checkpoint that survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import checkpointed


def _tie_to_smallest(edges: DataFrame, large: bool) -> DataFrame:
    """Join neighbours of a node to the smallest node in reach: the larger neighbours, or else the others."""
    if large:
        near = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges
    least = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = near.join(least, "u").where("v > u" if large else "v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not large:
        moved = moved.unionByName(least.select("u", F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``u``, ``v``) but the smallest ones.

    Direction, repeated edges and loops do not matter; edges with a null end are
    ignored.  A node that is its own component has no row.
    """
    edges = checkpointed(edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        edges = checkpointed(_tie_to_smallest(_tie_to_smallest(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
