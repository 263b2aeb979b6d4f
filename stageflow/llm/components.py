"""Connected components of a large edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.common import durable


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (both.join(_lowest(both), "node").where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_lowest(edges), "node")
    return (joined.select(F.explode(F.array("node", "other")).alias("node"),
                          F.col("low").alias("other"))
            .where("node != other").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(node, other)``, both bigint.

    The component is its smallest node; that node itself has no row. The edges
    are contracted until every node points straight at its component, which
    takes a number of rounds logarithmic in the longest chain. Each round ends
    in a checkpoint, so a lost executor costs one round at most. Self-links
    and repeated edges are allowed; without edges the result is empty.
    """
    current = durable(edges.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.withColumnRenamed("other", "component")
        seen = state
        current = durable(_small_star(_large_star(current)))
