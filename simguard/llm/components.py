"""Connected components by alternating large-star and small-star steps.

Each step is a grouped minimum and a join, so the neighbours of a node are never
gathered in one place; a node with very many edges is split by the adaptive skew
join. The edges turn into stars around the smallest node of each component after a
number of steps that grows with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simguard.llm.storage import save


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("lo", "hi")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.union(least.toDF("hi", "lo")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose two columns name linked nodes.

    ``component`` is the smallest node that can be reached. Loops, repeated edges and
    edges with a null end change nothing; no edges give no rows.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = save(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                   .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        current = save(_small_star(_large_star(current)), "edges")
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        current.select("lo", "lo").distinct())
