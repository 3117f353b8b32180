"""Connected components of a graph given as a table of links, by alternating
large-star and small-star steps.

Both steps move links towards the smallest node that a node knows, and the graph
becomes a set of stars after a number of rounds that grows with the logarithm of
the largest component. No step gathers the neighbours of a node: a node with very
many links costs one minimum and one join, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import materialise


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has two columns of node ids; direction, repeated links and links of
    a node to itself do not matter. Nodes without links are not returned.
    """
    a, b = links.columns
    links = materialise(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where("u != v").distinct(), "components")
    before, now = None, _state(links)
    while now != before:
        links = materialise(_small_star(_large_star(links)), "components")
        before, now = now, _state(links)
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
