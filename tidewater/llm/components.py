"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link only and none leads on from a smallest node."""
    ends = edges.select(F.col("a").alias("node")).union(edges.select("b").distinct())
    return ends.groupBy("node").agg(F.count("*").alias("times")).where("times > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it reaches: node, component.

    ``links`` has long columns a and b.  Links are rewired towards the smallest
    neighbour, in turn from larger and from smaller nodes, until every node
    hangs on its component's smallest one; that takes a number of rounds that
    grows with the logarithm of the links.  Each round is a grouped minimum and
    a join; the driver only learns whether another one is needed.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(edges):
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = stored(
            edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
