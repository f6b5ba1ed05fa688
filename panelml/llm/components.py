"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelml.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has an edge to another one.

    ``edges`` has long columns ``a`` and ``b``, in any direction, repeated or not. The component
    is its smallest node. Each round hangs all neighbours of a node below the smallest of them,
    first the larger neighbours and then the smaller ones, until nothing changes; this takes
    about the logarithm of the longest path. Edges stay in tables, and only two numbers a round
    reach the driver. The smallest neighbour comes from an aggregate that is joined back, so a
    node with very many neighbours isn't held by one task.
    """
    links = staged(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = now
        links = staged(_smaller_to_least(_larger_to_least(links)), "links")


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    hung = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
