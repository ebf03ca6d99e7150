"""Connected components of a table of links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlake.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is its component's smallest node.

    Every round points the larger neighbours of each node, then the smaller ones, at its smallest
    neighbour, until nothing changes; the number of rounds grows with the logarithm of the largest
    component. Only minima are gathered per node, so that a node with very many links is spread
    over tasks, and every round is written out, so that lost executors cost one round at most. Null
    ends and links of a node to itself are ignored.
    """
    edges = _directed(links)
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    linked = both.join(smallest, "a").where("b > a")
    return _directed(linked.select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links every smaller neighbour of a node, and the node, to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _directed(moved.unionByName(smallest.select("a", F.col("low").alias("b"))))
