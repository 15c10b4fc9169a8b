"""Connected components of links between documents, computed as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharedvocab.llm.common import durable, salted_join


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its smallest node.

    Each round links all larger neighbours of a node to its smallest neighbour, then all smaller
    ones, until every node is linked to its component's smallest. Rounds grow with the logarithm
    of the longest chain, and no round needs a node's neighbours together.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    state = None
    while True:
        edges = durable(edges)
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = salted_join(both.where("v > u"), least, ["u"], salts=16).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        near = salted_join(edges, least, ["u"], salts=16)
        edges = near.select("u", F.col("m").alias("v")).union(near.select("v", "m")).where("u > v").distinct()
