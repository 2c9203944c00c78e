"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from logsift.session import stored



def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of each node that has an edge: (node, component).

    ``edges`` has two columns of node ids, read in either direction.  Nulls and
    self-links are ignored.  Each round points a node's neighbours at its
    smallest neighbour, first the larger ones, then the smaller ones, until
    every node points at the smallest of its component (alternating stars).
    Rounds grow with the logarithm of the node count, and every round is
    written to the shared folder.
    """
    a, b = edges.columns
    links = stored(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("to").distinct().select(F.col("to").alias("node"), F.col("to").alias("component"))
    return links.select("node", F.col("to").alias("component")).union(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour, or to the node itself."""
    both = links.union(links.select("to", "node"))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return (
        both.where(F.col("to") > F.col("node"))
        .join(least, "node")
        .select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = links.join(least, "node").where(F.col("to") != F.col("least")).select(F.col("to").alias("node"), "least")
    return moved.union(least).distinct().toDF("node", "to")
