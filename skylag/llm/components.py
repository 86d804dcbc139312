"""Connected components of a large undirected graph, as alternating joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_smallest(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link each node of ``neighbours`` (node, other) to the smallest node around its hub."""
    least = neighbours.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (edges.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
            .where("node != other").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (node, other); the component is its smallest node.

    Each round first links a node's larger neighbours to the smallest node
    around it, then its smaller ones and itself, until only stars remain.  This
    takes a number of rounds that grows with the logarithm of the graph's size.
    A hub's neighbours are reduced to their minimum before they are shuffled
    and stay separate rows, so no task holds a whole neighbourhood.  Every
    round's links are checkpointed.  An empty graph has no components.
    """
    pairs = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    links = pairs.where("node != other").distinct().checkpoint()
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select("node", F.col("other").alias("component")).union(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        state = seen
        back = links.select(F.col("other").alias("node"), F.col("node").alias("other"))
        # Larger neighbours: a node's own smaller link counts for the minimum alone.
        wide = _toward_smallest(back, links.union(back)).checkpoint()
        own = wide.select("node", F.col("node").alias("other"))
        links = _toward_smallest(wide.union(own), wide).checkpoint()
