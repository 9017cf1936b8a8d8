"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node``, and ``component``, its smallest node.

    ``links`` has columns ``a`` and ``b``. In turns, each node's larger neighbours and then
    its smaller ones are linked to the smallest node it knows, until only stars are left.
    Every step is a shuffle of at most as many links as before, cut off by a checkpoint.
    """

    def to_smallest(edges: DataFrame) -> DataFrame:
        """Link what ``edges`` (of, other) join to each ``of`` with the smallest node there."""
        smallest = edges.groupBy("of").agg(F.min("other").alias("least")).select("of", F.least("of", "least").alias("least"))
        return edges.join(smallest, "of")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    # Links always lead from the larger node a to the smaller node b.
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.select(F.explode(F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("other")), F.struct(F.col("b").alias("of"), F.col("a").alias("other")))).alias("x")).select("x.*")
        large = to_smallest(both).where("other > of").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        small = to_smallest(large.select(F.col("a").alias("of"), F.col("b").alias("other")))
        own = F.struct(F.col("of").alias("a"), F.col("least").alias("b"))
        others = F.struct(F.col("other").alias("a"), F.col("least").alias("b"))
        edges = small.select(F.explode(F.array(own, others)).alias("x")).select("x.*").where("a <> b").distinct().checkpoint()
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
