"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.plans.workspace import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has the columns ``a`` and ``b`` of one orderable type; direction,
    loops and repeats do not matter, rows with a null are ignored. Nodes without a
    link to another node are not returned.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. The number
    of links never grows and the number of steps follows the logarithm of the
    longest chain. Groups are only ever aggregated, never gathered in one task.
    """
    ordered = links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    edges = checkpoint(ordered.distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        # Here "low" is the node and "high" its neighbour.
        least = both.groupBy("low").agg(F.least(F.min("high"), F.col("low")).alias("root"))
        larger = both.where("high > low").join(least, "low").select(F.col("root").alias("low"), "high")
        large = larger.where("low <> high").distinct()
        root = large.groupBy("high").agg(F.min("low").alias("root"))
        smaller = large.join(root, "high").select("root", "low", "high")
        pairs = smaller.select(F.explode(F.array(F.struct("root", F.col("low").alias("node")), F.struct("root", F.col("high").alias("node")))).alias("p"))
        edges = checkpoint(pairs.where("p.root <> p.node").select(F.col("p.root").alias("low"), F.col("p.node").alias("high")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.hash("low", "high").cast("long"))).first()
        if state == before:
            break
        before = state
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
