"""Connected components of a large graph by rounds of joins and group-bys, nothing collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.staging import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes.  Each node hands its larger
    neighbours to the smallest node it knows, then its smaller neighbours; both
    keep components whole and pull them into stars around their smallest node
    within a number of rounds that grows with the logarithm of the graph's size.
    A hub with many neighbours is one aggregated row on one side of each join, and
    its neighbours are spread again by the next step.  Every round is checkpointed
    to the session's shared folder.  Self-loops give single-node components; null ends are
    dropped.
    """
    loops = edges.where("a = b").select(F.col("a").alias("node")).distinct()
    links = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        lowered = links.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(lowered.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node")).unionByName(loops).distinct()
    return found.unionByName(roots.join(found, "node", "left_anti").select("node", F.col("node").alias("component")))
