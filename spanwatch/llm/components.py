"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwatch.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its smallest node.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones.  Both are
    joins on the node, so a node with very many links is split over tasks, and
    the number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).filter("node > to").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        upward = both.filter("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        lowest = upward.groupBy("node").agg(F.min("to").alias("low"))
        downward = upward.join(lowest, "node").select(F.explode(F.array(F.struct("node", F.col("low").alias("to")), F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("edge"))
        edges = stored(downward.select("edge.*").filter("node > to").distinct(), "links")
    return edges.select("node", F.col("to").alias("component")).unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
