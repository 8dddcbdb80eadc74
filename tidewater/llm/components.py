"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root`` for every node with a link; ``root`` is its component's smallest node.

    Each pass ties every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise, so paths shrink geometrically. The links
    stay in the cluster: only their number and a checksum reach the caller's
    process, to see when nothing changes any more. Every pass is stored. Both
    sides of its joins are dealt by node already, so they are merged: many
    small broadcasts would only fill this process with threads.
    """
    pairs = links.select(F.least(left, right).alias("to"), F.greatest(left, right).alias("node")).where(
        "node != to").distinct()
    pairs, before = stored(pairs, "links"), None
    while True:
        mark = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if mark == before:
            return pairs.select("node", F.col("to").alias("root")).unionByName(
                pairs.select(F.col("to").alias("node"), F.col("to").alias("root")).distinct())
        before = mark
        both = pairs.unionByName(pairs.select(F.col("node").alias("to"), F.col("to").alias("node")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        # The larger neighbours of each node go to the smallest node around it.
        large = both.join(least.hint("merge"), "node").where("to > node").select(
            F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        nearest = large.groupBy("node").agg(F.min("to").alias("least"))
        # The smaller neighbours of each node, and the node itself, go to the smallest of them.
        small = large.join(nearest.hint("merge"), "node").select(
            F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"),
            F.col("least").alias("to"))
        kept = nearest.select("node", F.col("least").alias("to"))
        pairs = stored(small.unionByName(kept).where("node != to").distinct(), "links")
