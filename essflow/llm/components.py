"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from essflow.llm.common import fixed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node in ``links`` (a, b).

    Alternates two steps until nothing changes: hang each node's greater neighbours on the least
    node it knows, then do the same for its smaller neighbours. Long chains shrink by half or
    more each time. A node's links are only ever reduced to their minimum, never gathered.
    """
    stars = fixed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).filter("node != low").distinct())
    state = None
    while True:
        both = stars.union(stars.select("low", "node"))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
        large = both.filter("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        linked = large.join(least, "node")
        small = (linked.select(F.col("low").alias("node"), F.col("least").alias("low"))
                 .union(least.select("node", F.col("least").alias("low"))).filter("node != low").distinct())
        stars = fixed(small)
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())
        if now == state:
            return stars.select("node", F.col("low").alias("component")).union(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = now
