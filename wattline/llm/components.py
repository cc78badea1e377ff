"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of the links ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then every node hands its smaller neighbours to the smallest.  Links only move, so
    their number doesn't grow, and the rounds grow with the logarithm of the nodes.
    """
    now = materialize(links.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi")).where("lo < hi").distinct())
    state = None
    while True:
        both = now.unionByName(now.select(F.col("hi").alias("lo"), F.col("lo").alias("hi")))
        least = both.groupBy("lo").agg(F.least("lo", F.min("hi")).alias("m"))
        large = both.where("hi > lo").join(least, "lo").select(F.col("m").alias("lo"), "hi").distinct()
        first = large.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = large.join(first, "hi")
        small = moved.select(F.col("m").alias("lo"), F.explode(F.array("lo", "hi")).alias("hi")).where("lo < hi").distinct()
        now = materialize(small)
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("lo", "hi")), F.sum(F.shiftright(F.xxhash64("hi", "lo"), 24))).first()
        if seen == state:
            roots = now.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
            return roots.unionByName(now.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        state = seen
