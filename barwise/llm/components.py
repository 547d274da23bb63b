"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import stored_copy


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``src, dst``, in either direction):
    the smallest node that it reaches, itself included.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest one, then its smaller neighbours likewise.  Each step keeps components connected
    and leaves stars around their smallest nodes after a number of rounds that grows with the
    logarithm of the longest path.  Rounds are stored in the shared checkpoint folder, so a
    lost executor costs no more than the current one.
    """
    edges = stored_copy(
        links.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).filter("high > low").distinct(), "links"
    )
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        large = both.filter("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        large = large.filter("high > low").distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high")
        small = small.select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        edges = stored_copy(small.select("e.*").filter("high > low").distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            break
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(edges.select("low", "low").distinct())
