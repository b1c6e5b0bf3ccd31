"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.tables import written


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """The smallest node reachable from each node that has an edge: ``node``, ``component``.

    ``edges`` holds pairs ``a``, ``b``; pairs with a NULL and loops don't count.
    Each round links every node to the smallest of its neighbours, first upward
    and then downward, until only stars around the smallest nodes are left.
    Neighbours are never gathered: minima are taken before the shuffle, and
    written, so that adaptive execution can split the join at a node with many.
    """
    up = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    up = written(up.filter("a != b").distinct(), name)
    seen = None
    while True:
        state = tuple(up.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen or not state[0]:
            return up.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                up.select("b", "b").distinct()
            )
        seen = state
        both = up.union(up.select("b", "a"))
        smallest = written(
            both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")), name
        )
        large = both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = written(large.filter("a != b").distinct(), name)
        smallest = written(large.groupBy("a").agg(F.min("b").alias("least")), name)
        small = large.join(smallest, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = written(small.union(smallest).distinct(), name)
