"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one type, ``a`` and ``b``.  Returns ``node``
    and ``root``.  Nulls and links of a node to itself are ignored.

    Each round points the larger neighbours of every node at its smallest
    neighbour, then does the same among smaller neighbours.  The graph turns
    into stars after a few rounds, about the logarithm of the longest path.
    Smallest neighbours are combined before the shuffle and stored before they
    are joined: Spark splits the rows of a very popular node in a join of
    tables, but not if one side is an aggregate.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()).distinct()
        seen = state
        both = edges.union(edges.select("v", "u"))
        nearest = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "nearest")
        large = stored(both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "links")
        lowest = stored(large.groupBy("u").agg(F.min("v").alias("m")), "lowest")
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(lowest).where("u <> v").distinct(), "links")
