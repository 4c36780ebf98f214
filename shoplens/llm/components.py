"""Connected components of a graph given as links, by alternating star operations.

Every round hangs each node's larger neighbours onto its smallest one, then does
the same with the smaller neighbours. The links end as one star per component
around its smallest node, after a number of rounds that grows with the logarithm
of the number of nodes. Rounds are plain joins and aggregations, written to
shared storage in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``component``) for every node that can reach a smaller one.

    ``component`` is the smallest node reachable; it has no row of its own. Links with a null end or from a
    node to itself say nothing and are ignored; repeated links count once.
    """
    ends = links.where(F.col(a) != F.col(b))
    edges = stored(ends.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first()
        if size == before or not size[0]:
            return edges
        before = size
        both = edges.union(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        large = (
            both.where("component > node")
            .join(smallest, "node")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .distinct()
        )
        nearest = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(nearest, "node").where("component != least").select("component", "least")
        edges = stored(nearest.union(small).toDF("node", "component").distinct())
