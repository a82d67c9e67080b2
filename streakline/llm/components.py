"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` can reach.

    ``links`` has the columns a and b. In turns, every node links its larger and
    then its smaller neighbours to the smallest one, until nothing changes; what
    remains are stars around the roots. Each turn is stored, so a lost executor
    costs one turn at most. Links of a node to itself don't count.
    """

    def towards_smallest(edges: DataFrame) -> DataFrame:
        """Edges (a, b) to (a's smallest neighbour or a itself, b)."""
        smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        return edges.join(smallest, "a")

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = towards_smallest(large)
        edges = stored(
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(small.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = now
