"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of the links (columns a, b; whole numbers) with the smallest node it can reach.

    Every round points nodes to the smallest neighbour of their neighbours, so paths
    shorten quickly, and stores its links. A node that links only to itself is left out.
    """
    links = stored(_ordered(links))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.union(links.select("b", "a"))
        large = _toward_smallest(both).where("a > m").select("a", F.col("m").alias("b"))
        small = _toward_smallest(_ordered(large), down=True)
        links = stored(_ordered(small.select("a", F.col("m").alias("b"))))


def _ordered(links: DataFrame) -> DataFrame:
    """Different links from the larger to the smaller node."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _toward_smallest(links: DataFrame, down: bool = False) -> DataFrame:
    """Neighbours (a) of every node with the smallest (m) of that node's neighbours and itself.

    With ``down``, links lead to smaller nodes only, and the node itself is listed too.
    """
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    smallest = smallest.select("node", F.least("node", "m").alias("m"))
    reached = links.join(smallest, F.col("a") == F.col("node"))
    if down:
        return reached.select(F.col("b").alias("a"), "m").unionByName(smallest.select(F.col("node").alias("a"), "m"))
    return reached.where("b > a").select(F.col("b").alias("a"), "m")
