"""Connected components of a link table, found by Spark joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.frames import stored


def _hook(links: DataFrame, both_ways: bool) -> DataFrame:
    """Connect the neighbours of each node to the smallest id near it.

    ``links`` has ``a > b``. With ``both_ways`` the larger neighbours of a node move
    to the node's minimum; without, a node and its smaller neighbours do.
    """
    near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    if both_ways:
        moved = near.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select("a", F.col("low").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with a link; the component is its smallest node.

    ``links`` has two long columns ``a`` and ``b`` in any order; null ids and loops
    are ignored. Two alternating steps hook nodes to ever smaller neighbours until
    every component is a star. Each round is written to the shared folder, and only
    one checksum row a round reaches the driver.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        links = stored(_hook(_hook(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
