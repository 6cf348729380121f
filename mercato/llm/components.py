"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node, and itself, to the smallest node around it."""
    if larger:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("_least").alias("b")).unionByName(least.withColumnRenamed("_least", "b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that has a link (``a``, ``b``).

    Alternates between linking each node's larger and smaller neighbours to
    the smallest one until nothing changes, which takes few rounds even for
    long chains. Every round is a join and sums by node, so a node with very
    many links is never gathered in one place, and is stored before the next.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        before = now
        links = stored(_star(_star(links, True), False), "links")
