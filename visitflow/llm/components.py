"""Connected components of large graphs, without bringing the graph together anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.storage import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    With ``larger_only`` only neighbours larger than the node are linked anew, else only
    smaller ones and the node itself. Minima are combined before they are shuffled. The joins
    shuffle both sides, so no part of the graph passes through the driver.
    """
    if larger_only:
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = both.join(lowest.hint("merge"), "a")
    if larger_only:
        found = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        found = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            lowest.select("a", F.col("low").alias("b"))
        )
    return found.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has node columns ``a`` and ``b``; rows with nulls or equal ends say nothing.
    Alternating large and small stars turn every component into one star around its smallest
    node, in a number of rounds that grows with the logarithm of the component's size. Each
    star reads its links several times, so they are written first: plans stay small, however
    the links were found.
    """
    links = stored(links.select("a", "b").filter("a != b").distinct(), "components")
    before = None
    while True:
        large = stored(_star(links, larger_only=True), "components")
        links = stored(_star(large, larger_only=False), "components")
        # Equal sums of hashes over two rounds: the links no longer change.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
