"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthflow.session import cut_lineage


def _towards_least(links: DataFrame, reach: DataFrame) -> DataFrame:
    """Replace each link (a, b) by one from b to ``least``, the smallest node near a."""
    # The exchange of its own that the hint gives ``reach`` lets Spark split
    # the links of a node that has very many.
    return (links.join(reach.hint("rebalance"), "a").where("b <> least")
            .select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))
            .distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns node and component.

    ``links`` has long columns a and b; direction, repeats and loops don't
    matter.  Two steps alternate until nothing changes: the larger
    neighbours of each node are linked to its smallest neighbour, then the
    smaller ones are.  Links end as stars around the smallest node of each
    component after a few rounds, however long the chains.  Every step is a
    join with one row per node, so a node with very many links is no
    obstacle.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    before, now = None, _fingerprint(links)
    while True:
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", F.col("b").alias("c")).distinct())
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        reach = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = _towards_least(both.where("b > a"), reach)
        reach = links.groupBy("a").agg(F.min("b").alias("least"))
        links = cut_lineage(_towards_least(links.union(reach.select("a", F.col("a").alias("b"))), reach))
        before, now = now, _fingerprint(links)
