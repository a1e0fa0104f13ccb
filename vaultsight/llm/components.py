"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import stored


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.filter("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(smallest, "a").filter("b > least").select("b", "least")
            .union(smallest.select("a", "least")).toDF("a", "b").distinct())


def connected_components(links: DataFrame, location: str) -> DataFrame:
    """Smallest reachable node (``b``) of every linked node (``a``), itself left out.

    ``links`` has two columns of numbers, the larger one first. Each round joins
    stars of links to smaller nodes until nothing changes, which takes a number
    of rounds that grows with the logarithm of the longest chain. Every round's
    links are written under ``location``.
    """
    def summary(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = stored(links.toDF("a", "b").filter("a > b").distinct(), f"{location}/links-0")
    before, step = summary(links), 0
    while True:
        step += 1
        links = stored(_link_smaller(_link_larger(links)), f"{location}/links-{step}")
        after = summary(links)
        if after == before:
            return links
        before = after
