"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def _hung_on_least(links: DataFrame) -> DataFrame:
    """For links (low, high): hang every node and its lower neighbours on the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    hung = links.join(least, "high").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return hung.where("low < high").union(least.select(F.col("least").alias("low"), "high"))


def _lifted(links: DataFrame) -> DataFrame:
    """For links (low, high): hang the higher neighbours of every node on its least neighbour."""
    both = links.union(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
    least = both.groupBy(F.col("low").alias("node")).agg(F.least(F.min("high"), F.min("low")).alias("least"))
    return links.join(least, links.low == least.node).select(F.col("least").alias("low"), "high").where("low < high")


def _summary(links: DataFrame) -> tuple:
    """Number and hash sum of the links, equal only if they are the same."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is its least node.

    Large-star and small-star steps alternate until the links no longer change. Both keep one row
    per link and aggregate before they join, so a node with very many links stays spread over
    tasks. Links with a null end and loops are ignored.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.where("a <> b").select(low.alias("low"), high.alias("high")).distinct(), "components")
    before, now = None, _summary(links)
    while now != before:
        links = stored(_hung_on_least(_lifted(links)).distinct(), "components")
        before, now = now, _summary(links)
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
