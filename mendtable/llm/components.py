"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mendtable.llm.common import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step: hang each node's larger (or smaller) neighbours on its smallest one."""
    if large:
        near = links.union(links.select("b", "a"))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    hung = near.join(least, "a")
    if large:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return (hung.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
            .where("a != b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest node.

    Alternating large-star and small-star steps need a number of rounds that grows with the logarithm
    of the graph.  Each round is written to the shared folder.  Only a count and a checksum reach the
    driver.  Links from a node to itself and links with a null end are ignored.
    """
    links = stored(links.select(F.col("a").alias("a"), F.col("b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
