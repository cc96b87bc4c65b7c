"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.sources.tables import materialize


def _all_stars(links: DataFrame) -> bool:
    """True when every node points at one other that itself points nowhere."""
    ends = links.select(F.col("node").alias("id"), F.lit(1).alias("points")).unionByName(
        links.select(F.col("other").alias("id"), F.lit(0).alias("points")).distinct())
    knots = ends.groupBy("id").agg(F.count("*").alias("n"), F.sum("points").alias("points")).filter(
        "points > 0 and n > 1")
    return knots.isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; a component is named after its
    smallest node.

    ``links`` has two columns of comparable ids. Each round points the larger
    neighbours of every node, then its smaller ones, at the smallest of them,
    until every component is a star around its smallest node. That takes a
    number of rounds logarithmic in the longest chain, each a few joins and
    grouped minima; no component is ever gathered in one place.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = materialize(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                        .distinct())
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
        large = (both.join(lowest, "node").filter("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        lowest = large.groupBy("node").agg(F.min("other").alias("low"))
        small = (large.join(lowest, "node")
                 .select(F.when(F.col("other") == F.col("low"), F.col("node")).otherwise(F.col("other")).alias("node"),
                         F.col("low").alias("other"))
                 .unionByName(lowest.select("node", F.col("low").alias("other"))).distinct())
        links = materialize(small)
    return links.select("node", F.col("other").alias("component")).unionByName(
        links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
