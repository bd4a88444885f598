"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.staging import written


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, or only links to larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger"))
    )
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return not nodes.where("smaller + larger > 1 and smaller > 0").count()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``, where root is the
    smallest node that can be reached.

    Each round points all neighbours of a node at its smallest neighbour, first
    for larger neighbours, then for smaller ones; the links turn into one star
    per component after a number of rounds that grows with the logarithm of the
    component's size.  A round moves only links, never a whole component.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(links, "components")
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = written(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "components")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
