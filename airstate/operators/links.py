"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.sources.workspace import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``, where root is the smallest
    node that can be reached.

    In each round all neighbours of a node are linked with its smallest one,
    first the larger, then the smaller neighbours, until every component is one
    star.  Links alone are shuffled, never a component as a whole."""
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before and state[0]:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
    stars = links.toDF("node", "root")
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
