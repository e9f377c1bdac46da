"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b: long) with the smallest node that
    it can reach.

    Each round links the larger neighbours of a node to its smallest
    neighbour, then the smaller ones, until every component is a star around
    its smallest node; the number of rounds grows with the logarithm of the
    size, also for long chains.  Returns (node, component); self-links and
    links with a null end are ignored, an empty table gives an empty result.
    """
    stars = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (both.join(nearest.withColumn("low", F.least("node", "low")), "node").filter("other > node")
                 .select(F.col("other").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        stars = stored(small.filter("a <> b").distinct(), "links")
    return stars.toDF("node", "component").union(stars.select("b", "b").distinct())
