"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour, or the node itself, of every node `a`."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of `links` (a, b).

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours and itself. Links never outnumber those
    of the input, and long chains shrink by half each time. Minima are combined before the
    shuffle and the joins can be split, so a hub with many links needs no single task.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
