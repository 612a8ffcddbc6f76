"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b); component is its smallest id.

    Each pass hangs the larger neighbours of a node under its smallest one,
    then does the same among smaller neighbours, until every node hangs under
    the root of its component.  Passes grow with the logarithm of the number
    of nodes, and the edges never outnumber the first ones.
    """
    links = checkpointed(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .filter("u > v").distinct())
    seen = None
    while (state := tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())) != seen:
        seen = state
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = checkpointed(small.union(least.select("u", F.col("m").alias("v"))).distinct())
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct())
