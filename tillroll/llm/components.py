"""Connected components of a graph given by its edges, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import stored



def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """(node, component) for every node with an edge to another; `component` is the smallest node it reaches.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest of them, until
    every component is a star. The rounds grow with the logarithm of the longest chain. Rows stay as many
    as the edges, a node with many edges is counted before it is shuffled, and each round is stored.
    """
    pairs = edges.where(F.col(first) != F.col(second))
    links = stored(pairs.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low")).distinct(), "components")
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(links.select("high", "low"))
        nearest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(nearest, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(small.union(lowest).distinct(), "components")
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots.select("node", "node"))
