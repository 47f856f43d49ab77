"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """(node, component) of every node that has a link; a component is named by its smallest node.

    ``links`` has columns a and b; order, repeats and self-links don't
    matter. Each round ties every node's larger neighbours, then its
    smaller ones, to the smallest node in sight, until only stars are left.
    Rounds grow with the logarithm of the longest path, and each is written
    to the checkpoint folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    for _ in range(rounds):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("m"))
        after = (tied.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).filter("a != b").distinct().checkpoint())
        hubs = after.select("b").distinct().join(after.select(F.col("a").alias("b")), "b", "left_semi")
        roots = after.groupBy("a").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        links = after
        if hubs.isEmpty() and roots.isEmpty():
            break
    else:
        raise RuntimeError(f"components were not settled after {rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
