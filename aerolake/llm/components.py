"""Connected components of a large undirected graph in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as (node, root); roots are left out.

    ``links`` has columns (a, b) of one ordered type, in either direction and
    with repeats. Each round hangs the larger neighbours of every node, then its
    smaller ones, under the smallest node among them. The rounds end when no
    link changes, when every component is a star around its smallest node.
    Neighbourhoods are never gathered: only their smallest node is.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = stored(stars.filter("node != root").distinct(), "links")
    before = None
    while True:
        state = stars.agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")).alias("sum")
        ).first()
        if state["n"] == 0 or state == before:
            return stars
        before = state
        both = stars.union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        # Larger neighbours move under the smallest node around; node itself counts.
        hung = both.filter("root > node").join(lowest, "node").select(
            F.col("root").alias("node"), F.least("low", "node").alias("root")
        ).distinct()
        # Then smaller neighbours, and the node, move under the smallest of them.
        least = hung.groupBy("node").agg(F.min("root").alias("low"))
        moved = hung.join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        own = least.select("node", F.col("low").alias("root"))
        stars = stored(moved.filter("node != root").union(own).distinct(), "links")
