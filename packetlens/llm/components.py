"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packetlens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id, component_id`` (the component's smallest id) of every end of ``links`` (``a, b``).

    In each round every node is linked to the smallest node among its
    neighbours, first for its larger neighbours and then for its smaller ones.
    Both steps keep components whole, and after a number of rounds that grows
    with the logarithm of the nodes each component is a star around its
    smallest node.  Each round is written to the shared checkpoint folder.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # All of u's neighbours are smaller now; they and u move to the smallest.
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(root, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        after = cut_lineage(small)
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id"))
        edges = after
