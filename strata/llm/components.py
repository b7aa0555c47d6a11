"""Connected components of a graph whose links are rows, with every step a distributed join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import cut, join_by_size


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of `links` (a, b): root is the smallest node it is connected to.

    Each pass takes the smallest root among a node and its neighbours, then that root's own
    root, so the number of passes grows with the logarithm of the longest chain. Nodes are
    compared as Spark orders them; links with a NULL end are left out. Every pass reads `links`,
    so it should be a written table.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(links.select("b", "a"))
    roots = cut(both.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("root"), F.lit(True).alias("moved")))
    while not roots.where("moved").isEmpty():
        near = join_by_size(both, roots.select(F.col("node").alias("near"), "root"), ["near"], "inner")
        seen = roots.select("node", "root", F.col("root").alias("old")).union(near.select("node", "root", F.lit(None)))
        lower = seen.groupBy("node").agg(F.min("root").alias("via"), F.max("old").alias("old"))
        root = F.least("via", "beyond")
        jumped = join_by_size(lower, roots.select(F.col("node").alias("via"), F.col("root").alias("beyond")), ["via"], "inner")
        roots = cut(jumped.select("node", root.alias("root"), (root != F.col("old")).alias("moved")))
    return roots.select("node", "root")
