"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.storage import saved


def _pairs(df: DataFrame, node, root) -> DataFrame:
    return df.select(node.alias("node"), root.alias("root"))


def _tangled(edges: DataFrame) -> bool:
    """Whether some node has several roots, or some root has one itself."""
    roots = edges.select(F.col("root").alias("node")).distinct()
    several = edges.groupBy("node").count().where("count > 1").select("node")
    return not several.union(edges.join(roots, "node", "left_semi").select("node")).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; ``root`` is the smallest node it can reach.

    ``links`` has two columns of node ids, of any type that has an order. Each pass hangs the larger neighbours of a node, then the smaller ones, on
    its smallest neighbour; the number of passes grows with the logarithm of the longest chain.
    """
    a, b = (links[c] for c in links.columns)
    edges = saved(_pairs(links.where(a != b), F.greatest(a, b), F.least(a, b)).distinct())
    while _tangled(edges):
        both = edges.union(_pairs(edges, F.col("root"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        edges = _pairs(both.join(least, "node").where("root > node"), F.col("root"), F.col("least")).distinct()
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        hung = edges.join(least, "node").where("root != least")
        edges = saved(_pairs(hung, F.col("root"), F.col("least")).union(least).distinct())
    return edges
