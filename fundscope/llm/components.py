"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hubs(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, itself included.  The edges hold both directions."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("hub"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every node of ``edges`` (columns ``a`` and ``b``): the smallest reachable id.

    Every round links the larger neighbours of each node to its smallest one,
    then the smaller neighbours, until only stars are left.  A node with very
    many edges is no bottleneck: its minimum is aggregated before the shuffle
    and its edges are joined in several tasks.  Rows with a NULL end are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = edges.checkpoint()
    while True:
        both = _both_ways(edges)
        larger = both.join(_hubs(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        larger = larger.where("a > b").distinct().checkpoint()
        hubs = larger.groupBy("a").agg(F.min("b").alias("hub"))
        smaller = larger.join(hubs, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("hub").alias("b"))
        smaller = smaller.where("a > b").distinct().checkpoint()
        same = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.count("*")
        if edges.agg(*same).first() == smaller.agg(*same).first():
            break
        edges = smaller
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
