"""Connected components of a graph given as edges, by alternating star contraction.

Every round links each node to the smallest node it can see: first the larger
neighbours (large star), then the smaller ones (small star).  The number of
rounds grows with the logarithm of the longest path, and a node with very many
links is met only in a partial aggregate and in a join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.session import cut_lineage


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component_id)`` for each node that is linked to a smaller one.

    ``component_id`` is the smallest id reachable.  Nodes that are themselves the
    smallest of their component, or in no edge, are left out.  Self-links,
    repeated edges and edges with a null end change nothing.
    """
    links = (edges.filter(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("id"), F.least(left, right).alias("component_id"))
             .distinct())
    links = cut_lineage(links)
    seen = _fingerprint(links)
    while seen[0]:
        links = cut_lineage(_small_star(_large_star(links)))
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return links


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("id", "component_id").cast("decimal(20,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    around = links.select("id", F.col("component_id").alias("other")).unionByName(
        links.select(F.col("component_id").alias("id"), F.col("id").alias("other")))
    least = around.groupBy("id").agg(F.least("id", F.min("other")).alias("component_id"))
    return (around.filter("other > id").join(least, "id")
            .select(F.col("other").alias("id"), "component_id").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("id").agg(F.min("component_id").alias("least"))
    moved = (links.join(least, "id").filter("component_id != least")
             .select(F.col("component_id").alias("id"), F.col("least").alias("component_id")))
    return moved.unionByName(least.withColumnRenamed("least", "component_id")).distinct()
