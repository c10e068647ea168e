"""Connected components of an edge table, as DataFrame aggregations and joins.

Components are found with the alternating Large-Star / Small-Star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Every round's edges, and the smallest neighbour per node, are written to the
shared folder: lineage stays short, a lost executor costs at most one round,
and each join reads both sides through a shuffle, so adaptive execution can
split the edges of a hub node.  The number of rounds grows with the logarithm
of the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import stage_table

MAX_ROUNDS = 64


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the smallest v of their u."""
    least = stage_table(edges.groupBy("u").agg(F.min("v").alias("m")), "components")
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (_with_least(both).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node's smaller neighbours, and the node itself, to the smallest of them."""
    moved = _with_least(edges).select(F.explode(F.array("u", "v")).alias("u"),
                                      F.col("m").alias("v"))
    return moved.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every child (u) has exactly one parent (v) that is no child itself."""
    parents = edges.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    if not parents.where(F.col("n") > 1).isEmpty():
        return False
    return edges.select(F.col("v").alias("u")).distinct().join(parents, "u", "left_semi").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach: ``(node, component)``.

    ``links`` holds pairs ``(u, v)`` of one orderable type, in any direction
    and with repeats.  Links to itself or to NULL are ignored; nodes without a
    link to another node are not returned.
    """
    edges = stage_table(
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v")).distinct(), "components")
    for _ in range(MAX_ROUNDS):
        if _is_star_forest(edges):
            break
        edges = stage_table(_small_star(stage_table(_large_star(edges), "components")), "components")
    else:
        raise RuntimeError(f"components did not converge in {MAX_ROUNDS} rounds")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
