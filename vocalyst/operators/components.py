"""Connected components of an edge table with the large-star / small-star method.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
alternate two join-and-aggregate steps until the edge set stops changing; each
node then points at the smallest node of its component. Every step is a group
by node with a ``min`` (partially aggregated before the shuffle) and a join, so
a node of huge degree never gathers its neighbours in one task. The number of
rounds grows with the logarithm of the component size, and the lineage is cut
with ``checkpoint()`` after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalyst.session import checkpoint_root

MAX_ROUNDS = 64


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = _both_ways(edges)
    m = both.groupBy("src").agg(F.min("dst").alias("m")).select(
        "src", F.least("src", "m").alias("m")
    )
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(m, "src")
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    m = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    linked = oriented.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select("src", F.col("m").alias("dst"))
    return linked.union(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "row_id") -> DataFrame:
    """``node``, ``group_id`` (smallest node of its component) and ``group_size``.

    ``edges`` has ``src`` and ``dst``; nodes without an edge form groups of one.
    """
    checkpoint_root(nodes.sparkSession)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    for _ in range(MAX_ROUNDS):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).unionAll(current.exceptAll(nxt)).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")
    # After convergence every edge points from a node to its component's minimum.
    label = current.groupBy(F.col("src").alias(node)).agg(F.min("dst").alias("group_id"))
    labelled = nodes.select(node).join(label, node, "left").select(
        node, F.coalesce(F.least(F.col("group_id"), F.col(node)), F.col(node)).alias("group_id")
    )
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id").select(node, "group_id", F.col("group_size").cast("bigint"))
