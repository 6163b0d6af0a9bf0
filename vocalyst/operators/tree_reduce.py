"""Reduce many partial results to one, level by level, with bounded fan-in.

A single final reduce over every partial result outgrows any model context and
puts all of them into one task. Here each level groups ``fan_in`` consecutive
nodes into one parent (``parent = node div fan_in``) and merges each group with
a distributed step; the number of levels is ``ceil(log(n) / log(fan_in))``.
Each level's result is checkpointed, so lineage stays one level deep.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocalyst.session import checkpoint_root


def tree_reduce(nodes: DataFrame, n_nodes: int, merge: Callable[[DataFrame], DataFrame],
                fan_in: int = 50) -> tuple[DataFrame, int]:
    """Merge ``nodes`` (with a 0-based ``node`` column) until one node remains.

    ``merge`` receives rows whose ``node`` is already the parent id and must
    return one merged group per parent, again with a ``node`` column. Returns
    the root rows and the number of levels run.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    checkpoint_root(nodes.sparkSession)
    levels = 0
    current = nodes
    while n_nodes > 1 or levels == 0:
        parents = current.withColumn("node", F.floor(F.col("node") / F.lit(fan_in)).cast("bigint"))
        current = merge(parents).checkpoint()
        n_nodes = math.ceil(n_nodes / fan_in)
        levels += 1
    return current, levels
