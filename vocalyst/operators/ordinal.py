"""Gap-free global row numbers without moving all rows into one partition.

``Window.orderBy`` without ``partitionBy`` sends every row to a single task. The
operators here range-partition the rows by the order instead, number them inside
each partition, count the partitions (one small row per partition) and add the
running count of the partitions before. Only that tiny count table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocalyst.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def with_ordinal(df: DataFrame, order_by: list[Column | str], name: str = "ordinal",
                 start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows start, start+1, ... in ``order_by`` order.

    ``order_by`` should be a total order (end it with a unique key) so the result
    is deterministic. The range-partitioned, sorted rows are materialized once in
    the checkpoint folder; the partition counts and the numbering both read that
    copy, so the input is computed and shuffled a single time. Without an
    explicit partition count, adaptive execution sizes the range partitions from
    the data; the numbering then follows the materialized partitions.
    """
    ranged = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    ordered = materialize(
        ranged
        .sortWithinPartitions(*order_by)
        .withColumn("_vo_mid", F.monotonically_increasing_id())
        .withColumn("_vo_part", F.shiftright(F.col("_vo_mid"), _LOCAL_BITS))
    )
    counts = ordered.groupBy("_vo_part").agg(F.count(F.lit(1)).alias("_vo_n"))
    # One row per partition.
    offsets = counts.select(
        "_vo_part",
        F.coalesce(
            F.sum("_vo_n").over(Window.orderBy("_vo_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_vo_offset"),
    )
    local = F.col("_vo_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), "_vo_part")
        .withColumn(name, (F.col("_vo_offset") + local + F.lit(start)).cast("bigint"))
        .drop("_vo_mid", "_vo_part", "_vo_offset")
    )


def with_rank_by_count(df: DataFrame, count_col: str, key_cols: list[str], name: str = "rank") -> DataFrame:
    """Rank groups 1..n by ``count_col`` descending; the keys break ties."""
    order = [F.col(count_col).desc()] + [F.col(k).asc_nulls_first() for k in key_cols]
    return with_ordinal(df, order, name=name, start=1)
