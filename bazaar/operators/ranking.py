"""Distributed global ranking.

``rank() OVER (ORDER BY x)`` without a partition moves every row into one task. Here the
rows are range-partitioned on the ordering instead: equal values always land in the same
partition and every earlier partition holds only rows that sort strictly before, so the
global rank is a row's rank inside its partition plus the number of rows in the earlier
partitions.

Range boundaries come from sampling, and two evaluations of the same plan may sample
differently. The locally ranked rows are therefore materialised once with a reliable
checkpoint, and both the ranks and the per-partition row counts are read from that one
copy. The counts (one row per partition, a size fixed by the partition count) are then
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.workspace import checkpoint_root


def global_rank(df: DataFrame, order: Column, name: str = "rank") -> DataFrame:
    """Add ``name``: 1 + the number of rows that sort strictly before the row by ``order``.

    ``order`` is one sort column such as ``F.desc_nulls_last("total")``. Ties share a rank
    and the next rank skips, as SQL ``rank()`` does. Runs one job to materialise the
    partitioned rows in the session's checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local_rank", F.rank().over(Window.partitionBy("_part").orderBy(order))
    ).checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local_rank")).cast("bigint"))
        .drop("_part", "_local_rank", "_offset")
    )
