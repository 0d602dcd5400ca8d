"""Distributed global numbering of a sorted DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in ``order`` across all partitions.

    Unlike ``row_number()`` over an unpartitioned window, this never moves the data into one
    task: the sort range-partitions the rows, each partition numbers its rows locally, and a
    per-partition count (one small row per partition) gives each partition its starting offset.
    The numbered rows are checkpointed once so the count and the numbering see the same
    partitioning.
    """
    checkpoint_root(df.sparkSession)
    local = (
        df.sort(*order)
        .withColumn("_mq_pid", F.spark_partition_id())
        .withColumn(
            "_mq_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_mq_pid").cast("bigint"), _ROW_BITS),
        )
        .checkpoint(eager=True)
    )
    counts = local.groupBy("_mq_pid").agg((F.max("_mq_local") + 1).alias("n")).collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_mq_pid"]):
        offsets[row["_mq_pid"]] = running
        running += row["n"]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
    return local.withColumn(
        name, (F.element_at(offset_map, F.col("_mq_pid")) + F.col("_mq_local") + 1).cast("bigint")
    ).drop("_mq_pid", "_mq_local")
