"""Positions in a total order without gathering the rows into one task.

A window without ``partitionBy`` sorts every row in a single task. Instead
the rows are range-partitioned and sorted (a distributed sort), the sorted
partitions are pinned with a reliable checkpoint, each row takes its index
inside its partition, and a prefix sum over the per-partition counts (one row
per partition, a bounded table) turns those into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundra import workspace


def with_position(df: DataFrame, order: list[Column], name: str = "position", kind: str = "int") -> DataFrame:
    """``df`` plus a 1-based ``name`` column of type ``kind`` giving each row's place in ``order``."""
    workspace.shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    cols = df.columns
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    index_in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_offset") + index_in_partition + 1).cast(kind).alias(name)
    )
