"""Consecutive numbering over a whole table without moving it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... in ``order`` (which must be a total order).

    A window without a partition would pull every row into a single task. Instead the rows are
    range-partitioned on the order (a distributed sort), numbered inside each range, and each
    range is shifted by the row count of the ranges before it. The offsets table holds one row
    per range, so it is bounded by the partition count and safe to broadcast.
    """
    ranged = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    from ..session import materialize

    local = materialize(local)
    # One row per range: the running sum over them is small enough for a single task.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )
