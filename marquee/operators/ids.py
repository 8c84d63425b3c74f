"""Dense sequential IDs in a global order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir


def sequential_ids(df: DataFrame, order: list[str], id_col: str, start: int = 0) -> DataFrame:
    """Number the rows start, start+1, ... in ``order``, which must be unique.

    Rows are range-partitioned on ``order``; each partition numbers its own
    rows, and a prefix sum over the per-partition counts (one row per
    partition, so its size is bounded by the partition count) gives each
    partition its offset. Because ``order`` is a total order, every row
    gets the same ID however the ranges happen to be cut. The cut itself is
    checkpointed: made twice it could differ, and rows would be lost.
    """
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1).checkpoint()
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_part", "_local", "_offset")
