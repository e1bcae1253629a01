"""Global row numbers without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import work_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..N in ``order`` across the whole table.

    Rows are range-partitioned on the ordering and the partition assignment is
    pinned with a reliable checkpoint (range boundaries come from sampling, so
    two evaluations could differ). Each partition then numbers its rows locally
    and adds the count of all earlier partitions; the per-partition counts form a
    table of one row per partition, which is what gets broadcast.
    """
    spark = df.sparkSession
    work_dir(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (df.repartitionByRange(parts, *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_pid").orderBy(*order)
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.row_number().over(local) + F.col("_off"))
            .drop("_pid", "_off"))
