"""Compaction of the stream tables that dashboards read, with a report of what they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.sinks.snapshots import compact, current_rows, snapshot_rows
from shoppulse.streaming.logs import DAILY_ACTIVE
from shoppulse.streaming.sales import SALE_DETAIL
from shoppulse.streaming.topics import USER_DIMENSION

# Per table: its form, its day, and a number that tells versions of a row apart.
TABLES = {
    "daily_active_devices": (DAILY_ACTIVE, "log_date", "log_id"),
    "user_dimension": (USER_DIMENSION, "NULL", "unix_micros(arrived_at)"),
    "sale_detail": (SALE_DETAIL, "dt", "user_age"),
}


def compact_tables(spark: SparkSession, paths: dict[str, str]) -> None:
    """Compact each named table; their streams may be running."""
    for name, path in paths.items():
        compact(spark, TABLES[name][0], path)


def compaction_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per table and day: the rows that readers get, those in the snapshot, and the sum of the versions read."""
    rows = []
    for name, path in paths.items():
        table, day, version = TABLES[name]
        columns = [F.lit(name).alias("table_name"), F.expr(day).cast("string").alias("day")]
        rows.append(current_rows(spark, table, path).select(*columns, F.lit(1).alias("live"), F.expr(version).cast("bigint").alias("version")))
        rows.append(snapshot_rows(spark, table, path).select(*columns, F.lit(0).alias("live"), F.lit(None).cast("bigint").alias("version")))
    return (reduce(DataFrame.unionByName, rows).groupBy("table_name", "day")
            .agg(F.count_if(F.col("live") == 1).alias("live_rows"), F.count_if(F.col("live") == 0).alias("stored_rows"),
                 F.sum(F.col("version").cast("decimal(28,0)")).alias("version_sum")))
