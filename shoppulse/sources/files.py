"""File readers for raw inputs: JSON-lines app logs, change entries, JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import schemas


def read_raw_logs(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Raw collector files, one JSON log per line, as the ``app_logs`` envelope.

    ``received_at`` is the modification time of the file that brought the line;
    ``log_id`` is Spark's generated id, unique within one read (or one
    micro-batch of a stream).
    """
    reader = spark.readStream if stream else spark.read
    lines = reader.text(path).select(F.col("value").alias("body"),
                                     F.col("_metadata.file_modification_time").alias("received_at"))
    return lines.select(F.monotonically_increasing_id().alias("log_id"), "received_at", "body")


def read_changes(spark: SparkSession, path: str, pattern: str | None = None, stream: bool = False) -> DataFrame:
    """Decoded change entries (Parquet), optionally only tables matching ``database.table`` regex."""
    reader = (spark.readStream if stream else spark.read).schema(schemas.BINLOG_ENTRIES)
    entries = reader.parquet(path)
    if pattern:
        entries = entries.where(F.concat_ws(".", "database_name", "table_name").rlike(pattern))
    return entries


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read in ``partitions`` parallel key ranges."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
