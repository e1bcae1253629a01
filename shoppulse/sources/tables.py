"""Batch readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables bind their declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def scan_day(rows: DataFrame, day_col: str, day: str) -> DataFrame:
    """One day's collection of a date-partitioned table (prunes partitions)."""
    return rows.where(rows[day_col] == day)
