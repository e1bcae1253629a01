"""Idempotent writes to plain Parquet folders.

* ``write_batch`` overwrites only the folder of one micro-batch, so replaying a
  batch after a failure rewrites the same files instead of adding rows.
* ``upsert_partitions`` replaces rows by key inside the date partitions a batch
  touches. The merged partitions are first staged below the shared checkpoint
  folder (a table path must never be overwritten while it is being read), then
  swapped in with a dynamic partition overwrite. The merge keeps, per key, the
  row that wins under a given ordering, so running it twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoppulse.session import scratch_path


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    # Static: the whole folder is replaced, and Spark marks it as complete.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str], keep: str = "max") -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple."""
    rest = [c for c in rows.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.max(packed) if keep == "max" else F.min(packed)
    return rows.groupBy(*keys).agg(agg.alias("_w")).select(*keys, *[F.col("_w")[c].alias(c) for c in order + rest])


def _aged(rows: DataFrame, age: int, keep: str) -> DataFrame:
    """Mark rows so that those of the greater ``age`` win a tie under ``keep``."""
    return rows.withColumn("_age", F.lit(age if keep == "max" else -age))


def _discard(spark: SparkSession, *staged: str) -> None:
    """Delete folders that the calling function staged itself."""
    for path in staged:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def upsert_partitions(spark: SparkSession, table: str, rows: DataFrame, keys: list[str], order: list[str],
                      partition_col: str, keep: str = "max", moving: bool = False) -> None:
    """Upsert ``rows`` into ``table`` (partitioned by ``partition_col``) by ``keys``.

    The winner per key under ``order`` is kept (``max`` for last-write-wins, ``min``
    for earliest-wins); on equal order, or without one, the incoming row wins. Only
    partitions holding incoming rows are rewritten. If a key can change its partition
    (a day, as in ``yyyy-MM-dd``), set ``moving``: the keys of the whole table are then
    read to find the partitions that moved rows must leave.
    """
    columns, schema = rows.columns, rows.schema
    staged_in, staged_out = scratch_path(spark, "upsert-in"), scratch_path(spark, "upsert-out")
    rows.write.mode("overwrite").parquet(staged_in)
    incoming = spark.read.schema(schema).parquet(staged_in)
    existing = read_or_none(spark, table, schema)
    merged, touched = incoming, incoming.select(partition_col)
    if existing is not None:
        if moving:
            touched = touched.union(existing.join(incoming.select(keys), keys, "left_semi").select(partition_col))
        parts = {row[0] for row in touched.distinct().collect()}  # as many as there are partitions
        part = F.col(partition_col)
        current = existing.where(part.isin([p for p in parts if p is not None]) | (part.isNull() & F.lit(None in parts)))
        merged = _aged(current.select(*columns), 0, keep).unionByName(_aged(incoming, 1, keep))
        order = [*order, "_age"]
    winners = latest_per_key(merged, keys, order, keep).select(*columns)
    winners.write.mode("overwrite").partitionBy(partition_col).parquet(staged_out)
    result = spark.read.schema(schema).parquet(staged_out).select(*columns)
    (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
     .parquet(table))
    if existing is not None and moving:
        # A dynamic overwrite leaves partitions without new rows as they were.
        for left in parts - {row[0] for row in result.select(partition_col).distinct().collect()}:
            name = "__HIVE_DEFAULT_PARTITION__" if left is None else left
            result.drop(partition_col).limit(0).write.mode("overwrite").parquet(f"{table}/{partition_col}={name}")
    _discard(spark, staged_in, staged_out)


def upsert_table(spark: SparkSession, table: str, rows: DataFrame, keys: list[str], order: list[str],
                 keep: str = "max") -> None:
    """Keyed upsert of an unpartitioned table, rewritten from a staged merge."""
    columns, schema = rows.columns, rows.schema
    existing = read_or_none(spark, table, schema)
    merged = rows
    if existing is not None:
        merged = _aged(existing.select(*columns), 0, keep).unionByName(_aged(rows, 1, keep))
        order = [*order, "_age"]
    staged = scratch_path(spark, "upsert-table")
    latest_per_key(merged, keys, order, keep).select(*columns).write.mode("overwrite").parquet(staged)
    spark.read.schema(schema).parquet(staged).write.mode("overwrite").parquet(table)
    _discard(spark, staged)


def resolve_candidates(spark: SparkSession, path: str, keys: list[str], order: list[str], keep: str = "max",
                       schema=None) -> DataFrame | None:
    """The keyed table behind a folder of per-batch candidate rows.

    Streams append each batch's candidates (one folder per batch, rewritten on
    replay) instead of rewriting the partitions they touch, so a batch costs
    only its own rows however large the table grows. Readers take the winning
    row per key; :func:`compact_candidates` folds the batches into one snapshot.
    """
    rows = read_or_none(spark, path, schema)
    if rows is None:
        return None
    return latest_per_key(rows.drop("batch_id"), keys, order, keep)


def compact_candidates(spark: SparkSession, path: str, out: str, keys: list[str], order: list[str],
                       keep: str = "max", partition_by: list[str] | None = None) -> None:
    """Write the resolved table of a candidate folder to ``out`` (a new location)."""
    resolved = resolve_candidates(spark, path, keys, order, keep)
    if resolved is not None:
        writer = resolved.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(out)
