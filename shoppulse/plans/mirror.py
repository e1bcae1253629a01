"""A copy of the shop database, kept current from its change log.

Each run reads the entries after the position that the run before recorded, and writes
the rows they changed, deleted ones included, into a folder named after that position.
The position is recorded last. A run that failed in between is repeated into the same
folder. Readers take each row's newest state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.operators.changes import replayed_rows, row_changes, unkeyed_changes
from shoppulse.sinks.tables import read_or_none

ROWS = "id string, row_values map<string,string>, changed_at timestamp, after_entry bigint, table_name string"


def mirror_database(spark: SparkSession, entries_path: str, out: str, database: str = "shopdb") -> None:
    """Bring the copy in ``out`` up to the end of the change log."""
    entries = spark.read.schema(schemas.BINLOG_ENTRIES).parquet(entries_path)
    position = read_or_none(spark, f"{out}/position")
    start = -1 if position is None else position.select(F.coalesce(F.max("entry_id"), F.lit(-1))).first()[0]
    entries = entries.where(F.col("entry_id") > start)
    known = _newest(spark, out, start)
    if known is not None:
        known = known.join(row_changes(entries, database).select("table_name", "id").distinct(), ["table_name", "id"], "left_semi")
    (replayed_rows(entries, known, database).write.mode("overwrite").partitionBy("table_name")
     .parquet(f"{out}/tables/after_entry={start}"))
    unkeyed_changes(entries, database).write.mode("overwrite").parquet(f"{out}/rejects/after_entry={start}")
    reached = entries.agg(F.max(F.struct("entry_id", "log_file", "log_pos")).alias("p")).select("p.*")
    reached.where(F.col("entry_id").isNotNull()).write.mode("append").parquet(f"{out}/position")


def _newest(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """Existing rows of all tables, as they were before the run that starts after entry ``before``."""
    rows = read_or_none(spark, f"{out}/tables", ROWS)
    if rows is None:
        return None
    if before is not None:
        rows = rows.where(F.col("after_entry") < before)
    newest = F.max_by(F.struct("row_values", "changed_at"), "after_entry").alias("r")
    return rows.groupBy("table_name", "id").agg(newest).select("table_name", "id", "r.*").where("row_values IS NOT NULL")


def read_mirror(spark: SparkSession, out: str, table: str | None = None) -> DataFrame:
    """The rows of one table of the copy, or of all: ``table_name``, ``id``, ``row_values``, ``changed_at``."""
    rows = _newest(spark, out)
    return rows if table is None else rows.where(F.col("table_name") == table)
