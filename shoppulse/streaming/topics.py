"""Streaming jobs over the change topics and binlog entries."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse import schemas
from shoppulse.operators import changes, orders, users
from shoppulse.session import pin
from shoppulse.sinks.snapshots import StreamTable, append_batch, current_rows
from shoppulse.sinks.tables import read_or_none, write_batch
from shoppulse.sources.topics import from_offsets
from shoppulse.streaming.common import read_stream, run_of, start_batches

USER_BUCKETS = 16
USER_DIMENSION = StreamTable(
    ", ".join(["id string, arrived_at timestamp, topic_partition int, topic_offset bigint",
               *[f"{c} string" for c in schemas.USER_FIELDS if c != "id"], "id_bucket int"]),
    keys=("id",), order=("arrived_at", "topic_partition", "topic_offset"), keep="max", partition_by="id_bucket")


# --- raw ingest ----------------------------------------------------------------------------

def resumable_order_ingest(spark: SparkSession, topic_path: str, table: str, checkpoint: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Copy the order topic into a table, exactly once across stops and restarts.

    The file sink records each batch in its own log only after the files are
    written, and progress is committed after that, so a replayed batch is
    recognised and skipped.
    """
    source = read_stream(spark, topic_path, schemas.TOPIC_MESSAGES, max_files_per_trigger)
    writer = (source.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(schemas.TOPIC_MESSAGES).parquet(table)


# --- change capture --------------------------------------------------------------------------

CHANGE_SCHEMA = "entry_id bigint, row_index int, executed_at timestamp, value string, topic string, batch_id bigint"


def capture_db_changes_stream(spark: SparkSession, entries_path: str, out: str, checkpoint: str,
                              trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Change capture over arriving entries, each topic appended to its own folders in log order.

    A re-fetched batch repeats entries under their old ids. Copies are dropped within
    a batch and against the earlier batches, of which only files that hold the same
    range of ids are read. No entry is too late, however old its commit time is.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = changes.capture_db_changes(batch)
        written = read_or_none(spark, out, CHANGE_SCHEMA)
        if written is not None:
            span = batch.agg(F.min("entry_id").alias("low"), F.max("entry_id").alias("high")).first()
            known = written.where((F.col("batch_id") < batch_id) & F.col("entry_id").between(span["low"], span["high"]))
            messages = messages.join(known.select("entry_id", "row_index"), ["entry_id", "row_index"], "left_anti")
        in_order = messages.repartitionByRange("topic", "entry_id").sortWithinPartitions("topic", "entry_id", "row_index")
        write_batch(in_order, out, batch_id, ["topic"])

    source = read_stream(spark, entries_path, schemas.BINLOG_ENTRIES, max_files_per_trigger)
    return start_batches(source, handle, checkpoint, trigger, "capture_db_changes")


def read_changes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(out).select("entry_id", "row_index", "topic", "executed_at", "value")


# --- user dimension --------------------------------------------------------------------------

def user_dimension_stream(spark: SparkSession, topic_path: str, table: str, versions: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None,
                          buckets: int = USER_BUCKETS):
    """Keep the user dimension current; keep every version for as-of lookups.

    Each batch appends its versions (all of them to ``versions``, the latest
    per id to ``table``); the dimension is the whole row with the greatest
    (arrived_at, partition, offset) per id over all batches, so a version read
    after a newer one never replaces it. A batch costs its own rows, not a
    rewrite of the dimension.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed, own = orders.parse_users(batch), f"{versions}/run={run_of(batch)}"
        write_batch(parsed, own, batch_id)
        stored = spark.read.schema(parsed.schema).parquet(f"{own}/batch_id={batch_id}")
        usable = stored.where(users.usable_user(stored))
        bucketed = usable.withColumn("id_bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
        append_batch(batch, USER_DIMENSION.winners(bucketed), USER_DIMENSION, table, batch_id)

    source = read_stream(spark, topic_path, schemas.TOPIC_MESSAGES, max_files_per_trigger)
    return start_batches(source, handle, checkpoint, trigger, "user_dimension")


def read_user_dimension(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, USER_DIMENSION, table).select(*users.DIMENSION_COLUMNS)


# --- hourly order value with stored offsets ------------------------------------------------------

COMMIT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("create_date", T.StringType()),
    T.StructField("create_hour", T.StringType()), T.StructField("gmv", T.DecimalType(16, 2)),
    T.StructField("topic_partition", T.IntegerType()), T.StructField("until_offset", T.LongType()),
    T.StructField("run", T.StringType()), T.StructField("batch_id", T.LongType())])


def hourly_order_value_stream(spark: SparkSession, topic_path: str, offsets_path: str, out: str,
                              checkpoint: str, group: str = "gmv_app", topic: str = "ORDER_INFO",
                              rejects: str | None = None, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None):
    """Hourly order value totals with exactly-once commits of totals and offsets.

    Each partition is read from the group's stored offset (from its first
    message when none is stored). A batch's hourly sums and the new offsets are
    written as one folder per run and batch, so both commit together; a failed
    commit fails the query and the batch is replayed into the same folder,
    never counted twice. Totals are the sum over committed batches; the stored
    offset of a partition is the largest committed one.

    A new checkpoint on the same output goes on from the offsets committed there,
    as partitions are read in offset order. The checkpoint it replaces must not be
    used again.
    """
    @cache
    def starts(run: str) -> DataFrame:
        """Where this run's partitions start: behind the group's offset and all that earlier runs committed."""
        columns = ["group_id", "topic", "topic_partition", "until_offset"]
        known = spark.read.schema(schemas.CONSUMER_OFFSETS).parquet(offsets_path).select(columns)
        commits = read_or_none(spark, out, COMMIT_SCHEMA)
        if commits is not None:
            known = known.unionByName(_offsets(commits.where(F.col("run") != run), group, topic))
        return pin(known.groupBy(columns[:3]).agg(F.max("until_offset").alias("until_offset")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = run_of(batch)
        wanted = from_offsets(batch, starts(run), group, topic).persist()
        parsed = orders.parse_orders(wanted)
        sums = orders.hourly_order_value(parsed).select(
            F.lit("gmv").alias("kind"), "create_date", "create_hour", "gmv",
            F.lit(None).cast("int").alias("topic_partition"), F.lit(None).cast("bigint").alias("until_offset"))
        progress = wanted.groupBy("topic_partition").agg((F.max("topic_offset") + 1).alias("until_offset")).select(
            F.lit("offset").alias("kind"), F.lit(None).cast("string").alias("create_date"),
            F.lit(None).cast("string").alias("create_hour"), F.lit(None).cast("decimal(16,2)").alias("gmv"),
            "topic_partition", "until_offset")
        write_batch(sums.unionByName(progress), f"{out}/run={run}", batch_id)
        if rejects:
            write_batch(orders.order_rejects(parsed), f"{rejects}/run={run}", batch_id)
        wanted.unpersist()

    source = read_stream(spark, topic_path, schemas.TOPIC_MESSAGES, max_files_per_trigger)
    return start_batches(source, handle, checkpoint, trigger, "hourly_order_value")


def read_hourly_totals(spark: SparkSession, out: str) -> DataFrame:
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(out)
    return (commits.where(F.col("kind") == "gmv").groupBy("create_date", "create_hour")
            .agg(F.sum("gmv").cast("decimal(16,2)").alias("gmv")))


def read_committed_offsets(spark: SparkSession, out: str, group: str = "gmv_app",
                           topic: str = "ORDER_INFO") -> DataFrame:
    return _offsets(spark.read.schema(COMMIT_SCHEMA).parquet(out), group, topic)


def _offsets(commits: DataFrame, group: str, topic: str) -> DataFrame:
    return (commits.where(F.col("kind") == "offset").groupBy("topic_partition")
            .agg(F.max("until_offset").alias("until_offset"))
            .select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "topic_partition",
                    "until_offset"))
