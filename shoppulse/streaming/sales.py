"""Sale rows built while orders, order lines and user versions arrive."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse import schemas
from shoppulse.operators import orders, sales
from shoppulse.operators.users import usable_user
from shoppulse.session import pin
from shoppulse.sinks.snapshots import StreamTable, append_batch, current_rows
from shoppulse.sinks.tables import read_or_none, write_batch
from shoppulse.streaming.common import read_stream, run_of, start_batches

PAIR_ORDER = ["l_at", "l_tp", "l_to", "o_at", "o_tp", "o_to"]
PAIR_VALUES = ["order_id", "sku_id", "sku_name", "sku_price", "order_status", "create_time", "user_id", "dt"]
# Arrival times may step back this much within a partition.
STEP_BACK_SECONDS = 60
USER_BUCKETS = 16
_KINDS = {"l_at": "timestamp", "o_at": "timestamp", "l_tp": "int", "o_tp": "int", "l_to": "bigint", "o_to": "bigint",
          "sku_price": "double", "user_age": "int", "age": "bigint"}
SALE_DETAIL = StreamTable(
    ", ".join(f"{c} {_KINDS.get(c, 'string')}" for c in (*PAIR_ORDER, *sales.SALE_COLUMNS, "age")),
    keys=("order_detail_id",), order=(*PAIR_ORDER, "age"), keep="min", partition_by="dt")
_PROGRESS = "source string, topic_partition int, reached timestamp"


def _version_columns(parsed: DataFrame) -> DataFrame:
    """What an enrichment reads of a user version."""
    return parsed.where(usable_user(parsed)).select(
        "id", "arrived_at", "topic_partition", "topic_offset", "gender", "user_level", "birthday",
        F.pmod(F.xxhash64("id"), F.lit(USER_BUCKETS)).cast("int").alias("id_bucket"))


class _Carried:
    """What one batch hands to the next: tables that each batch writes whole, in two places by turns.

    A batch reads the place that the batch before wrote and replaces the other, so it can be
    repeated, and the store never holds more than two batches' worth.
    """

    def __init__(self, spark: SparkSession, store: str, batch_id: int):
        self._spark, self._store, self._batch = spark, store, batch_id

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        rows = read_or_none(self._spark, f"{self._store}/{name}/place={(self._batch - 1) % 2}", schema) if self._batch else None
        return self._spark.createDataFrame([], schema) if rows is None else rows

    def write(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self._store}/{name}/place={self._batch % 2}")


def _marks(progress: DataFrame, partitions: dict[str, int]) -> dict[str, datetime]:
    """Per topic, the time that all its partitions have reached; nothing is older that is still to come.

    A topic that hasn't sent from all partitions yet has reached no time.
    """
    reached = progress.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.min("reached").alias("mark")).collect()
    slack = timedelta(seconds=STEP_BACK_SECONDS)
    return {r["source"]: r["mark"] - slack for r in reached if r["n"] >= partitions[r["source"]]}


def _since(rows: DataFrame, at: str, mark: datetime | None, seconds: int = 0) -> DataFrame:
    """Rows that messages yet to come can still concern."""
    return rows if mark is None else rows.where(F.col(at) >= F.lit(mark - timedelta(seconds=seconds)))


def sale_detail_stream(spark: SparkSession, orders_path: str, lines_path: str, users_path: str, table: str, store: str,
                       checkpoint: str, partitions: dict[str, int], trigger: dict | None = None,
                       max_files_per_trigger: int | None = None, max_gap_seconds: int = sales.MAX_GAP_SECONDS):
    """Join orders and lines that arrive within 180 s of each other, with the buyer as known at that time.

    Orders and lines wait in ``store`` until every partition of the other topic has passed
    their time by ``max_gap_seconds``. So the store stays as small as the slowest partition
    allows, and a partition that trails the others loses no sale. ``partitions`` tells how many
    there are in ``orders``, ``lines`` and ``users``.

    The buyer's version is the newest that had arrived by the later of the two messages. If it
    is read after the sale, the row is written again; a version that arrived later never
    changes it. Sales wait in the store for as long as that can happen. Each batch appends its
    rows as a folder of its own in ``dt`` partitions; :func:`read_sale_detail` takes the
    current row per ``order_detail_id``.
    """
    band = F.expr(f"INTERVAL {max_gap_seconds} SECONDS")

    def join(lines: DataFrame, orders_: DataFrame) -> DataFrame:
        return lines.join(orders_, (F.col("order_id") == F.col("o_id"))
                          & F.col("l_at").between(F.col("o_at") - band, F.col("o_at") + band))

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = f"{store}/run={run_of(batch)}"
        carried = _Carried(spark, own, batch_id)
        part = lambda source: batch.where(F.col("source") == source).drop("source")
        new_orders = pin(sales.sale_orders(orders.parse_orders(part("orders"))))
        new_lines = pin(sales.sale_lines(orders.parse_order_lines(part("lines"))))
        versions = _version_columns(orders.parse_users(part("users")))
        write_batch(versions, f"{own}/users", batch_id, ["id_bucket"])
        known = spark.read.schema(T.StructType([*versions.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{own}/users")
        new_versions = known.where(F.col("batch_id") == batch_id)

        old_orders, old_lines = carried.read("orders", new_orders.schema), carried.read("lines", new_lines.schema)
        pairs = join(new_lines, new_orders.unionByName(old_orders)).unionByName(join(old_lines, new_orders))
        best = pin(pairs.groupBy("order_detail_id").agg(F.min(F.struct(*PAIR_ORDER, *PAIR_VALUES)).alias("b"))
                   .select("order_detail_id", "b.*").withColumn("as_of", F.greatest("l_at", "o_at")))
        sold = carried.read("sales", best.schema)
        concerned = sold.join(new_versions.select(F.col("id").alias("user_id"), F.col("arrived_at").alias("as_of_"))
                              .groupBy("user_id").agg(F.min("as_of_").alias("as_of_")), "user_id")
        again = concerned.where(F.col("as_of") >= F.col("as_of_")).select(best.columns)
        rows = sales.enrich_at_arrival(best.unionByName(again), known.where(F.col("batch_id") <= batch_id))
        append_batch(batch, rows.select(*PAIR_ORDER, *sales.SALE_COLUMNS, F.lit(-batch_id).cast("bigint").alias("age")),
                     SALE_DETAIL, table, batch_id)

        fresh = batch.groupBy("source", "topic_partition").agg(F.max("arrived_at").alias("reached"))
        progress = pin(carried.read("progress", _PROGRESS).unionByName(fresh).groupBy("source", "topic_partition")
                       .agg(F.max("reached").alias("reached")))
        marks = _marks(progress, partitions)
        carried.write("progress", progress)
        carried.write("orders", _since(old_orders.unionByName(new_orders), "o_at", marks.get("lines"), max_gap_seconds))
        carried.write("lines", _since(old_lines.unionByName(new_lines), "l_at", marks.get("orders"), max_gap_seconds))
        carried.write("sales", _since(sold.unionByName(best), "as_of", marks.get("users")))

    paths = {"orders": orders_path, "lines": lines_path, "users": users_path}
    sources = [read_stream(spark, path, schemas.TOPIC_MESSAGES, max_files_per_trigger).withColumn("source", F.lit(name))
               for name, path in paths.items()]
    return start_batches(sources[0].unionByName(sources[1]).unionByName(sources[2]), handle, checkpoint, trigger, "sale_detail")


def read_sale_detail(spark: SparkSession, table: str) -> DataFrame:
    """One row per order line: its earliest pair of messages, as last written."""
    return current_rows(spark, SALE_DETAIL, table).select(*sales.SALE_COLUMNS)
