"""Batch jobs: read input locations with explicit schemas, write result tables.

Every job is safe to rerun: keyed tables are upserted (or their touched date
partitions recomputed) rather than appended to, and quarantine folders are
overwritten with the rejects of the current input.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.operators import activity, alerts, changes, documents, employees, logs, orders, sales, users
from shoppulse.sinks.tables import read_or_none, upsert_partitions


def _read(spark: SparkSession, path: str, schema):
    return spark.read.schema(schema).parquet(path)


def collect_app_logs(spark: SparkSession, logs_path: str, out: str) -> None:
    """Archive every raw line, route logs into ``topics/topic=NAME``, quarantine the rest."""
    raw = _read(spark, logs_path, schemas.APP_LOGS)
    raw.write.mode("overwrite").parquet(f"{out}/archive")
    archived = _read(spark, f"{out}/archive", schemas.APP_LOGS)
    (logs.route_logs(archived).write.mode("overwrite").partitionBy("topic").parquet(f"{out}/topics"))
    logs.log_rejects(archived).write.mode("overwrite").parquet(f"{out}/rejects")


def daily_active_devices(spark: SparkSession, logs_path: str, table: str, rejects: str) -> None:
    """Upsert the day's first start of each device into the ``log_date``-partitioned table."""
    starts = logs.parse_startups(_read(spark, logs_path, schemas.APP_LOGS))
    activity.startup_rejects(starts).write.mode("overwrite").parquet(rejects)
    upsert_partitions(spark, table, activity.first_startups(starts), ["log_date", "mid"], ["ts", "log_id"],
                      "log_date", keep="min")


def hourly_order_value(spark: SparkSession, order_msgs_path: str, table: str, rejects: str) -> None:
    """Totals keyed by (create_date, create_hour); the dates present are recomputed whole."""
    parsed = orders.parse_orders(_read(spark, order_msgs_path, schemas.TOPIC_MESSAGES))
    orders.order_rejects(parsed).write.mode("overwrite").parquet(rejects)
    totals = orders.hourly_order_value(parsed)
    (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("create_date").parquet(table))


def user_dimension(spark: SparkSession, user_msgs_path: str, table: str, rejects: str,
                   buckets: int = 16) -> None:
    """Upsert whole user rows by id, last write wins; quarantine messages without an id."""
    parsed = orders.parse_users(_read(spark, user_msgs_path, schemas.TOPIC_MESSAGES))
    users.user_rejects(parsed).write.mode("overwrite").parquet(rejects)
    usable = parsed.where(users.usable_user(parsed)).withColumn("id_bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
    upsert_partitions(spark, table, usable, ["id"], ["arrived_at", "topic_partition", "topic_offset"],
                      "id_bucket", keep="max")


def shared_device_alerts(spark: SparkSession, logs_path: str, table: str) -> None:
    """Write alerts into per-day partitions by ``alert_date``; a rewritten aid replaces the old one."""
    usable = alerts.usable_action_logs(logs.parse_action_logs(_read(spark, logs_path, schemas.APP_LOGS)))
    upsert_partitions(spark, table, alerts.shared_device_alerts(usable), ["aid"], [], "alert_date", keep="max")


def sale_detail(spark: SparkSession, order_msgs_path: str, line_msgs_path: str, user_msgs_path: str,
                table: str) -> None:
    """Write sale rows into per-day partitions by ``dt``, keyed by ``order_detail_id``."""
    o = orders.parse_orders(_read(spark, order_msgs_path, schemas.TOPIC_MESSAGES))
    ln = orders.parse_order_lines(_read(spark, line_msgs_path, schemas.TOPIC_MESSAGES))
    u = users.latest_users(orders.parse_users(_read(spark, user_msgs_path, schemas.TOPIC_MESSAGES)))
    rows = sales.sale_detail(ln, o, u)
    upsert_partitions(spark, table, rows, ["order_detail_id"], [], "dt", keep="max", moving=True)


def capture_db_changes(spark: SparkSession, entries_path: str, out: str, position: str,
                       order_inserts_only: bool = False) -> None:
    """Send the messages of entries after the recorded log position, per topic in log order.

    Messages land in a folder named after the position the run started from,
    written whole (overwrite), and the new position (last ``entry_id`` with its
    log file and offset) is recorded only afterwards. A run that fails in
    between is rerun from the same position into the same folder, so nothing is
    sent twice or lost.
    """
    entries = _read(spark, entries_path, schemas.BINLOG_ENTRIES)
    done = read_or_none(spark, position)
    start = done.select(F.max("entry_id")).first()[0] if done is not None else None
    if start is not None:
        entries = entries.where(F.col("entry_id") > start)
    rules = changes.ORDER_INSERTS_ONLY if order_inserts_only else changes.CHANGE_RULES
    messages = changes.flatten_changes(changes.route_changes(entries, rules))
    (messages.repartitionByRange("topic", "entry_id").sortWithinPartitions("topic", "entry_id", "row_index")
     .write.mode("overwrite").partitionBy("topic").parquet(f"{out}/after_entry={start if start is not None else -1}"))
    reached = entries.agg(F.max(F.struct("entry_id", "log_file", "log_pos")).alias("p")).select("p.*")
    reached.where(F.col("entry_id").isNotNull()).write.mode("append").parquet(position)


def employee_requests(spark: SparkSession, employees_path: str, ops_path: str, out: str, rejects: str) -> None:
    emp = _read(spark, employees_path, schemas.EMPLOYEES)
    ops = _read(spark, ops_path, schemas.EMPLOYEE_OPS)
    employees.validate_requests(ops).where(F.col("verdict") != "ok").write.mode("overwrite").parquet(rejects)
    employees.apply_requests(emp, ops).write.mode("overwrite").parquet(out)


def emp_doc_bulk_write(spark: SparkSession, docs_path: str, ops_path: str, out: str) -> None:
    docs = _read(spark, docs_path, schemas.EMP_DOCS)
    ops = _read(spark, ops_path, schemas.EMP_DOC_OPS)
    documents.apply_bulk(docs, ops).write.mode("overwrite").parquet(out)
