"""The whole shop in one job: from raw app logs and database changes to daily totals.

Every step reads the tables that the steps before it stored below one output folder:

    logs/archive, logs/topics, logs/rejects       raw logs, routed logs, logs without a topic
    changes                                       order, order line and user messages, by topic
    daily_active, order_value, alerts, sales      result tables, partitioned by day
    rejects/startups, rejects/orders, rejects/users   what the tables leave out, with reasons
    totals                                        the dashboard totals of every day

A rerun over the same input writes the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.operators import activity, alerts, changes, logs, orders, sales, users
from shoppulse.plans import jobs
from shoppulse.session import pin

CHANGES = "entry_id bigint, row_index int, executed_at timestamp, value string, topic string"
ROUTED = "log_id bigint, received_at timestamp, value string, topic string"


def _write(rows: DataFrame, path: str, day: str | None = None) -> DataFrame:
    """Replace a table and return it as stored."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(day) if day else writer).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_shop(spark: SparkSession, logs_path: str, entries_path: str, out: str) -> None:
    """Build all tables below ``out`` from the app logs and the database's change log."""
    jobs.collect_app_logs(spark, logs_path, f"{out}/logs")
    entries = spark.read.schema(schemas.BINLOG_ENTRIES).parquet(entries_path)
    captured = changes.capture_db_changes(entries)
    captured.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("topic").parquet(f"{out}/changes")

    # Parsed rows that several tables are made from are stored, so that no message is parsed twice.
    starts = pin(_startups(spark, out))
    daily = _write(activity.first_startups(starts), f"{out}/daily_active", "log_date")
    _write(activity.startup_rejects(starts), f"{out}/rejects/startups")
    actions = pin(alerts.usable_action_logs(logs.parse_action_logs(_routed(spark, out, "ACTIONS_LOG"))))
    raised = _write(alerts.shared_device_alerts(actions), f"{out}/alerts", "alert_date")

    parsed = pin(orders.parse_orders(_messages(spark, out, "ORDER_INFO")))
    buyers = pin(orders.parse_users(_messages(spark, out, "USER_INFO")))
    value = _write(orders.hourly_order_value(parsed), f"{out}/order_value", "create_date")
    sold = _write(sales.sale_detail(orders.parse_order_lines(_messages(spark, out, "ORDER_DETAIL")), parsed,
                                    users.latest_users(buyers)), f"{out}/sales", "dt")
    _write(orders.order_rejects(parsed), f"{out}/rejects/orders")
    _write(users.user_rejects(buyers), f"{out}/rejects/users")
    _write(daily_totals(daily, raised, value, sold), f"{out}/totals")


def _routed(spark: SparkSession, out: str, topic: str) -> DataFrame:
    """One log topic, as the parsers of raw logs take it."""
    routed = spark.read.schema(ROUTED).parquet(f"{out}/logs/topics")
    return routed.where(F.col("topic") == topic).select("log_id", "received_at", F.col("value").alias("body"))


def _startups(spark: SparkSession, out: str) -> DataFrame:
    return logs.parse_startups(_routed(spark, out, "STARTUP_LOG"))


def _messages(spark: SparkSession, out: str, topic: str) -> DataFrame:
    """One change topic; the place in the change log stands for partition and offset."""
    captured = spark.read.schema(CHANGES).parquet(f"{out}/changes").where(F.col("topic") == topic)
    return captured.select(F.col("entry_id").alias("topic_partition"), F.col("row_index").cast("bigint").alias("topic_offset"),
                           F.col("executed_at").alias("arrived_at"), "value")


def daily_totals(daily: DataFrame, raised: DataFrame, value: DataFrame, sold: DataFrame) -> DataFrame:
    """One row per day on which any of the four tables has rows; the order amount is null without orders."""
    n = F.count(F.lit(1))
    counts = {
        "active_devices": daily.groupBy(F.col("log_date").alias("date")).agg(n.alias("n")),
        "new_devices": activity.new_devices_by_date(daily).toDF("date", "n"),
        "alerts": raised.groupBy(F.col("alert_date").alias("date")).agg(n.alias("n")),
        "order_amount": value.groupBy(F.col("create_date").alias("date")).agg(F.sum("gmv").alias("n")),
        "sale_rows": sold.groupBy(F.col("dt").alias("date")).agg(n.alias("n")),
    }
    # A few rows a day from each table: stacked, then summed per date.
    stacked = reduce(DataFrame.unionByName, [
        rows.select("date", F.lit(name).alias("figure"), F.col("n").cast("decimal(18,2)").alias("n")) for name, rows in counts.items()])
    of = lambda name: F.sum(F.when(F.col("figure") == name, F.col("n")))
    return stacked.groupBy("date").agg(*[
        of(name).cast("decimal(18,2)").alias(name) if name == "order_amount"
        else F.coalesce(of(name), F.lit(0)).cast("bigint").alias(name) for name in counts])


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/totals").select(
        "date", "active_devices", "new_devices", "alerts", "order_amount", "sale_rows")
