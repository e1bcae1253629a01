"""Order, order-line and user messages: typing, verdicts and value totals.

Message values are JSON after-images whose leaves are all text. Every parser
reads them with an explicit all-text schema and casts afterwards, so quoted
numbers, odd layouts and junk become nulls or verdicts, never parse failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.functions.json import decoded, json_int, object_keys, parsed_once
from shoppulse.functions.numbers import amount_or_zero, is_decimal_text, number
from shoppulse.functions.time import date_of_datetime_text, hour_of_datetime_text, is_datetime_text

ENVELOPE = ["topic_partition", "topic_offset", "arrived_at"]


def parse_orders(messages: DataFrame) -> DataFrame:
    """Every order message with typed fields and a verdict.

    verdict is the first that applies: ``bad_json`` (not a JSON object),
    ``bad_time`` (create_time not laid out ``yyyy-MM-dd HH:mm:ss``), ``bad_amount``
    (total_amount present, non-empty and not a decimal number), else ``ok``.
    total_amount is rounded half up to cents, 0.00 when null, absent or empty.
    create_date/create_hour are the wall-clock text of create_time, never shifted.
    """
    v = F.col("v")
    parsed = messages.select(*ENVELOPE, object_keys("value").isNotNull().alias("is_obj"),
                             decoded("value", schemas.ORDER_VALUE).alias("v"))
    amount_text = v["total_amount"]
    verdict = (F.when(~F.col("is_obj"), "bad_json")
               .when(~is_datetime_text(v["create_time"]), "bad_time")
               .when(amount_text.isNotNull() & (amount_text != "") & ~is_decimal_text(amount_text), "bad_amount")
               .otherwise("ok"))
    return parsed_once(parsed.select(
        *ENVELOPE,
        *[F.when(F.col("is_obj"), v[c]).alias(c) for c in ("id", "user_id", "order_status", "province_id")],
        F.when(F.col("is_obj"), amount_or_zero(amount_text)).alias("total_amount"),
        F.when(F.col("is_obj"), v["create_time"]).alias("create_time"),
        date_of_datetime_text(v["create_time"]).alias("create_date"),
        hour_of_datetime_text(v["create_time"]).alias("create_hour"),
        verdict.alias("verdict"),
    ))


def accepted_orders(orders: DataFrame) -> DataFrame:
    """Orders that count toward order value (every copy, no status filter)."""
    return orders.where(F.col("verdict") == "ok")


def first_accepted(orders: DataFrame) -> DataFrame:
    """One row per order id: of several accepted messages, the one that arrived first."""
    first = F.min(F.struct("arrived_at", "topic_partition", "topic_offset", "user_id", "create_date", "create_time",
                           "total_amount")).alias("o")
    return (accepted_orders(orders).where(F.col("id") != "").groupBy(F.col("id").alias("order_id"))
            .agg(first).select("order_id", "o.*"))


def order_rejects(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("verdict") != "ok")


def hourly_order_value(orders: DataFrame) -> DataFrame:
    """Exact order value by creation date and hour (partial sums before the shuffle)."""
    return (accepted_orders(orders).groupBy("create_date", "create_hour")
            .agg(F.sum("total_amount").cast("decimal(16,2)").alias("gmv")))


def gmv_by_date(orders: DataFrame) -> DataFrame:
    return (accepted_orders(orders).groupBy("create_date")
            .agg(F.sum("total_amount").cast("decimal(18,2)").alias("gmv")))


def order_value_by_province(orders: DataFrame) -> DataFrame:
    return (accepted_orders(orders).groupBy("create_date", "province_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(18,2)").alias("gmv")))


def order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amounts per date."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (accepted_orders(orders).groupBy("create_date").agg(q.alias("q"))
            .select("create_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def order_message_duplicates(messages: DataFrame) -> DataFrame:
    """Orders whose id reached the topic in two or more messages."""
    ids = (messages.where(object_keys("value").isNotNull())
           .select("arrived_at", "value", decoded("value", schemas.ORDER_VALUE)["id"].alias("id")))
    ids = parsed_once(ids).where(F.col("id").isNotNull() & (F.col("id") != ""))
    return (ids.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 # Digests instead of whole payloads keep the distinct-count shuffle small.
                 F.count_distinct(F.sha2("value", 256)).alias("distinct_values"),
                 F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival"))
            .where(F.col("copies") >= 2))


def parse_order_lines(messages: DataFrame) -> DataFrame:
    """Typed order lines of JSON-object messages, with their arrival envelope."""
    v = F.col("v")
    return parsed_once(
        messages.where(object_keys("value").isNotNull())
        .select(*ENVELOPE, decoded("value", schemas.ORDER_LINE_VALUE).alias("v"))
        .select(*ENVELOPE, v["id"].alias("id"), v["order_id"].alias("order_id"),
                v["sku_id"].alias("sku_id"), v["sku_name"].alias("sku_name"),
                number(v["order_price"]).alias("order_price"),
                json_int(v["sku_num"], "int").alias("sku_num"),
                v["order_price"].alias("order_price_text")))


def parse_users(messages: DataFrame) -> DataFrame:
    """Typed user versions of JSON-object messages; every field kept as text."""
    v = F.col("v")
    return parsed_once(
        messages.where(object_keys("value").isNotNull())
        .select(*ENVELOPE, decoded("value", schemas.USER_VALUE).alias("v"))
        .select(*ENVELOPE, *[v[c].alias(c) for c in schemas.USER_FIELDS]))
