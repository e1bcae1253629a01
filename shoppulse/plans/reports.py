"""Dashboard reports over the daily active device and hourly order value tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.time import previous_day
from shoppulse.operators.activity import new_devices_on_date

VALUE_TYPE = "decimal(20,2)"


def realtime_total(daily_active: DataFrame, hourly_gmv: DataFrame, day: str) -> DataFrame:
    """Three rows: devices active on ``day``, devices new on ``day``, order amount.

    Counts are 0 on an empty day; the amount is null when there are no orders.
    """
    def row(df, pos, key, name):
        return df.select(F.lit(pos).cast("int").alias("pos"), F.lit(key).alias("id"), F.lit(name).alias("name"),
                         F.col("v").cast(VALUE_TYPE).alias("value"))

    dau = daily_active.where(F.col("log_date") == day).agg(F.count(F.lit(1)).alias("v"))
    new = new_devices_on_date(daily_active, day).agg(F.count(F.lit(1)).alias("v"))
    amount = hourly_gmv.where(F.col("create_date") == day).agg(F.sum("gmv").alias("v"))
    return (row(dau, 1, "dau", "Daily active devices")
            .unionByName(row(new, 2, "new_mid", "New devices"))
            .unionByName(row(amount, 3, "order_amount", "Order amount")))


def _two_day_maps(rows: DataFrame, date_col: str, key_col: str, value_col: str, day: str) -> DataFrame:
    prev = previous_day(day)
    today = F.col(date_col) == day

    def folded(cond):
        entries = F.collect_list(F.when(cond, F.struct(F.col(key_col), F.col(value_col))))
        return F.map_from_entries(F.array_sort(entries))

    return (rows.where(today | (F.col(date_col) == prev))
            .agg(folded(F.col(date_col) == prev).alias("yesterday"), folded(today).alias("today")))


def realtime_hours_dau(daily_active: DataFrame, day: str) -> DataFrame:
    """Hour -> active devices for ``day`` and the day before (first start's hour)."""
    hourly = (daily_active.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("devices")))
    return _two_day_maps(hourly, "log_date", "log_hour", "devices", day)


def realtime_hours_gmv(hourly_gmv: DataFrame, day: str) -> DataFrame:
    """Hour -> order value for ``day`` and the previous calendar day."""
    return _two_day_maps(hourly_gmv, "create_date", "create_hour", "gmv", day)
