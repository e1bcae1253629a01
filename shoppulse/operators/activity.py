"""Daily active devices and the counts drawn from them.

The fact table ``daily_active_devices`` keeps one row per local day and device:
the day's first app start. Aggregating with ``min`` over a struct led by
``(ts, log_id)`` picks that row with a map-side partial aggregate, so a device
that floods the log (a shared in-store device) is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.time import date_text, day_number

DAU_COLUMNS = ["log_date", "mid", "log_hour", "ts", "log_id", "uid", "is_new", "ar", "ba", "ch", "md",
               "os", "vc", "entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"]


def usable_startup(startups: DataFrame):
    mid = F.col("mid")
    return mid.isNotNull() & (mid != "") & F.col("ts").isNotNull() & F.col("log_date").isNotNull()


def startup_rejects(startups: DataFrame) -> DataFrame:
    """Start-up logs that cannot be keyed: null or empty ``mid``, or unusable ``ts``."""
    reason = (F.when(F.col("mid").isNull() | (F.col("mid") == ""), "no_mid")
              .otherwise("no_ts"))
    return startups.where(~usable_startup(startups)).withColumn("reason", reason)


def first_startups(startups: DataFrame) -> DataFrame:
    """First start-up of each device on each local day (smallest ts, then log_id)."""
    rest = [c for c in DAU_COLUMNS if c not in ("log_date", "mid", "ts", "log_id")]
    # Unusable rows fall into groups whose minimum is null; filtering on the
    # aggregate keeps the parse above from being re-run inside a pushed filter.
    first = F.min(F.when(usable_startup(startups), F.struct("ts", "log_id", *rest))).alias("f")
    return (startups.groupBy("log_date", "mid").agg(first)
            .where(F.col("f").isNotNull())
            .select("log_date", "mid", *[F.col("f")[c].alias(c) for c in DAU_COLUMNS[2:]]))


def dau_by_date(daily_active: DataFrame) -> DataFrame:
    return daily_active.groupBy("log_date").agg(F.count(F.lit(1)).alias("devices"))


def dau_by_hour(daily_active: DataFrame) -> DataFrame:
    return daily_active.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("devices"))


def dau_by_channel(daily_active: DataFrame) -> DataFrame:
    return daily_active.groupBy("log_date", "ch").agg(F.count(F.lit(1)).alias("devices"))


def first_dates(daily_active: DataFrame) -> DataFrame:
    """Each device's first active date, by the calendar (far-off years don't sort as text)."""
    return daily_active.groupBy("mid").agg(F.min_by("log_date", day_number("log_date")).alias("first_date"))


def new_devices_by_date(daily_active: DataFrame) -> DataFrame:
    return (first_dates(daily_active).groupBy(F.col("first_date").alias("log_date"))
            .agg(F.count(F.lit(1)).alias("new_devices")))


def new_devices_on_date(daily_active: DataFrame, day: str) -> DataFrame:
    """Devices active on ``day`` and on no earlier day (the ``is_new`` flag is ignored)."""
    return (first_dates(daily_active.where(day_number("log_date") <= day_number(F.lit(day))))
            .where(F.col("first_date") == day).select("mid"))


def known_devices_before(daily_active: DataFrame, day: str) -> DataFrame:
    return daily_active.where(day_number("log_date") < day_number(F.lit(day))).select("mid").distinct()


def device_next_day_retention(daily_active: DataFrame) -> DataFrame:
    """Of the devices first seen on a date, how many are active the next day.

    One shuffle by device computes each device's first date and whether the day
    after it is present; the per-date totals are then a tiny aggregate.
    """
    by_device = Window.partitionBy("mid")
    days = daily_active.select("mid", day_number("log_date").alias("d"))
    flagged = (days.withColumn("first", F.min("d").over(by_device))
               .groupBy("mid", "first")
               .agg(F.max(F.col("d") == F.col("first") + 1).alias("back")))
    return (flagged.groupBy(date_text("first").alias("log_date"))
            .agg(F.count(F.lit(1)).alias("new_devices"),
                 F.count_if("back").alias("retained"))
            .withColumn("retention", F.col("retained") / F.col("new_devices")))


def approx_daily_active_devices(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per date (relative std. error ``rsd``)."""
    return (startups.where(usable_startup(startups)).groupBy("log_date")
            .agg(F.approx_count_distinct("mid", rsd).cast("double").alias("devices_est")))


def drop_seen_devices(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows whose (log_date, mid) is not recorded yet."""
    return batch.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def extend_seen_devices(seen: DataFrame, batch: DataFrame) -> DataFrame:
    """Each day's set of seen devices, grown by a batch's devices."""
    return seen.select("log_date", "mid").unionByName(batch.select("log_date", "mid")).distinct()
