"""Which install channel an order is owed to: that of its buyer's last app activity before it.

No order is paired with all logs of its buyer. Logs and orders share one timeline, cut into
slots of bounded size. The last log is either in the order's own slot, or it is the last one
of an earlier slot, and for that one summary per slot is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.functions.json import decoded, json_int, object_keys, parsed_once
from shoppulse.functions.time import datetime_text_ms, slot_of
from shoppulse.operators.orders import first_accepted
from shoppulse.session import pin

SLOT_MS = 10 * 60_000
_VISIT = "struct<ts:bigint,log_id:bigint,ch:string>"


def visits_by_time(logs: DataFrame) -> DataFrame:
    """The last log of each user in each millisecond: ``user_id``, ``ts`` and ``visit``."""
    j = F.col("j")
    named = parsed_once(logs.where(object_keys("body").isNotNull())
                        .select("log_id", decoded("body", schemas.COMMON_BODY).alias("j"))
                        .select("log_id", json_int(j["common"]["uid"]).cast("string").alias("user_id"),
                                json_int(j["ts"]).alias("ts"), j["common"]["ch"].alias("ch")))
    return (named.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_id", "ts").agg(F.max(F.struct("ts", "log_id", "ch")).alias("visit")))


def order_value_by_last_visit(logs: DataFrame, orders: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Orders and their value per creation date and channel of the buyer's last log at or before the order.

    Orders without such a log, and those whose log names no channel, have a null channel.
    """
    placed = first_accepted(orders).select(
        "order_id", "user_id", "create_date", "total_amount", datetime_text_ms("create_time", offset_hours).alias("ts"))
    seen = visits_by_time(logs).withColumns({"order_id": F.lit(None).cast("string"), "create_date": F.lit(None).cast("string"),
                                             "total_amount": F.lit(None).cast("decimal(16,2)")})
    events = pin(seen.unionByName(placed.withColumn("visit", F.lit(None).cast(_VISIT))).withColumn("slot", slot_of("ts", SLOT_MS)))
    # A range up to the current time takes in the log of the same millisecond.
    own = Window.partitionBy("user_id", "slot").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    credited = events.withColumn("own", F.max("visit").over(own)).where("order_id IS NOT NULL")
    earlier = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = (events.where("user_id IS NOT NULL AND slot IS NOT NULL").groupBy("user_id", "slot").agg(F.max("visit").alias("last"))
              .select("user_id", "slot", F.max("last").over(earlier).alias("before")))
    return (credited.join(before, ["user_id", "slot"], "left")
            .groupBy("create_date", F.coalesce("own", "before")["ch"].alias("ch"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(18,2)").alias("gmv")))
