"""Topic audits: offset ranges, consumer lag, previews and restart reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import pin


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per topic partition: first offset, exclusive end offset, count and arrival span."""
    return (messages.groupBy("topic", "topic_partition")
            .agg(F.min("topic_offset").alias("from_offset"),
                 (F.max("topic_offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("messages"),
                 F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival")))


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """How far each consumer group is behind on each partition of the topics it reads.

    Both inputs are reduced to one row per (topic, partition) or (group, topic,
    partition) before they meet, so the join is between two small tables whose
    size grows with partitions, not with messages. The per-partition ranges are
    pinned, so the topics are scanned once.
    """
    ranges = pin(offset_ranges(messages)
                 .select("topic", "topic_partition", "from_offset", F.col("until_offset").alias("end_offset")))
    committed = (offsets.groupBy("group_id", "topic", "topic_partition")
                 .agg(F.max("until_offset").alias("committed")))
    groups = committed.select("group_id", "topic").distinct()
    candidates = (groups.join(ranges.select("topic", "topic_partition"), "topic")
                  .unionByName(committed.select("group_id", "topic", "topic_partition"))
                  .distinct())
    out = (candidates.join(committed, ["group_id", "topic", "topic_partition"], "left")
           .join(ranges, ["topic", "topic_partition"], "left"))
    lag = F.when(F.col("committed").isNotNull(), F.col("end_offset") - F.col("committed")).otherwise(
        F.col("end_offset") - F.col("from_offset"))
    return out.select("group_id", "topic", "topic_partition", "committed", "end_offset", lag.alias("lag"))


def topic_preview(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest offsets of every topic partition.

    A ``row_number() <= n`` filter lets Spark keep only the top ``n`` per
    partition key before the shuffle (window group limit).
    """
    w = Window.partitionBy("topic", "topic_partition").orderBy("topic_offset")
    return (messages.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
            .select("topic", "topic_partition", "topic_offset", "arrived_at", "value"))
