"""Change topics: names, envelope readers and consumer-offset resumption."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.sources.tables import read_table

# Topic names of the three change streams and the tables that hold their messages.
TOPIC_TABLES = {
    "ORDER_INFO": "order_msgs",
    "ORDER_DETAIL": "order_line_msgs",
    "USER_INFO": "user_msgs",
}


def read_topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Messages of one topic with a ``topic`` column added."""
    return read_table(spark, base_dir, TOPIC_TABLES[topic]).withColumn("topic", F.lit(topic))


def read_topics(spark: SparkSession, base_dir: str, topics=tuple(TOPIC_TABLES)) -> DataFrame:
    """Union of several topics, envelope columns only."""
    frames = [read_topic(spark, base_dir, t).select(
        "topic", "topic_partition", "topic_offset", "arrived_at", "value") for t in topics]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def from_offsets(messages: DataFrame, offsets: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Messages a consumer group reads on restart.

    Each partition starts at the group's stored ``until_offset``; a partition the
    group never committed is read from its first message. ``offsets`` holds one
    row per (group, topic, partition), so it grows with partitions, not with data,
    and is broadcast.
    """
    stored = (offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
              .select("topic_partition", "until_offset")
              .dropDuplicates(["topic_partition"]))
    joined = messages.join(F.broadcast(stored), "topic_partition", "left")
    return (joined.where(F.col("until_offset").isNull() | (F.col("topic_offset") >= F.col("until_offset")))
            .drop("until_offset"))


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """Subscribe to Kafka topics and return the envelope with the value as text.

    Needs the Kafka connector on the classpath. ``starting`` is ``earliest``,
    ``latest`` or the JSON of :func:`starting_offsets_json`.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting).load())
    return raw.select("topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                      F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("value"))


def starting_offsets_json(offsets: DataFrame, group_id: str, partitions: dict[str, int]) -> str:
    """Kafka ``startingOffsets`` JSON: a start for every partition of the topics in ``partitions``.

    ``partitions`` tells how many each topic has; Kafka readers want all of them named. Those
    without a stored offset start from the earliest message (-2). One row per (topic,
    partition) is collected.
    """
    stored = (offsets.where(F.col("group_id") == group_id).groupBy("topic", "topic_partition")
              .agg(F.max("until_offset").alias("until_offset")).collect())
    by_topic = {topic: {str(i): -2 for i in range(n)} for topic, n in partitions.items()}
    for row in stored:
        if row["topic"] in by_topic:
            by_topic[row["topic"]][str(row["topic_partition"])] = int(row["until_offset"])
    return json.dumps(by_topic)


def write_kafka(messages: DataFrame, servers: str, checkpoint: str):
    """Stream ``topic`` / ``value`` rows to Kafka without a key (needs the connector)."""
    return (messages.select("topic", F.col("value").cast("string").alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint).start())
