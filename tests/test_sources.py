"""Readers: stored offsets as Kafka start positions, change entries by table pattern."""

import json

from pyspark.sql import functions as F

from shoppulse.sources import files
from shoppulse.sources.tables import read_table
from shoppulse.sources.topics import from_offsets, starting_offsets_json
from tests.conftest import data_dir


def test_starting_offsets_match_stored_offsets(spark):
    base = data_dir("sf0.001")
    offsets = read_table(spark, base, "consumer_offsets")
    got = json.loads(starting_offsets_json(offsets, "gmv_app", {"ORDER_INFO": 9}))
    want = {"ORDER_INFO": {str(i): -2 for i in range(9)}}
    for r in offsets.where((F.col("group_id") == "gmv_app") & (F.col("topic") == "ORDER_INFO")).collect():
        part = want[r.topic]
        part[str(r.topic_partition)] = max(part.get(str(r.topic_partition), r.until_offset), r.until_offset)
    assert got == want and -2 in got["ORDER_INFO"].values()


def test_restart_read_starts_at_stored_offset(spark):
    base = data_dir("sf0.001")
    msgs, offsets = read_table(spark, base, "order_msgs"), read_table(spark, base, "consumer_offsets")
    stored = {r.topic_partition: r.until_offset for r in offsets.where(
        (F.col("group_id") == "gmv_app") & (F.col("topic") == "ORDER_INFO")).collect()}
    got = {(r.topic_partition, r.topic_offset) for r in from_offsets(msgs, offsets, "gmv_app", "ORDER_INFO").collect()}
    want = {(r.topic_partition, r.topic_offset) for r in msgs.collect()
            if r.topic_partition not in stored or r.topic_offset >= stored[r.topic_partition]}
    assert got == want


def test_change_reader_pattern(spark):
    path = f"{data_dir('sf0.001')}/binlog_entries.parquet"
    orders_only = files.read_changes(spark, path, r"^shopdb\.order_")
    tables = {(r.database_name, r.table_name) for r in orders_only.select("database_name", "table_name").collect()}
    assert tables and all(db == "shopdb" and t.startswith("order_") for db, t in tables)
