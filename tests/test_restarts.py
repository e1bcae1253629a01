"""Totals and keyed tables after lost checkpoints and reruns, on a few rows made up for the tests."""

import json
import tempfile

import pytest

from shoppulse import schemas
from shoppulse.sinks.tables import upsert_partitions
from shoppulse.streaming.common import run_to_end
from shoppulse.streaming.topics import hourly_order_value_stream, read_committed_offsets, read_hourly_totals
from shoppulse.streaming.words import read_word_totals, word_count_exactly_once


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="shoppulse-restart-")


def rows_of(spark, schema, *rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_new_checkpoint_leaves_word_totals(spark, folder):
    texts, out = f"{folder}/texts", f"{folder}/out"

    def run(checkpoint):
        run_to_end(word_count_exactly_once(spark, texts, out, f"{folder}/{checkpoint}"))
        return {r["word"]: r["count"] for r in read_word_totals(spark, out).collect()}

    rows_of(spark, schemas.DOCUMENTS, {"doc_id": 1, "text": "a b a"}, {"text": "a"}).write.parquet(texts)
    assert run("first") == {"a": 3, "b": 1}
    assert run("second") == {"a": 3, "b": 1}
    rows_of(spark, schemas.DOCUMENTS, {"doc_id": 1, "text": "b"}).write.mode("append").parquet(texts)
    assert run("second") == {"a": 3, "b": 2}
    assert run("third") == {"a": 3, "b": 2}


def test_new_checkpoint_leaves_order_totals(spark, folder):
    topic, out, offsets = f"{folder}/topic", f"{folder}/out", f"{folder}/offsets"

    def order(offset, amount):
        body = {"id": str(offset), "create_time": "2024-01-05 10:00:00", "total_amount": amount}
        return {"topic_partition": 0, "topic_offset": offset, "value": json.dumps(body)}

    def run(checkpoint):
        run_to_end(hourly_order_value_stream(spark, topic, offsets, out, f"{folder}/{checkpoint}"))
        return [str(r["gmv"]) for r in read_hourly_totals(spark, out).collect()]

    stored = {"group_id": "gmv_app", "topic": "ORDER_INFO", "topic_partition": 0, "until_offset": 1}
    rows_of(spark, schemas.CONSUMER_OFFSETS, stored).write.parquet(offsets)
    rows_of(spark, schemas.TOPIC_MESSAGES, order(0, 9.0), order(1, 1.0), order(2, 2.0)).write.parquet(topic)
    assert run("first") == ["3.00"]
    assert run("second") == ["3.00"]
    rows_of(spark, schemas.TOPIC_MESSAGES, order(3, 4.0)).write.mode("append").parquet(topic)
    assert run("second") == ["7.00"]
    assert [r["until_offset"] for r in read_committed_offsets(spark, out).collect()] == [4]


def test_a_key_that_changes_day_leaves_its_old_day(spark, folder):
    table = f"{folder}/sales"

    def upsert(*rows):
        upsert_partitions(spark, table, spark.createDataFrame(rows, "k string, v int, dt string"), ["k"], [], "dt", moving=True)
        found = spark.read.schema("k string, v int, dt string").parquet(table).collect()
        return sorted((r["k"], r["v"], r["dt"]) for r in found)

    assert upsert(("a", 1, "2024-01-01"), ("b", 1, "2024-01-02"), ("c", 1, "2024-01-02")) == [
        ("a", 1, "2024-01-01"), ("b", 1, "2024-01-02"), ("c", 1, "2024-01-02")]
    moved = [("a", 0, "2024-01-03"), ("b", 0, "2024-01-03"), ("c", 1, "2024-01-02")]
    assert upsert(("a", 0, "2024-01-03"), ("b", 0, "2024-01-03")) == moved
    assert upsert(("a", 0, "2024-01-03"), ("b", 0, "2024-01-03")) == moved
    assert upsert(("c", 2, None)) == moved[:2] + [("c", 2, None)]
    assert upsert(("d", 2, None)) == moved[:2] + [("c", 2, None), ("d", 2, None)]
