"""Generic keyed mutations, set operators and raw readers on small made-up rows."""

import os
import tempfile

from pyspark.sql import functions as F

from shoppulse.operators import activity
from shoppulse.sources import files

TARGET = "id long, name string, email string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_seen_devices(spark):
    seen = spark.createDataFrame([("2024-03-05", "a")], "log_date string, mid string")
    batch = spark.createDataFrame([("2024-03-05", "a"), ("2024-03-05", "b")], "log_date string, mid string")
    assert rows(activity.drop_seen_devices(batch, seen)) == [("2024-03-05", "b")]
    assert rows(activity.extend_seen_devices(seen, batch)) == [("2024-03-05", "a"), ("2024-03-05", "b")]


def test_raw_logs_and_change_pattern(spark):
    folder = tempfile.mkdtemp(prefix="shoppulse-raw-")
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write('{"common":{"mid":"m"},"start":{}}\n{"broken": \n')  # made-up collector lines
    raw = files.read_raw_logs(spark, folder)
    assert raw.count() == 2 and raw.where(F.col("received_at").isNull()).count() == 0
    assert raw.select("log_id").distinct().count() == 2


def test_jdbc_range_read(spark):
    url = "jdbc:derby:memory:shoppulse;create=true"
    df = spark.createDataFrame([(i, f"n{i}") for i in range(1, 11)], "ID int, NAME string")
    df.write.mode("overwrite").jdbc(url, "EMPLOYEES", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = files.read_jdbc_table(spark, url, "EMPLOYEES", "ID", 1, 10, 3,
                                 {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert back.rdd.getNumPartitions() == 3 and back.count() == 10


def test_candidate_batches_resolve_and_compact(spark):
    from shoppulse.sinks.tables import compact_candidates, resolve_candidates, write_batch
    folder, out = tempfile.mkdtemp(prefix="shoppulse-cand-"), tempfile.mkdtemp(prefix="shoppulse-compact-")
    schema = "day string, mid string, ts long"
    write_batch(spark.createDataFrame([("d1", "a", 5), ("d1", "b", 7)], schema), folder, 0, ["day"])
    write_batch(spark.createDataFrame([("d1", "a", 3), ("d2", "a", 9)], schema), folder, 1, ["day"])
    write_batch(spark.createDataFrame([("d1", "a", 3), ("d2", "a", 9)], schema), folder, 1, ["day"])  # replay
    got = resolve_candidates(spark, folder, ["day", "mid"], ["ts"], keep="min")
    want = [("d1", "a", 3), ("d1", "b", 7), ("d2", "a", 9)]
    assert rows(got.select(F.col("day").cast("string"), "mid", "ts")) == want
    compact_candidates(spark, folder, out + "/t", ["day", "mid"], ["ts"], keep="min")
    assert rows(spark.read.parquet(out + "/t").select(F.col("day").cast("string"), "mid", "ts")) == want
