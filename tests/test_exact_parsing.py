"""Texts and times at the edge of what the parsers accept. All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from shoppulse.functions.json import json_int
from shoppulse.functions.numbers import is_decimal_text
from shoppulse.functions.text import space_words
from shoppulse.functions.time import is_datetime_text
from shoppulse.operators import logs, sales
from shoppulse.sinks.tables import upsert_partitions

T0 = dt.datetime(2024, 3, 4, 12)
LOG = "log_id long, received_at timestamp, body string"


def one(spark, **columns):
    return spark.range(1).select(*[c.alias(n) for n, c in columns.items()]).first()


def test_final_newline_is_not_ignored(spark):
    row = one(spark, number=json_int(F.lit("561\n")), decimal=is_decimal_text(F.lit("1.5\n")),
              time=is_datetime_text(F.lit("2024-03-04 10:00:00\n")), words=space_words(F.lit("foo  \n")))
    assert (row.number, row.decimal, row.time, row.words) == (None, False, False, ["foo", "", "\n"])


def test_text_after_the_object_is_malformed(spark):
    rows = spark.createDataFrame([(1, T0, '{"page":1}{"err":2}'), (2, T0, '{"page":1} x}'), (3, T0, '{"page":1} ')], LOG)
    assert [r.log_id for r in logs.route_logs(rows).collect()] == [3]
    assert {(r.log_id, r.reason) for r in logs.log_rejects(rows).collect()} == {(1, "malformed"), (2, "malformed")}


def test_raw_tab_in_a_string_is_read(spark):
    rows = spark.createDataFrame([(1, T0, '{"common":{"mid":"a\tb"},"start":{},"ts":1709524800000}')], LOG)
    assert logs.parse_startups(rows).first().mid == "a\tb"


def test_impossible_order_date_has_no_age(spark):
    row = spark.createDataFrame([("2024-02-30", "1990-01-01")], "dt string, b string")
    assert row.select(sales.user_age("dt", F.col("b")).alias("a")).first().a is None


def test_an_upsert_replaces_the_old_row(spark, tmp_path):
    table = f"file:{tmp_path}/t"
    for level in ("3", "1"):
        upsert_partitions(spark, table, spark.createDataFrame([("a", level, "d1")], "k string, level string, dt string"),
                          ["k"], [], "dt")
    assert [(r.k, r.level) for r in spark.read.parquet(table).collect()] == [("a", "1")]
