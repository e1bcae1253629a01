"""Hand-made cases: small rows built here, including odd ones.

All log bodies, messages and people below are made up for the tests.
"""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from shoppulse import schemas
from shoppulse.functions.numbers import percent_text
from shoppulse.functions.time import local_date, local_hour
from shoppulse.operators import activity, changes, documents, employees, logs, orders, sales, users, words

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 5, 0, 0, tzinfo=UTC)


def app_logs(spark, bodies):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.APP_LOGS)


def topic(spark, values, start=T0, gaps=None):
    rows = []
    for i, v in enumerate(values):
        at = start + dt.timedelta(seconds=(gaps[i] if gaps else i))
        rows.append((0, 100 + i, at, v if isinstance(v, str) or v is None else json.dumps(v)))
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)


def test_routing_counts_keys_and_rejects(spark):
    bodies = ['{"common":{},"page":{},"actions":[],"err":{}}', '{"start":null}', '{"common":{"mid":"m"}}',
              '{"common":{"mid":', '[1,2]', '', 'null', '{"Start":{}}', '{"page":1} trailing']
    df = app_logs(spark, bodies)
    routed = sorted((r.log_id, r.topic) for r in logs.route_logs(df).collect())
    assert routed == [(1, "ACTIONS_LOG"), (1, "ERROR_LOG"), (1, "PAGE_LOG"), (2, "STARTUP_LOG")]
    rejects = {r.log_id: r.reason for r in logs.log_rejects(df).collect()}
    assert rejects == {3: "no_topic", 4: "malformed", 5: "malformed", 6: "malformed", 7: "malformed",
                       8: "no_topic", 9: "malformed"}


def test_local_date_and_hour(spark):
    df = spark.createDataFrame([(1704124799999,), (1704124800000,), (1709500000,), (None,)], "ts long")
    got = [(r.d, r.h) for r in df.select(local_date("ts").alias("d"), local_hour("ts").alias("h")).collect()]
    assert got == [("2024-01-01", "23"), ("2024-01-02", "00"), ("1970-01-21", "02"), (None, None)]


def test_startup_integers_and_text(spark):
    body = ('{"common":{"mid":" Mid_1 ","uid":"561","is_new":"1","ch":""},'
            '"start":{"entry":"icon","loading_time":1.5,"open_ad_id":"x"},"ts":"1709600000000"}')
    row = logs.parse_startups(app_logs(spark, [body])).first()
    assert (row.mid, row.uid, row.is_new, row.ch, row.loading_time, row.open_ad_id) == (" Mid_1 ", 561, 1, "", None,
                                                                                          None)
    assert (row.ts, row.log_date, row.log_hour) == (1709600000000, "2024-03-05", "08")


def test_first_start_wins_whatever_the_arrival(spark):
    late_early = '{"common":{"mid":"m1","uid":1},"start":{},"ts":1709600000000}'
    early_late = '{"common":{"mid":"m1","uid":2},"start":{},"ts":1709603600000}'
    no_mid = '{"common":{"mid":""},"start":{},"ts":1709600000000}'
    df = app_logs(spark, [early_late, late_early, no_mid])
    dau = activity.first_startups(logs.parse_startups(df)).collect()
    assert [(r.mid, r.uid, r.log_hour) for r in dau] == [("m1", 1, "08")]
    assert activity.startup_rejects(logs.parse_startups(df)).count() == 1


def test_new_devices_ignore_is_new(spark):
    rows = [("2024-03-04", "A", 1), ("2024-03-06", "A", 1), ("2024-03-06", "B", 0)]
    da = spark.createDataFrame(rows, "log_date string, mid string, is_new int")
    assert [r.mid for r in activity.new_devices_on_date(da, "2024-03-06").collect()] == ["B"]
    ret = {r.log_date: (r.new_devices, r.retained) for r in activity.device_next_day_retention(da).collect()}
    assert ret == {"2024-03-04": (1, 0), "2024-03-06": (1, 0)}


def action_log(mid, uid, ts, actions):
    return json.dumps({"common": {"mid": mid, "uid": uid}, "actions": actions, "ts": ts})


def test_sale_join_band_is_inclusive(spark):
    o = orders.parse_orders(topic(spark, [{"id": "1", "user_id": "7", "create_time": "2024-01-31 10:00:00",
                                           "total_amount": "1.00"}], start=T0 + dt.timedelta(seconds=1000)))
    gaps = [1000 - 181, 1000 - 180, 1000, 1000 + 180, 1000 + 181]
    ln = orders.parse_order_lines(topic(spark, [{"id": str(10 + i), "order_id": "1", "order_price": "2"}
                                                for i in range(5)], gaps=gaps))
    u = users.latest_users(orders.parse_users(topic(spark, [{"id": "8"}])))
    rows = sales.sale_detail(ln, o, u).collect()
    assert sorted(r.order_detail_id for r in rows) == ["11", "12", "13"]
    assert {(r.user_gender, r.user_age) for r in rows} == {(None, 0)}
    lost = {r.order_detail_id: r.reason for r in sales.unmatched_order_lines(ln, o).collect()}
    assert lost == {"10": "too_far", "14": "too_far"}


def test_user_age_whole_years_of_365_days(spark):
    df = spark.createDataFrame([("2024-01-31", "2004-02-05"), ("2024-01-31", "2004-02-06"),
                                ("2024-01-31", "2004/02/06"), ("2024-01-31", "2030-01-01")], "dt string, b string")
    assert [r.a for r in df.select(sales.user_age("dt", F.col("b")).alias("a")).collect()] == [20, 19, None, -5]


def test_percent_text(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (1, 2), (0, 0), (3, 3)], "p long, t long")
    got = [r.s for r in df.select(percent_text(F.col("p"), F.col("t")).alias("s")).collect()]
    assert got == ["3.12%", "33.33%", "66.67%", "50%", None, "100%"]


def test_single_space_words(spark):
    df = spark.createDataFrame([("a  b  ",), ("   ",), ("",), ("x\ty",), (None,)], "text string")
    got = sorted((r.word, r["count"]) for r in words.word_count(df).collect())
    assert got == [("", 2), ("a", 1), ("b", 1), ("x\ty", 1)]


def test_employee_requests_replay(spark):
    emp = spark.createDataFrame([(1, "Ann", "female", "a@x"), (3, "Bo", "male", "b@x")], schemas.EMPLOYEES)
    ops = spark.createDataFrame([
        (1, "update", 1, None, "female", None),     # nulls overwrite
        (2, "insert", 99, "Cy", None, "c@x"),       # given id ignored -> 4
        (3, "update", 42, "Zed", None, None),       # unknown id: nothing
        (4, "delete", 3, None, None, None),
        (5, "Update", 1, "Nope", None, None),       # not a valid op
        (6, "select", 4, None, None, None),
        (7, "delete", 4, None, None, None),
        (8, "select", 4, None, None, None),
        (9, "insert", None, "Di", "female", None),  # -> 5
        (10, "select", None, None, None, None)], schemas.EMPLOYEE_OPS)
    final = sorted(tuple(r) for r in employees.apply_requests(emp, ops).collect())
    assert final == [(1, None, "female", None), (5, "Di", "female", None)]
    looked = sorted(tuple(r) for r in employees.lookup_requests(emp, ops).collect())
    assert looked == [(6, 4, True, "Cy", None, "c@x"), (8, 4, False, None, None, None)]
    verdicts = [r.verdict for r in employees.validate_requests(ops).orderBy("op_seq").collect()]
    assert verdicts[4] == "unknown_op" and verdicts[9] == "missing_id"


def test_bulk_write_last_action_wins(spark):
    docs = spark.createDataFrame([("20", 1, 30, 1.0, "Al", "male", "golf")], schemas.EMP_DOCS)
    ops = spark.createDataFrame([
        (1, "index", "22", 5, 40, None, "Bea", None, None),
        (2, "delete", "22", None, None, None, None, None, None),
        (3, "index", "22", 6, None, None, "Bea", None, None),
        (4, "delete", "20", None, None, None, None, None, None),
        (5, "upsert", "23", 1, 1, None, None, None, None)], schemas.EMP_DOC_OPS)
    got = [tuple(r) for r in documents.apply_bulk(docs, ops).collect()]
    assert got == [("22", 6, None, None, "Bea", None, None)]


def test_change_capture_keeps_last_name_and_drops_copies(spark):
    def pair(name, value):
        return {"name": name, "value": value}

    entry = (1, "f", 4, T0, "shopdb", "order_info", "ROWDATA", "INSERT",
             [[pair("id", "1"), pair("note", None), pair("id", "2")]])
    other = (2, "f", 9, T0, "shopdb", "order_info", "ROWDATA", "UPDATE", [[pair("id", "1")]])
    staging = (3, "f", 9, T0, "shopdb_staging", "user_info", "ROWDATA", "INSERT", [[pair("id", "1")]])
    df = spark.createDataFrame([entry, entry, other, staging], schemas.BINLOG_ENTRIES)
    got = changes.capture_db_changes(df).collect()
    assert len(got) == 1 and json.loads(got[0].value) == {"id": "2", "note": None}


def test_renewing_buffer_keeps_chained_early_lines(spark):
    o = orders.parse_orders(topic(spark, [{"id": "1", "user_id": "7", "create_time": "2024-01-31 10:00:00"}],
                                  start=T0 + dt.timedelta(seconds=1000)))
    # lines 250 s and 100 s before the order (one chain) and one 200 s after it
    gaps = [750, 900, 1200]
    ln = orders.parse_order_lines(topic(spark, [{"id": str(20 + i), "order_id": "1"} for i in range(3)], gaps=gaps))
    u = users.latest_users(orders.parse_users(topic(spark, [{"id": "7", "gender": "F"}])))
    got = sorted(r.order_detail_id for r in sales.sale_detail_buffered(ln, o, u).collect())
    assert got == ["20", "21"]
    strict = sorted(r.order_detail_id for r in sales.sale_detail(ln, o, u).collect())
    assert strict == ["21"]


def test_a_start_time_is_read_from_its_text_once(spark):
    plan = logs.parse_startups(app_logs(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"\.ts\b", plan)) == 2  # is it a number, and which
