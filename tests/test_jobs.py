"""Batch jobs write their tables, and a rerun changes nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shoppulse.plans import catalog, jobs
from tests.conftest import canon_rows, data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def fresh():
    return tempfile.mkdtemp(prefix="shoppulse-job-")


def table(base, name):
    return f"{base}/{name}.parquet"


def test_collect_app_logs_archives_routes_and_quarantines(spark, small):
    out = fresh()
    jobs.collect_app_logs(spark, table(small, "app_logs"), out)
    raw = spark.read.parquet(table(small, "app_logs"))
    assert spark.read.parquet(f"{out}/archive").count() == raw.count()
    routed = spark.read.parquet(f"{out}/topics").select("log_id", "topic", "received_at", "value")
    assert canon_rows(routed.collect()) == canon_rows(catalog.collect_app_logs(spark, small).collect())
    assert spark.read.parquet(f"{out}/rejects").count() == catalog.log_rejects(spark, small).count()


def test_daily_active_devices_rerun_changes_nothing(spark, small):
    out, rej = fresh(), fresh()
    jobs.daily_active_devices(spark, table(small, "app_logs"), out, rej)
    first = canon_rows(spark.read.parquet(out).withColumn("log_date", F.col("log_date").cast("string")).collect())
    jobs.daily_active_devices(spark, table(small, "app_logs"), out, rej)
    again = spark.read.parquet(out).withColumn("log_date", F.col("log_date").cast("string"))
    assert canon_rows(again.collect()) == first
    expected = catalog.daily_active_devices(spark, small)
    assert canon_rows(again.select(*expected.columns).collect()) == canon_rows(expected.collect())


def test_alerts_and_sales_rerun_by_key(spark, small):
    alerts_out, sales_out = fresh(), fresh()
    for _ in range(2):
        jobs.shared_device_alerts(spark, table(small, "app_logs"), alerts_out)
        jobs.sale_detail(spark, table(small, "order_msgs"), table(small, "order_line_msgs"),
                         table(small, "user_msgs"), sales_out)
    assert spark.read.parquet(alerts_out).count() == catalog.shared_device_alerts(spark, small).count()
    assert spark.read.parquet(sales_out).count() == catalog.sale_detail(spark, small).count()


def test_capture_resumes_after_recorded_position(spark, small):
    out, pos = fresh(), fresh() + "/position"
    jobs.capture_db_changes(spark, table(small, "binlog_entries"), out, pos)
    jobs.capture_db_changes(spark, table(small, "binlog_entries"), out, pos)
    got = spark.read.parquet(out).select("entry_id", "row_index")
    assert got.count() == catalog.capture_db_changes(spark, small).count() == got.distinct().count()


def test_user_dimension_and_hourly_totals(spark, small):
    users_out, gmv_out, rej = fresh(), fresh(), fresh()
    for _ in range(2):
        jobs.user_dimension(spark, table(small, "user_msgs"), users_out, rej)
        jobs.hourly_order_value(spark, table(small, "order_msgs"), gmv_out, rej + "/orders")
    dim = spark.read.parquet(users_out).select(*catalog.user_dimension(spark, small).columns)
    assert canon_rows(dim.collect()) == canon_rows(catalog.user_dimension(spark, small).collect())
    totals = spark.read.parquet(gmv_out).withColumn("create_date", F.col("create_date").cast("string"))
    want = catalog.hourly_order_value(spark, small)
    assert canon_rows(totals.select(*want.columns).collect()) == canon_rows(want.collect())


def test_employee_and_document_jobs(spark, small):
    emp_out, rej, docs_out = fresh(), fresh(), fresh()
    jobs.employee_requests(spark, table(small, "employees"), table(small, "employee_ops"), emp_out, rej)
    assert canon_rows(spark.read.parquet(emp_out).collect()) == canon_rows(
        catalog.employee_requests(spark, small).collect())
    bad = catalog.employee_request_validation(spark, small).where(F.col("verdict") != "ok").count()
    assert spark.read.parquet(rej).count() == bad
    jobs.emp_doc_bulk_write(spark, table(small, "emp_docs"), table(small, "emp_doc_ops"), docs_out)
    assert canon_rows(spark.read.parquet(docs_out).collect()) == canon_rows(
        catalog.emp_doc_bulk_write(spark, small).collect())


def test_order_insert_capture_job(spark, small):
    out, pos = fresh(), fresh() + "/position"
    jobs.capture_db_changes(spark, table(small, "binlog_entries"), out, pos, order_inserts_only=True)
    got = spark.read.parquet(out)
    assert {r.topic for r in got.select("topic").distinct().collect()} <= {"ORDER_INFO"}
    assert got.count() == catalog.capture_order_inserts(spark, small).count()
