"""Plan properties: no Python evaluation, partition pruning, column pruning."""

import contextlib
import inspect
import io
import tempfile

import pytest
from pyspark.sql import functions as F

from shoppulse.operators import logs
from shoppulse.plans import catalog, jobs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
QUERIES = [name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
           if not name.startswith("_") and fn.__module__ == catalog.__name__]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_plans(spark, small, name):
    text = plan_text(getattr(catalog, name)(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_date_filter_prunes_partitions(spark, small):
    table, rejects = tempfile.mkdtemp(prefix="shoppulse-dau-"), tempfile.mkdtemp(prefix="shoppulse-rej-")
    jobs.daily_active_devices(spark, f"{small}/app_logs.parquet", table, rejects)
    day = spark.read.parquet(table).where(F.col("log_date") == "2024-03-06")
    text = plan_text(day)
    assert "PartitionFilters" in text and "log_date" in text.split("PartitionFilters")[1].split("\n")[0]


def test_topic_audits_never_read_payloads(spark, small):
    text = plan_text(catalog.offset_ranges(spark, small))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and not any("value" in line for line in schemas)


def test_rejected_logs_have_their_keys_read_once(spark):
    # Bodies made up for the test: good, without a topic, cut off, missing; the last log comes twice.
    rows = [(1, '{"start":null}'), (2, '{"other":1}'), (3, '{"start":'), (4, None), (4, None)]
    found = logs.log_rejects(spark.createDataFrame(rows, "log_id long, body string").withColumn("received_at", F.current_timestamp()))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("jsonObjectKeys") == 1
    assert sorted((r.log_id, r.reason) for r in found.collect()) == [
        (2, "no_topic"), (3, "malformed"), (4, "malformed"), (4, "malformed")]
