import datetime as dt
import decimal
import os
import tempfile
import time

import duckdb
import pytest
from pyspark.sql import Row

from shoppulse.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["app_logs", "order_msgs", "order_line_msgs", "user_msgs", "binlog_entries", "consumer_offsets",
          "employees", "employee_ops", "emp_docs", "emp_doc_ops", "documents"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4",
                                              "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoppulse-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def canon(v):
    """A hashable, order-independent form of a result value."""
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def canon_rows(rows):
    return sorted((tuple(canon(x) for x in r) for r in rows), key=repr)
