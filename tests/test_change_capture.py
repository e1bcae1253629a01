"""The change capture stream loses no late entry and repeats none. All entries are made up for the tests."""

from datetime import datetime

from shoppulse import schemas
from shoppulse.streaming.common import run_to_end
from shoppulse.streaming.topics import capture_db_changes_stream, read_changes


def _entries(spark, inbox, ids, hour):
    rows = [{"entry_id": i, "executed_at": datetime(2024, 3, 4, hour), "database_name": "shopdb", "table_name": "order_info",
             "entry_type": "ROWDATA", "op": "INSERT", "rows": [[{"name": "id", "value": str(i)}]]} for i in ids]
    spark.createDataFrame(rows, schemas.BINLOG_ENTRIES).coalesce(1).write.mode("append").parquet(inbox)


def test_late_and_repeated_entries(spark, tmp_path):
    inbox, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    _entries(spark, inbox, [1, 2, 4], 12)
    run_to_end(capture_db_changes_stream(spark, inbox, out, checkpoint))
    _entries(spark, inbox, [5, 5], 15)
    run_to_end(capture_db_changes_stream(spark, inbox, out, checkpoint))
    _entries(spark, inbox, [4, 3], 9)  # committed hours before the others, with a copy of entry 4
    run_to_end(capture_db_changes_stream(spark, inbox, out, checkpoint))
    assert sorted(r.entry_id for r in read_changes(spark, out).collect()) == [1, 2, 3, 4, 5]
