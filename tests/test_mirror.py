"""The database mirror against a plain replay of made-up changes, in one run and in several."""

import datetime as dt
import random

import pytest

from shoppulse import schemas
from shoppulse.plans import mirror
from shoppulse.session import scratch_path

T0 = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def entries():
    rng = random.Random(4)
    out = []
    for i in range(300):
        rows = []
        for _ in range(rng.choice([0, 1, 1, 3])):
            pairs = [{"name": n, "value": rng.choice([None, "", str(rng.randrange(50))])}
                     for n in rng.sample(["a", "b", "c", None], rng.randrange(4))]
            key = rng.choice([[], [None], ["7", str(rng.randrange(6))]] + [[str(rng.randrange(6))]] * 9)
            rows.append(pairs + [{"name": "id", "value": k} for k in key])
        entry = (i, "log.1", i * 4, T0 + dt.timedelta(seconds=i), rng.choice(["shopdb"] * 9 + ["shopdb_staging"]),
                 rng.choice(["order_info", "cart_info", "cart_info", None]), rng.choice(["ROWDATA"] * 9 + ["TRANSACTIONEND"]),
                 rng.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "ALTER"]), rows)
        out += [entry] * rng.choice([1, 1, 1, 2])  # some entries are delivered twice
    return out


def replay(entries):
    tables, rejected, seen = {}, 0, set()
    for i, _, _, at, database, table, kind, op, rows in entries:
        if i in seen or database != "shopdb" or kind != "ROWDATA" or op not in ("INSERT", "UPDATE", "DELETE"):
            continue
        seen.add(i)
        for row in rows:
            new = {p["name"]: p["value"] for p in row if p["name"] is not None}
            key = (table, new.get("id"))
            if None in key:
                rejected += 1
            elif op == "DELETE":
                tables.pop(key, None)
            else:
                old = tables.get(key, ({}, None))[0] if op == "UPDATE" else {}
                tables[key] = (old | new, at)
    return {(*key, tuple(sorted(values.items(), key=str)), at.replace(tzinfo=None)) for key, (values, at) in tables.items()}, rejected


def stored(spark, out):
    return {(r.table_name, r.id, tuple(sorted(r.row_values.items(), key=str)), r.changed_at)
            for r in mirror.read_mirror(spark, out).collect()}


def test_mirror_equals_replay_also_when_resumed(spark, entries):
    log, out = scratch_path(spark, "log"), scratch_path(spark, "mirror")
    for low, high in ((0, 90), (90, 91), (91, 91), (91, 300)):  # one run finds nothing new
        part = [e for e in entries if low <= e[0] < high]
        spark.createDataFrame(part, schemas.BINLOG_ENTRIES).write.mode("append").parquet(log)
        mirror.mirror_database(spark, log, out)
        want, _ = replay([e for e in entries if e[0] < high])
        assert stored(spark, out) == want
    assert spark.read.parquet(f"{out}/rejects").dropDuplicates(["entry_id", "row_index"]).count() == replay(entries)[1]
    carts = mirror.read_mirror(spark, out, "cart_info")
    assert {r.table_name for r in carts.collect()} == {"cart_info"}


def test_failed_run_is_repeated_into_the_same_tables(spark, entries):
    """The position is recorded last: without it, the same entries are read again."""
    log, out = scratch_path(spark, "log"), scratch_path(spark, "mirror")
    spark.createDataFrame(entries, schemas.BINLOG_ENTRIES).write.parquet(log)
    mirror.mirror_database(spark, log, out)
    before = stored(spark, out)
    spark.createDataFrame([], "entry_id long, log_file string, log_pos long").write.mode("overwrite").parquet(f"{out}/position")
    mirror.mirror_database(spark, log, out)
    assert stored(spark, out) == before == replay(entries)[0]
