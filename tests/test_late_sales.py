"""Sales of topic partitions that trail the others, on a few messages made up for the test."""

import datetime as dt
import json

from shoppulse import schemas
from shoppulse.operators.users import users_as_of
from shoppulse.streaming.common import run_to_end
from shoppulse.streaming.sales import read_sale_detail, sale_detail_stream

NOON = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)


PARTITIONS = {"orders": 2, "lines": 2, "users": 1}


class Shop:
    """The topics, and the stream that is started again for each batch."""

    def __init__(self, spark, folder):
        self.spark, self.paths = spark, {n: f"{folder}/{n}" for n in ("orders", "lines", "users", "table", "store", "checkpoint")}
        for topic in PARTITIONS:
            self.send(topic)

    def send(self, topic, *messages):
        rows = [(partition, offset, NOON + dt.timedelta(seconds=second), json.dumps(body)) for partition, offset, second, body in messages]
        self.spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).write.mode("append").parquet(self.paths[topic])

    def run(self, *columns):
        run_to_end(sale_detail_stream(self.spark, *self.paths.values(), PARTITIONS))
        rows = read_sale_detail(self.spark, self.paths["table"]).collect()
        return sorted(tuple(r[c] for c in ("order_detail_id", *(columns or ["order_id"]))) for r in rows)

    def waiting(self, name, batch):
        """Rows that a batch left in the store."""
        rows = self.spark.read.parquet(f"{self.paths['store']}/run=*/{name}/place={batch % 2}")
        return sorted(r[0] for r in rows.select("o_id" if name == "orders" else "order_detail_id").collect())


def order(i, user="1"):
    return {"id": f"o{i}", "create_time": "2024-01-05 20:00:00", "user_id": user}


def line(i, of):
    return {"id": f"l{i}", "order_id": f"o{of}", "sku_id": "1", "order_price": "2.00"}


def test_a_trailing_partition_loses_no_sale(spark, tmp_path):
    shop = Shop(spark, tmp_path)
    shop.send("orders", (0, 0, 7200, order(0)), (0, 1, 0, order(1)))
    shop.send("lines", (0, 0, 7201, line(0, 0)), (0, 1, -100, line(2, 2)))
    assert shop.run() == [("l0", "o0")]
    # Two hours behind: one for a stored line, one for a new one.
    shop.send("orders", (1, 0, 80, order(2)), (1, 1, 5, order(3)))
    shop.send("lines", (1, 0, -180, line(1, 1)), (1, 1, 9, line(3, 3)), (1, 2, 181, line(4, 1)))
    assert shop.run() == [("l0", "o0"), ("l1", "o1"), ("l2", "o2"), ("l3", "o3")]
    shop.send("lines", (1, 3, 180, line(5, 1)))
    assert shop.run() == [("l0", "o0"), ("l1", "o1"), ("l2", "o2"), ("l3", "o3"), ("l5", "o1")]


def test_rows_leave_the_store_once_all_partitions_are_past_them(spark, tmp_path):
    shop = Shop(spark, tmp_path)
    shop.send("orders", (0, 0, 0, order(1)), (1, 0, 10, order(2)))
    shop.send("lines", (0, 0, 3000, line(1, 9)))
    shop.run()
    assert shop.waiting("orders", 0) == ["o1", "o2"]  # the lines' second partition hasn't sent yet
    shop.send("lines", (1, 0, 600, line(2, 9)))
    shop.run()
    assert (shop.waiting("orders", 1), shop.waiting("lines", 1)) == ([], ["l1", "l2"])
    shop.send("orders", (0, 1, 2000, order(3)), (1, 1, 2000, order(4)))
    shop.run()
    assert (shop.waiting("orders", 2), shop.waiting("lines", 2)) == (["o3", "o4"], ["l1"])


def test_users_read_late_still_count_if_they_arrived_in_time(spark, tmp_path):
    shop = Shop(spark, tmp_path)
    shop.send("orders", (0, 0, 100, order(1, "7")), (0, 1, 100, order(2, "8")))
    shop.send("lines", (0, 0, 120, line(1, 1)), (0, 1, 90, line(2, 2)))
    assert shop.run("user_gender", "user_age") == [("l1", None, 0), ("l2", None, 0)]
    shop.send("users", (0, 0, 50, {"id": "7", "gender": "F", "birthday": "2004-01-10"}), (0, 1, 120, {"id": "7", "gender": "M"}),
              (0, 2, 121, {"id": "7", "gender": "X"}), (0, 3, 101, {"id": "8", "gender": "M"}))
    assert shop.run("user_gender", "user_age") == [("l1", "M", None), ("l2", None, 0)]


def test_a_user_version_holds_until_the_next_one_arrives(spark):
    at = lambda second: NOON + dt.timedelta(seconds=second)
    versions = spark.createDataFrame(
        [("7", at(10), 0, 1, "F", "1", None), ("7", at(20), 0, 2, "M", "1", None), ("7", at(20), 1, 0, "X", "2", None),
         ("7", at(20), 1, 0, "X", "2", None), ("", at(0), 0, 3, "F", "1", None)],
        "id string, arrived_at timestamp, topic_partition int, topic_offset bigint, gender string, user_level string, birthday string")
    probes = spark.createDataFrame([(i, user, at(s)) for i, (user, s) in enumerate(
        [("7", 9), ("7", 10), ("7", 19), ("7", 20), ("7", 20), ("8", 20), ("", 20), (None, 20)])], "n int, user_id string, as_of timestamp")
    found = users_as_of(versions, probes, "left")
    assert sorted((r.n, r.gender) for r in found.collect()) == [
        (0, None), (1, "F"), (2, "F"), (3, "X"), (4, "X"), (5, None), (6, None), (7, None)]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert users_as_of(versions, probes).count() == 4
