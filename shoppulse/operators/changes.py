"""Change capture: decoded database change entries to per-row JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.json import object_from_pairs

# Which row changes feed which topic: (table, operation) -> topic.
CHANGE_RULES = (
    ("order_info", "INSERT", "ORDER_INFO"),
    ("order_detail", "INSERT", "ORDER_DETAIL"),
    ("user_info", "INSERT", "USER_INFO"),
    ("user_info", "UPDATE", "USER_INFO"),
)
ORDER_INSERTS_ONLY = (("order_info", "INSERT", "ORDER_INFO"),)


def route_changes(entries: DataFrame, rules=CHANGE_RULES, database: str = "shopdb") -> DataFrame:
    """Row-data entries of the database that a rule sends to a topic, with ``topic``.

    The rules form a handful of literal cases evaluated inside the scan's
    projection; no join is needed.
    """
    topic = None
    for table, op, name in rules:
        cond = (F.col("table_name") == table) & (F.col("op") == op)
        topic = F.when(cond, name) if topic is None else topic.when(cond, name)
    return (entries.where((F.col("entry_type") == "ROWDATA") & (F.col("database_name") == database))
            .withColumn("topic", topic)
            .where(F.col("topic").isNotNull()))


def flatten_changes(routed: DataFrame, drop_copies: bool = True) -> DataFrame:
    """One JSON message per changed row: the after-image as an object of strings.

    A re-fetched batch repeats entries under the same ``entry_id``; those copies
    are identical, so one per id is kept (a partially aggregated ``first``).
    """
    once = routed.dropDuplicates(["entry_id"]) if drop_copies else routed
    return (once.select("entry_id", "topic", "executed_at", F.posexplode("rows").alias("row_index", "r"))
            .select("entry_id", F.col("row_index").cast("int").alias("row_index"), "topic", "executed_at",
                    object_from_pairs(F.col("r")).alias("value")))


def capture_db_changes(entries: DataFrame, database: str = "shopdb") -> DataFrame:
    return flatten_changes(route_changes(entries, CHANGE_RULES, database))


def capture_order_inserts(entries: DataFrame, database: str = "shopdb") -> DataFrame:
    return (flatten_changes(route_changes(entries, ORDER_INSERTS_ONLY, database))
            .select("entry_id", "row_index", "executed_at", "value"))


def _field(row, name: str):
    """Value of the last (name, value) pair called ``name`` in a changed row."""
    return F.try_element_at(F.filter(row, lambda p: p["name"] == name), F.lit(-1))["value"]


def order_status_latest(entries: DataFrame, database: str = "shopdb") -> DataFrame:
    """Current status of every order from its inserts and updates, in log order.

    The last change by (entry_id, row position) wins; re-fetched copies of an
    entry change nothing. Rows without an order id are skipped.
    """
    order_rows = (entries.where((F.col("entry_type") == "ROWDATA") & (F.col("database_name") == database)
                                & (F.col("table_name") == "order_info") & F.col("op").isin("INSERT", "UPDATE"))
                  .select("entry_id", "op", "executed_at", F.posexplode("rows").alias("row_index", "r"))
                  .select("entry_id", "row_index", "op", "executed_at", _field(F.col("r"), "id").alias("id"),
                          _field(F.col("r"), "order_status").alias("order_status")))
    latest = F.max(F.struct("entry_id", "row_index", "order_status", "op", "executed_at")).alias("l")
    return (order_rows.where(F.col("id").isNotNull() & (F.col("id") != ""))
            .groupBy("id").agg(latest, F.count_distinct("entry_id", "row_index").alias("changes"))
            .select("id", F.col("l")["order_status"].alias("order_status"), F.col("l")["op"].alias("last_op"),
                    F.col("l")["executed_at"].alias("changed_at"), "changes"))


def row_changes(entries: DataFrame, database: str = "shopdb") -> DataFrame:
    """Every inserted, updated or deleted row with its table and ``id``, in log order by (entry_id, row_index)."""
    changed = entries.where((F.col("entry_type") == "ROWDATA") & (F.col("database_name") == database)
                            & F.col("op").isin("INSERT", "UPDATE", "DELETE"))
    return (changed.select("entry_id", "table_name", "op", "executed_at", F.posexplode("rows").alias("row_index", "r"))
            .select("entry_id", "row_index", "table_name", _field(F.col("r"), "id").alias("id"), "op", "executed_at",
                    F.filter("r", lambda p: p["name"].isNotNull()).alias("pairs")))


def unkeyed_changes(entries: DataFrame, database: str = "shopdb") -> DataFrame:
    """Changed rows that no table can hold: without a table or an id."""
    return (row_changes(entries, database).where(F.col("table_name").isNull() | F.col("id").isNull())
            .withColumn("reason", F.when(F.col("table_name").isNull(), "no_table").otherwise("no_id")))


def replayed_rows(entries: DataFrame, known: DataFrame | None = None, database: str = "shopdb") -> DataFrame:
    """What every changed row looks like after its last change; ``row_values`` is null if it was deleted.

    An insert makes the row anew, an update sets the columns that it names, a delete removes
    the row. Nothing is replayed one by one: per column the last value counts, and only if it is
    not older than the row's last insert or delete. Both are found by partial aggregation,
    so neither the number of changes of a row nor copies of an entry matter. ``known`` holds the
    rows as they were before the entries.
    """
    rows = row_changes(entries, database).where(F.col("table_name").isNotNull() & F.col("id").isNotNull())
    if known is not None:
        before = F.transform(F.map_entries("row_values"), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
        rows = rows.unionByName(known.select(
            F.lit(-1).cast("bigint").alias("entry_id"), F.lit(-1).alias("row_index"), "table_name", "id",
            F.lit("INSERT").alias("op"), F.col("changed_at").alias("executed_at"), before.alias("pairs")))
    # One event without a name for the row itself, and one for each column that it sets.
    named = F.transform(F.when(F.col("op") != "DELETE", F.col("pairs")).otherwise(F.slice("pairs", 1, 0)),
                        lambda p, i: F.struct(p["name"].alias("name"), i.alias("pos"), p["value"].alias("value")))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(-1).alias("pos"),
                              F.lit(None).cast("string").alias("value")))
    events = rows.select("table_name", "id", "entry_id", "row_index", "op", "executed_at", F.inline(F.concat(itself, named)))
    at = F.struct("entry_id", "row_index")
    columns = (events.groupBy("table_name", "id", "name")
               .agg(F.max(F.struct(at.alias("at"), "pos", "value", "op", "executed_at")).alias("last"),
                    F.max(F.when(F.col("name").isNull() & (F.col("op") != "UPDATE"), at)).alias("made")))
    whole = (columns.groupBy("table_name", "id")
             .agg(F.max(F.when(F.col("name").isNull(), F.col("last"))).alias("change"), F.max("made").alias("made"),
                  F.sort_array(F.collect_list(F.when(F.col("name").isNotNull(), F.struct("name", "last")))).alias("set")))
    valid = F.filter("set", lambda c: F.coalesce(c["last"]["at"] >= F.col("made"), F.lit(True)))
    return whole.select(
        "table_name", "id",
        F.when(F.col("change")["op"] != "DELETE", F.map_from_entries(
            F.transform(valid, lambda c: F.struct(c["name"], c["last"]["value"])))).alias("row_values"),
        F.col("change")["executed_at"].alias("changed_at"))
