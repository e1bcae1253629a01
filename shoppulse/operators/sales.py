"""Sale rows: order lines joined to their orders within 180 s of arrival.

Lines carry no event time, so both sides are matched on the arrival time of
their messages. The join is an equi-join on the order id with a time-band
condition; order ids are not skewed, and the per-line choice among several
matches is a partially aggregated ``min`` over a struct led by the arrival
ordering, so no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.numbers import cents
from shoppulse.functions.time import parse_date_text
from shoppulse.operators.users import users_as_of

MAX_GAP_SECONDS = 180

SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id", "sku_name",
                "sku_price", "user_gender", "user_level", "user_age", "dt"]


def _gap_seconds(a, b):
    return F.abs(F.unix_micros(a) - F.unix_micros(b)) / 1_000_000.0


def sale_orders(orders: DataFrame) -> DataFrame:
    """Order messages a sale can join: non-empty id and a well-laid-out create_time."""
    return (orders.where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("create_date").isNotNull())
            .select(F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
                    F.col("create_date").alias("dt"), F.col("arrived_at").alias("o_at"),
                    F.col("topic_partition").alias("o_tp"), F.col("topic_offset").alias("o_to")))


def sale_lines(lines: DataFrame) -> DataFrame:
    """Line messages a sale can join: non-empty id and order id."""
    return (lines.where(F.col("id").isNotNull() & (F.col("id") != "")
                        & F.col("order_id").isNotNull() & (F.col("order_id") != ""))
            .select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
                    F.col("order_price").alias("sku_price"), F.col("arrived_at").alias("l_at"),
                    F.col("topic_partition").alias("l_tp"), F.col("topic_offset").alias("l_to")))


def join_lines_to_orders(lines: DataFrame, orders: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """One row per line id with a match: earliest matching line message, then its
    earliest matching order message (ties by partition and offset)."""
    l, o = sale_lines(lines), sale_orders(orders)
    pairs = l.join(o, (l["order_id"] == o["o_id"])
                   & (_gap_seconds(l["l_at"], o["o_at"]) <= max_gap_seconds))
    keep = ["order_id", "sku_id", "sku_name", "sku_price", "order_status", "create_time", "user_id", "dt"]
    best = F.min(F.struct("l_at", "l_tp", "l_to", "o_at", "o_tp", "o_to", *keep)).alias("b")
    return (pairs.groupBy("order_detail_id").agg(best)
            .select("order_detail_id", *[F.col("b")[c].alias(c) for c in keep],
                    F.greatest(F.col("b")["l_at"], F.col("b")["o_at"]).alias("joined_at")))


def join_lines_to_orders_buffered(lines: DataFrame, orders: DataFrame,
                                  expiry_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Order lines joined the way an external buffer with renewing expiry joins them.

    A line that arrives before its order waits in a per-order buffer whose expiry
    is renewed by every further line, so the buffer survives as long as lines keep
    arriving less than ``expiry_seconds`` apart: a chain of lines is a session
    with that gap. Early lines match when their session is still open (last line
    plus the expiry) when the order arrives. An order waits ``expiry_seconds``
    for later lines. Sessions are numbered with window functions per order id,
    whose lines are few.
    """
    l, o = sale_lines(lines), sale_orders(orders)
    by_order = Window.partitionBy("order_id").orderBy("l_at", "l_tp", "l_to")
    gap = F.unix_micros("l_at") - F.unix_micros(F.lag("l_at").over(by_order))
    chained = (l.withColumn("_new", F.when(gap.isNull() | (gap > expiry_seconds * 1_000_000), 1).otherwise(0))
               .withColumn("_session", F.sum("_new").over(by_order)))
    session = Window.partitionBy("order_id", "_session")
    l2 = chained.withColumn("_open_until", F.max("l_at").over(session) + F.expr(f"INTERVAL {expiry_seconds} SECONDS"))
    late = (l2["l_at"] >= o["o_at"]) & (_gap_seconds(l2["l_at"], o["o_at"]) <= expiry_seconds)
    early = (l2["l_at"] < o["o_at"]) & (l2["_open_until"] >= o["o_at"])
    pairs = l2.join(o, (l2["order_id"] == o["o_id"]) & (late | early))
    keep = ["order_id", "sku_id", "sku_name", "sku_price", "order_status", "create_time", "user_id", "dt"]
    best = F.min(F.struct("l_at", "l_tp", "l_to", "o_at", "o_tp", "o_to", *keep)).alias("b")
    return (pairs.groupBy("order_detail_id").agg(best)
            .select("order_detail_id", *[F.col("b")[c].alias(c) for c in keep]))


def sale_detail_buffered(lines: DataFrame, orders: DataFrame, users: DataFrame,
                         expiry_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Sale rows from the renewing-buffer join, enriched with the current users."""
    return enrich_with_users(join_lines_to_orders_buffered(lines, orders, expiry_seconds), users)


def user_age(dt: str, birthday) -> F.Column:
    """Whole days from birthday to dt, divided by 365 and truncated toward zero.

    Null for a null or unparseable birthday. (The quotient of two integers is
    never within one ulp of the next integer, so the cast truncates exactly.)
    """
    days = F.datediff(F.col(dt).try_cast("date"), parse_date_text(birthday))
    return (days / 365).cast("int")


def enrich_with_users(sales: DataFrame, users: DataFrame, missing_age: int = 0) -> DataFrame:
    """Left lookup of the buyer's gender, level and age.

    A sale without a user row keeps null gender and level and age ``missing_age``.
    The dimension holds one row per user; when it is small the adaptive planner
    turns the sort-merge join into a broadcast at runtime, and a hot buyer is split
    by skew-join handling instead of landing in one task.
    """
    dim = users.select(F.col("id").alias("u_id"), F.col("gender").alias("user_gender"),
                       F.col("user_level"), F.col("birthday").alias("u_birthday"), F.lit(True).alias("u_found"))
    joined = sales.join(dim, sales["user_id"] == dim["u_id"], "left")
    age = F.when(F.col("u_found").isNull(), F.lit(missing_age)).otherwise(user_age("dt", F.col("u_birthday")))
    return joined.withColumn("user_age", age.cast("int")).select(*SALE_COLUMNS)


def sale_detail(lines: DataFrame, orders: DataFrame, users: DataFrame,
                max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Wide sale rows from typed lines, typed orders and the current user dimension."""
    return enrich_with_users(join_lines_to_orders(lines, orders, max_gap_seconds), users)


def enrich_at_arrival(matched: DataFrame, versions: DataFrame, missing_age: int = 0) -> DataFrame:
    """Enrich matched rows with the user version known when the row could form.

    ``matched`` carries ``user_id`` and ``as_of`` (the later arrival of its line
    and order); the version with the greatest (arrived_at, partition, offset)
    among those arrived by then is used. Later versions never apply.
    """
    return (users_as_of(versions, matched, "left")
            .withColumnRenamed("gender", "user_gender")
            .withColumn("user_age", F.when(F.col("since").isNull(), F.lit(missing_age))
                        .otherwise(user_age("dt", F.col("birthday"))))
            .drop("since", "birthday"))


def sale_detail_at_arrival(lines: DataFrame, orders: DataFrame, versions: DataFrame,
                           max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Sale rows whose user columns are the version known at the later arrival."""
    matched = join_lines_to_orders(lines, orders, max_gap_seconds).withColumnRenamed("joined_at", "as_of")
    return enrich_at_arrival(matched, versions).select(*SALE_COLUMNS)


def unmatched_order_lines(lines: DataFrame, orders: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Usable line ids that the sale join loses, with the reason and the closest gap."""
    l, o = sale_lines(lines), sale_orders(orders).select("o_id", "o_at")
    pairs = l.join(o, l["order_id"] == o["o_id"], "left")
    gap = F.when(F.col("o_at").isNotNull(), _gap_seconds(F.col("l_at"), F.col("o_at")))
    per_line = (pairs.groupBy("order_detail_id")
                .agg(F.min(F.struct("l_at", "l_tp", "l_to", "order_id"))["order_id"].alias("order_id"),
                     F.min(gap).alias("min_gap_seconds")))
    return (per_line.where(F.col("min_gap_seconds").isNull() | (F.col("min_gap_seconds") > max_gap_seconds))
            .select("order_detail_id", "order_id",
                    F.when(F.col("min_gap_seconds").isNull(), "no_order").otherwise("too_far").alias("reason"),
                    "min_gap_seconds"))


def line_arrival_gaps(lines: DataFrame, orders: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """How far each line's first message arrives from its order's first message.

    One row per band: ``no_order`` (no usable order message), lines more than
    ``max_gap_seconds`` early, early within the limit, late within the limit
    (inclusive), and later than that. Sizes the join buffer and the stream's
    lateness allowance.
    """
    first_line = (sale_lines(lines).groupBy("order_detail_id")
                  .agg(F.min(F.struct("l_at", "l_tp", "l_to", "order_id")).alias("f"))
                  .select(F.col("f")["order_id"].alias("order_id"), F.col("f")["l_at"].alias("l_at")))
    first_order = (sale_orders(orders).groupBy("o_id")
                   .agg(F.min(F.struct("o_at", "o_tp", "o_to")).alias("f"))
                   .select("o_id", F.col("f")["o_at"].alias("o_at")))
    gap = (F.unix_micros("l_at") - F.unix_micros("o_at")) / 1_000_000.0
    band = (F.when(F.col("o_at").isNull(), "no_order")
            .when(gap < -max_gap_seconds, "early_over_limit")
            .when(gap < 0, "early")
            .when(gap <= max_gap_seconds, "late")
            .otherwise("late_over_limit"))
    joined = first_line.join(first_order, first_line["order_id"] == first_order["o_id"], "left")
    return (joined.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min(gap).alias("min_gap_seconds"),
                 F.max(gap).alias("max_gap_seconds")))


def orders_lines_full_outer(lines: DataFrame, order_messages_parsed: DataFrame) -> DataFrame:
    """Every order with its lines, orders without lines and lines without orders.

    Lines without an order id can never match; they bypass the join, so a
    flood of them cannot pile onto the one reducer that null keys hash to.
    """
    orders = (order_messages_parsed.where(F.col("verdict") != "bad_json")
              .where(F.col("id").isNotNull() & (F.col("id") != ""))
              .select(F.col("id").alias("o_id")).distinct())
    ls = (lines.where(F.col("id").isNotNull() & (F.col("id") != ""))
          .select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id")).distinct())
    keyed = ls.where(F.col("l_order_id").isNotNull())
    joined = keyed.join(orders, keyed["l_order_id"] == orders["o_id"], "full_outer")
    side = (F.when(F.col("o_id").isNull(), "line_only")
            .when(F.col("order_detail_id").isNull(), "order_only").otherwise("both"))
    paired = joined.select(F.coalesce("o_id", "l_order_id").alias("order_id"), "order_detail_id", side.alias("side"))
    orphans = ls.where(F.col("l_order_id").isNull()).select(
        F.col("l_order_id").alias("order_id"), "order_detail_id", F.lit("line_only").alias("side"))
    return paired.unionByName(orphans)


def top_skus_by_revenue(lines: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most line revenue on each order date."""
    first_line = (lines.where(F.col("id").isNotNull() & (F.col("id") != ""))
                  .groupBy("id")
                  .agg(F.min(F.struct("arrived_at", "topic_partition", "topic_offset", "order_id", "sku_id",
                                      "order_price_text", "sku_num")).alias("f"))
                  .select(*[F.col("f")[c].alias(c) for c in ("order_id", "sku_id", "order_price_text", "sku_num")]))
    priced = (first_line.withColumn("price", cents("order_price_text", 18))
              .where(F.col("price").isNotNull() & F.col("sku_num").isNotNull())
              .withColumn("revenue", F.col("price") * F.col("sku_num")))
    order_date = (orders.where(F.col("create_date").isNotNull() & F.col("id").isNotNull())
                  .groupBy("id")
                  .agg(F.min(F.struct("arrived_at", "topic_partition", "topic_offset", "create_date"))
                       ["create_date"].alias("create_date")))
    per_sku = (priced.join(order_date, priced["order_id"] == order_date["id"])
               .groupBy("create_date", "sku_id")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")))
    w = Window.partitionBy("create_date").orderBy(F.desc("revenue"), F.asc("sku_id"))
    return (per_sku.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("create_date", F.col("rank").cast("int").alias("rank"), "sku_id", "lines", "revenue"))


def sales_by_user_level(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("dt", "user_level")
            .agg(F.count(F.lit(1)).alias("sale_rows"), F.sum("sku_price").alias("value"),
                 F.count_distinct("user_id").alias("buyers")))
