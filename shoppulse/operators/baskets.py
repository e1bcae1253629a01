"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import pin

# Products of one order that a task pairs with as many others; larger orders are cut into such blocks.
BLOCK_PRODUCTS = 1000


def order_products(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, sku_id) of typed order lines."""
    named = [F.col(c).isNotNull() & (F.col(c) != "") for c in ("order_id", "sku_id")]
    return lines.where(named[0] & named[1]).select("order_id", "sku_id").distinct()


def common_orders(products: DataFrame, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """How many orders hold both of two products, in both directions.

    Every pair is formed once and counted before it is shuffled. An order of more than
    ``block`` products is cut into blocks, and each two blocks are paired on their own, so
    that a huge order spreads over many tasks.
    """
    large = (products.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
             .select("order_id", F.ceil(F.col("n") / block).alias("blocks")))
    cut = (products.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
           .withColumn("own", F.pmod(F.xxhash64("sku_id"), F.col("blocks")))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))))
    left = cut.select("order_id", F.col("own").alias("i"), F.col("other").alias("k"), F.col("sku_id").alias("a"))
    right = cut.select("order_id", F.col("other").alias("i"), F.col("own").alias("k"), F.col("sku_id").alias("b"))
    pairs = left.join(right, ["order_id", "i", "k"]).where(F.col("a") < F.col("b"))
    both = F.inline(F.array(F.struct(F.col("a").alias("sku_id"), F.col("b").alias("also_sku_id")),
                            F.struct(F.col("b").alias("sku_id"), F.col("a").alias("also_sku_id"))))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_orders")).select(both, "common_orders")


def also_bought_products(lines: DataFrame, k: int = 10, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product, the ``k`` products that most orders hold together with it.

    ``share`` is the part of the product's orders that also hold the other. Ties go to the
    smaller product id; repeated lines and quantities make no difference.
    """
    products = pin(order_products(lines))  # read four times
    best = Window.partitionBy("sku_id").orderBy(F.desc("common_orders"), "also_sku_id")
    top = common_orders(products, block).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    orders = products.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    return top.join(orders, "sku_id").select("sku_id", F.col("rank").cast("int").alias("rank"), "also_sku_id",
                                             "common_orders", (F.col("common_orders") / F.col("orders")).alias("share"))


def abandoned_carts(actions: DataFrame, orders: DataFrame, lines: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Products that a user put into the cart and neither removed nor bought at that time or later.

    Only the last of each kind of event matters, so each is a partially aggregated maximum
    per user and product. ``create_time`` of an order is local time without a zone.
    """
    carts = (actions.where(F.col("uid").isNotNull() & F.col("item").isNotNull() & (F.col("item_type") == "sku_id"))
             .groupBy(F.col("uid").alias("user_id"), F.col("item").alias("sku_id"))
             .agg(F.max(F.when(F.col("action_id") == "cart_add", F.col("action_ts"))).alias("added_at"),
                  F.max(F.when(F.col("action_id") == "cart_remove", F.col("action_ts"))).alias("removed_at"))
             .where("added_at IS NOT NULL AND (removed_at IS NULL OR removed_at < added_at)"))
    wall = F.when(F.col("create_date").isNotNull(), F.try_to_timestamp("create_time", F.lit("yyyy-MM-dd HH:mm:ss")))
    placed = (orders.where(F.col("id") != "").select(
        F.col("id").alias("order_id"), "user_id", (F.unix_millis(wall) - offset_hours * 3_600_000).alias("ordered_at"))
        .where("ordered_at IS NOT NULL AND user_id IS NOT NULL"))
    bought = (order_products(lines).join(placed, "order_id").groupBy("user_id", "sku_id")
              .agg(F.max("ordered_at").alias("ordered_at")))
    keys = (carts["user_id"].cast("string") == bought["user_id"]) & (carts["sku_id"] == bought["sku_id"])
    return (carts.join(bought, keys & (bought["ordered_at"] >= carts["added_at"]), "left_anti")
            .select("user_id", "sku_id", "added_at"))
