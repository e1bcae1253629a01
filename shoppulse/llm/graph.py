"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """``doc_id`` and ``component_id``, the smallest id reachable, for every node of edges ``a``, ``b``.

    In each pass all nodes next to a node, and it, are linked to the smallest of
    them instead, first for larger neighbours and then for smaller ones. Links only
    ever move, so their number stays bounded, and long chains shrink by half. It ends
    when every node is linked to its smallest one alone.
    """
    current = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct(), "links")
    before = None
    while True:
        mark = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before:
            return current.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        before = mark
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = staged(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("m").alias("b"))
        current = staged(small.where("a <> b").distinct(), "links")
