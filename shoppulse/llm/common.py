"""Helpers shared by the text operators: staged tables, size-checked joins, words."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.session import scratch_path

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A joined side is broadcast only if it was counted and has no more rows than this.
BROADCAST_ROWS = 1_000_000


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage with files that every executor can read, so a lost executor
    costs its running tasks only and the table is computed once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(small: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a staged table of narrow rows for broadcast if its row count proves it small.

    A larger table is returned as it is, and Spark joins by shuffle.
    """
    return F.broadcast(small) if small.count() <= limit else small


def white_words(text: Column) -> Column:
    """Words of ``text`` between ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter alone."""
    return F.translate(text, UPPER, LOWER)


def importable(spark: SparkSession) -> None:
    """Let Python workers import this package from where the calling program found it.

    Executors on other machines need it installed or shipped with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = spark.sparkContext.environment
    known = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in known:
        env["PYTHONPATH"] = os.pathsep.join([*known, root])


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with functions of this package."""
    importable(df.sparkSession)
    return df.mapInArrow(func, schema)


def copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text an earlier one has.

    Returns ``doc_id``, ``first`` (the smallest such id) and ``text_key``, the text's ``xxhash64``.
    """
    text = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"), F.length("text").alias("n"))
    keys = staged(docs.select("doc_id", text.alias("key")), "text-keys")
    first = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    # Staged, so that a text with very many copies can be split over tasks.
    return (keys.join(sized(staged(first.select("key", "first"), "repeated-texts")), "key").where(F.col("doc_id") > F.col("first"))
            .select("doc_id", "first", F.col("key.a").alias("text_key")).distinct())
