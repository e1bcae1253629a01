"""Sharding: a two-pass external shuffle into shards of equal row counts.

The first pass scatters records into buckets that fit in memory, by a seeded
hash. The second shuffles each bucket (Fisher-Yates, Spark's ``shuffle``) and
writes it. Buckets in order form one random order of all records, which is cut
into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.common import sized, staged
from shoppulse.session import scratch_path

SHARDS = 24
BUCKET_BYTES = 16 << 20


def _shard(rank: Column, rows: int, shards: int) -> tuple[Column, Column]:
    """Shard of a rank and the place in it; the first ``rows % shards`` shards hold one row more."""
    each, more = divmod(rows, shards)
    edge = more * (each + 1)
    early = rank < edge
    late = rank - F.lit(edge)
    shard = F.when(early, F.floor(rank / (each + 1))).otherwise(more + F.floor(late / max(each, 1)))
    slot = F.when(early, rank % (each + 1)).otherwise(late % max(each, 1))
    return shard.cast("int"), slot.cast("long")


def write_shards(docs: DataFrame, path: str | None = None, shards: int = SHARDS, seed: int = 7,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` shuffled, one ``shard=N`` folder per shard, and return the written table.

    Each row gains ``shard`` and ``slot``, its place in the shard, gapless from 0;
    columns of those names in the input are replaced. Null texts are kept and
    repeated rows stay repeated. An empty table gives empty shards. Without
    ``path`` the shards are written below the shared work folder.
    """
    spark = docs.sparkSession
    path = path or scratch_path(spark, "shards")
    docs = docs.drop("shard", "slot")
    key = F.xxhash64(F.lit(seed), "doc_id")
    total = docs.agg(F.count("*"), F.sum(F.coalesce(F.octet_length("text"), F.lit(0)))).first()
    rows, buckets = total[0], max(1, -(-(total[1] or 0) // bucket_bytes))
    bucket = F.pmod(key, F.lit(buckets)).cast("int").alias("_bucket")
    # Where each bucket starts in the common order: one small row per bucket.
    starts = docs.select(bucket).groupBy("_bucket").count().select(
        "_bucket", (F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")).alias("_start"))
    starts = sized(staged(starts, "bucket-starts"))
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    # Sorted before it is shuffled, so that a task run again writes the same order.
    order = F.struct(key.alias("k"), record.alias("row"))
    filled = docs.select(bucket, order.alias("_item")).groupBy("_bucket").agg(F.sort_array(F.collect_list("_item")).alias("_items"))
    mixed = (filled.join(starts, "_bucket")
             .select("_start", F.posexplode(F.shuffle("_items", seed)).alias("_at", "_item")))
    shard, slot = _shard(F.col("_start") + F.col("_at"), rows, shards)
    out = mixed.select("_item.row.*", slot.alias("slot"), shard.alias("shard"))
    out.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return spark.read.schema(out.schema).parquet(path)
