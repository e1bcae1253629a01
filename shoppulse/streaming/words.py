"""Running word counts stored together with read progress."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse import schemas
from shoppulse.operators.words import word_count
from shoppulse.sinks.tables import read_or_none, write_batch
from shoppulse.streaming.common import read_stream, run_of, start_batches

COMMIT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("run", T.StringType()),
    T.StructField("batch_id", T.LongType())])


def word_count_exactly_once(spark: SparkSession, texts_path: str, out: str, checkpoint: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Add each batch's word counts to the stored totals, with the read progress.

    A batch's counts and the files it read (with their rows) are one write into
    the batch's own folder: both commit or neither does, and a replay rewrites the
    same folder. A new checkpoint on the same output skips the files that earlier
    runs counted; without stored progress it starts from the beginning of the input.
    """
    @cache
    def counted_before(run: str) -> DataFrame | None:
        commits = read_or_none(spark, out, COMMIT_SCHEMA)
        if commits is None:
            return None
        return commits.where((F.col("run") != run) & (F.col("kind") == "file")).select(F.col("word").alias("file"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = run_of(batch)
        known = counted_before(run)
        fresh = (batch if known is None else batch.join(known, "file", "left_anti")).persist()
        counts = word_count(fresh).select(F.lit("count").alias("kind"), "word", "count")
        progress = fresh.groupBy("file").count().select(F.lit("file").alias("kind"), F.col("file").alias("word"), "count")
        write_batch(counts.unionByName(progress), f"{out}/run={run}", batch_id)
        fresh.unpersist()

    source = (read_stream(spark, texts_path, schemas.DOCUMENTS, max_files_per_trigger)
              .select("*", F.col("_metadata.file_path").alias("file")))
    return start_batches(source, handle, checkpoint, trigger, "word_count")


def read_word_totals(spark: SparkSession, out: str) -> DataFrame:
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(out)
    return (commits.where(F.col("kind") == "count").groupBy("word")
            .agg(F.sum("count").cast("bigint").alias("count")))
