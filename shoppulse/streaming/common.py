"""Stream sources and triggers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream, files taken oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_batches(df: DataFrame, handler, checkpoint: str, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` for every micro-batch."""
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_of(batch: DataFrame) -> str:
    """Id of the stream that hands out ``batch``.

    It is kept in the checkpoint: a restart has the same one, a new checkpoint another.
    """
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has drained its input, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
