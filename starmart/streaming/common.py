"""Shared pieces of the streaming jobs: sources, checkpoints, sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder``, read as a stream in arrival order."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_to_parquet(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Append a stateless stream to a Parquet folder, exactly once.

    The file sink commits each micro-batch in its own metadata log keyed by
    batch id, and the checkpoint records source progress, so a restart
    neither loses nor repeats rows.
    """
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()
