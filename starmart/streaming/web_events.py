"""Streaming clickstream jobs: landing, the web-event fact, hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.marts import fct_web_events
from starmart.plans.staging import stg_s3__web_events
from starmart.sources.schemas import RAW_WEB_EVENTS
from starmart.streaming.common import append_to_parquet, file_stream


def land_web_events(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving raw clickstream files to a raw table, unchanged.

    Re-deliveries, repeated ids and late rows all stay: nothing is
    deduplicated or dropped for lateness.
    """
    stream = file_stream(spark, source, RAW_WEB_EVENTS, max_files_per_trigger)
    return append_to_parquet(stream, table_path, checkpoint, available_now, "land_web_events")


def build_fct_web_events(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stage each arriving clickstream row and append its web-event fact row.

    Staging and the fact are row-wise projections, so the stream needs no
    state and the final table equals the batch fact over all input.
    """
    stream = file_stream(spark, source, RAW_WEB_EVENTS, max_files_per_trigger)
    return append_to_parquet(
        fct_web_events(stg_s3__web_events(stream)), table_path, checkpoint, available_now, "fct_web_events"
    )


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events per aligned one-hour window and event type (NULL a group).

    Rows without an event time are not counted.
    """
    return (
        events.where(F.col("event_at").isNotNull())
        .groupBy(F.window("event_at", "1 hour").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), "event_type", "events")
    )


def count_events_hourly(
    spark: SparkSession,
    source: str,
    counts_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Count clickstream events per hour as their files arrive.

    Each micro-batch writes the counts of its own rows to
    ``<counts_path>/batch_id=<id>``, overwriting that folder, so a replayed
    batch rewrites the same rows.  :func:`read_hourly_counts` adds them up.
    The stream keeps no state, and late rows count however late they arrive.
    """
    staged = stg_s3__web_events(file_stream(spark, source, RAW_WEB_EVENTS, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_event_counts(batch).write.mode("overwrite").parquet(f"{counts_path.rstrip('/')}/batch_id={batch_id}")

    writer = (
        staged.writeStream.option("checkpointLocation", checkpoint)
        .queryName("hourly_event_counts")
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Hourly counts over all micro-batches so far."""
    counted = spark.read.parquet(counts_path)
    return counted.groupBy("window_start", "event_type").agg(F.sum("events").alias("events"))
