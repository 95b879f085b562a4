"""Streaming enrichment of arriving order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.intermediate import int_order_items__enriched
from starmart.plans.staging import stg_postgres__order_items
from starmart.sources.schemas import RAW_ORDER_ITEMS
from starmart.streaming.common import append_to_parquet, file_stream


def enrich_order_lines(
    spark: SparkSession,
    source: str,
    orders: DataFrame,
    daily_rates: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stage arriving order lines and enrich them with header and daily rate.

    ``orders`` (staged headers) and ``daily_rates`` are tables: each
    micro-batch joins its lines to them by the batch rules of the enriched
    model (inner join to headers, broadcast rate lookup), and the file sink
    appends the result exactly once.
    """
    lines = stg_postgres__order_items(file_stream(spark, source, RAW_ORDER_ITEMS, max_files_per_trigger))
    enriched = int_order_items__enriched(lines, orders, daily_rates)
    return append_to_parquet(enriched, table_path, checkpoint, available_now, "enrich_order_lines")
