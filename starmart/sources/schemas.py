"""Declared schemas of the raw layer.  Sources are never read with inference."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("country", StringType()),
    ("created_at", StringType()),
    ("_loaded_at", StringType()),
)

RAW_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("price_usd", DecimalType(10, 2)),
    ("created_at", StringType()),
    ("_loaded_at", StringType()),
)

RAW_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_date", StringType()),
    ("status", StringType()),
    ("currency", StringType()),
    ("_loaded_at", StringType()),
)

RAW_ORDER_ITEMS = _schema(
    ("order_item_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("unit_price_usd", DecimalType(10, 2)),
    ("_loaded_at", StringType()),
)

RAW_WEB_EVENTS = _schema(
    ("event_id", LongType()),
    ("session_id", StringType()),
    ("customer_id", DoubleType()),
    ("event_type", StringType()),
    ("page_url", StringType()),
    ("event_timestamp", StringType()),
    ("_loaded_at", StringType()),
)

RAW_MARKETING_SPEND = _schema(
    ("spend_date", StringType()),
    ("channel", StringType()),
    ("campaign", StringType()),
    ("spend_usd", DoubleType()),
    ("impressions", LongType()),
    ("clicks", DoubleType()),
    ("_loaded_at", StringType()),
)

FX_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("file_name", StringType()),
    ("fetched_at", TimestampNTZType()),
    ("body", StringType()),
    ("_loaded_at", StringType()),
)

# Flattened rate quotes: one row per document, quoted day and currency.
FX_RATES = _schema(
    ("rate_date", StringType()),
    ("base_currency", StringType()),
    ("currency", StringType()),
    ("rate_to_usd", DoubleType()),
)

# Raw table name -> declared schema, in load order.
RAW_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_web_events": RAW_WEB_EVENTS,
    "raw_marketing_spend": RAW_MARKETING_SPEND,
    "fx_payloads": FX_PAYLOADS,
}
