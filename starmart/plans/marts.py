"""Mart models: the dimensions and facts of the star schema.

Facts never look up a dimension: every key is a hash of natural ids
computed in a projection, so building a fact adds no join and no shuffle
beyond what its own grain needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import CALENDAR_END, CALENDAR_START
from starmart.functions import date_key, day_of_week, is_weekend, safe_ratio, surrogate_key
from starmart.operators.relational import date_spine


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per staged customer, with a hashed key and the full name
    (NULL when either name part is NULL)."""
    return customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email",
        "country_code",
        "created_at",
    )


def dim_products(products: DataFrame) -> DataFrame:
    """One row per staged product, with a hashed key."""
    return products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product_name",
        "category",
        "list_price_usd",
        "created_at",
    )


def dim_dates(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """The calendar: one row per day with its key, parts, English short names
    and a weekend flag (Sunday is day 0)."""
    d = F.col("date_day")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.monthname(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        day_of_week(d).alias("day_of_week"),
        F.dayname(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_channels(spend: DataFrame) -> DataFrame:
    """The distinct staged channels (NULL counts as one), with a hashed key."""
    return (
        spend.select(F.col("channel").alias("channel_name"))
        .distinct()
        .select(surrogate_key("channel_name").alias("channel_key"), "channel_name")
    )


def fct_order_items(enriched: DataFrame) -> DataFrame:
    """Order-line fact at the grain of the enriched lines, with line,
    customer, product and date keys; natural customer and product ids are
    not carried."""
    return enriched.select(
        surrogate_key("order_item_id").alias("order_item_key"),
        "order_item_id",
        "order_id",
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("product_id").alias("product_key"),
        date_key("order_date").alias("order_date_key"),
        "order_status",
        "currency_code",
        "quantity",
        "unit_price_usd",
        "gross_amount_usd",
        "fx_rate",
        "gross_amount_local",
    )


def fct_orders(enriched: DataFrame) -> DataFrame:
    """Order fact: one row per order that has lines.

    Sums the per-line rounded amounts without re-rounding.  The grouping keys
    start with ``order_id``, so after the line-to-header join (partitioned on
    ``order_id``) the aggregation needs no further shuffle.
    """
    grouped = enriched.groupBy(
        "order_id", "customer_id", "order_date", "order_status", "currency_code"
    ).agg(
        F.count(F.lit(1)).alias("num_line_items"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("gross_amount_usd").cast("decimal(28,2)").alias("gross_amount_usd"),
        F.sum("gross_amount_local").cast("decimal(28,2)").alias("gross_amount_local"),
    )
    return grouped.select(
        surrogate_key("order_id").alias("order_key"),
        "order_id",
        surrogate_key("customer_id").alias("customer_key"),
        date_key("order_date").alias("order_date_key"),
        "order_status",
        "currency_code",
        F.col("num_line_items").cast("bigint").alias("num_line_items"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        "gross_amount_usd",
        "gross_amount_local",
    )


def fct_marketing_spend(spend: DataFrame) -> DataFrame:
    """Spend fact: one row per staged spend row (nothing aggregated), keyed on
    (day, channel) without the campaign, with cost per click."""
    return spend.select(
        surrogate_key("spend_date", "channel").alias("marketing_spend_key"),
        surrogate_key("channel").alias("channel_key"),
        date_key("spend_date").alias("spend_date_key"),
        "spend_date",
        "campaign",
        "spend_usd",
        "impressions",
        "clicks",
        safe_ratio("spend_usd", "clicks", 12, 2).alias("cost_per_click"),
    )


def fct_web_events(events: DataFrame) -> DataFrame:
    """Web-event fact: one row per staged event; anonymous events keep a NULL
    customer key (no sentinel hash), and a NULL event time a NULL date key."""
    return events.select(
        "event_id",
        "session_id",
        F.when(F.col("customer_id").isNotNull(), surrogate_key("customer_id")).alias("customer_key"),
        date_key("event_at").alias("event_date_key"),
        "event_type",
        "page_url",
        "event_at",
    )
