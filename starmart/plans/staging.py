"""Staging models: one typed, case-normalised projection per raw table.

Every staging model keeps every input row -- nothing is filtered, trimmed
or deduplicated -- and drops the ``_loaded_at`` stamp.  Each is a single
``select`` over its scan, so it adds no shuffle and only the columns a
consumer uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions import as_money, parse_event_time, parse_timestamp, title_case, whole_number


def stg_postgres__customers(raw: DataFrame) -> DataFrame:
    """Customer accounts with title-cased names, lower-cased e-mail and
    upper-cased country code; ``created_at`` typed."""
    return raw.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        title_case("first_name").alias("first_name"),
        title_case("last_name").alias("last_name"),
        F.lower("email").alias("email"),
        F.upper("country").alias("country_code"),
        parse_timestamp("created_at").alias("created_at"),
    )


def stg_postgres__products(raw: DataFrame) -> DataFrame:
    """Product catalogue with the list price in cents; names and categories
    untouched."""
    return raw.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("product_name"),
        F.col("category"),
        F.col("price_usd").cast("decimal(10,2)").alias("list_price_usd"),
        parse_timestamp("created_at").alias("created_at"),
    )


def stg_postgres__orders(raw: DataFrame) -> DataFrame:
    """Order headers: ``order_date`` text gives both the order time and its
    calendar date; status lower-cased and currency upper-cased, untrimmed."""
    ordered_at = parse_timestamp("order_date")
    return raw.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        ordered_at.alias("ordered_at"),
        F.to_date(ordered_at).alias("order_date"),
        F.lower("status").alias("order_status"),
        F.upper("currency").alias("currency_code"),
    )


def stg_postgres__order_items(raw: DataFrame) -> DataFrame:
    """Order lines, every line kept (zero or negative quantities and lines of
    missing orders included)."""
    return raw.select(
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("unit_price_usd").cast("decimal(10,2)").alias("unit_price_usd"),
    )


def stg_s3__web_events(raw: DataFrame, unreadable: Observation | str | None = None) -> DataFrame:
    """Clickstream with integer customer ids and strictly parsed event times.

    The float customer id is rounded to the nearest integer (``7.0`` gives
    7) so its hashed key matches the customer's.  Copies and repeated ids
    stay.  When ``unreadable`` is given (an Observation, or a metric name
    reported to the session's query listeners), the same pass counts, as
    ``unreadable_event_times``, the rows whose time text is present but does
    not parse; the rows themselves are listed by the quarantine diagnostic.
    """
    staged = raw.select(
        F.col("event_id").cast("bigint").alias("event_id"),
        F.col("session_id"),
        whole_number("customer_id").alias("customer_id"),
        F.lower("event_type").alias("event_type"),
        F.col("page_url"),
        parse_event_time("event_timestamp").alias("event_at"),
        F.col("event_timestamp").isNotNull().alias("_has_time"),
    )
    if unreadable is not None:
        staged = staged.observe(
            unreadable,
            F.count_if(F.col("_has_time") & F.col("event_at").isNull()).alias("unreadable_event_times"),
        )
    return staged.drop("_has_time")


def unreadable_event_times(raw: DataFrame) -> int:
    """How many raw clickstream rows have a time text that does not parse; reads that column only."""
    time = F.col("event_timestamp")
    return raw.where(time.isNotNull() & parse_event_time("event_timestamp").isNull()).count()


def stg_s3__marketing_spend(raw: DataFrame) -> DataFrame:
    """Spend feed typed: date, spend in cents, whole clicks; channel
    lower-cased but untrimmed; copies and second campaigns kept."""
    return raw.select(
        F.col("spend_date").try_cast("date").alias("spend_date"),
        F.lower("channel").alias("channel"),
        F.col("campaign"),
        as_money("spend_usd", 12).alias("spend_usd"),
        F.col("impressions").cast("bigint").alias("impressions"),
        whole_number("clicks").alias("clicks"),
    )


def stg_api__fx_rates(quotes: DataFrame) -> DataFrame:
    """Flattened rate quotes typed, currency codes upper-cased; repeated
    quotes for a day and currency are all kept."""
    return quotes.select(
        F.col("rate_date").try_cast("date").alias("rate_date"),
        F.upper("base_currency").alias("base_currency"),
        F.upper("currency").alias("quote_currency"),
        F.col("rate_to_usd").cast("double").alias("rate_to_usd"),
    )
