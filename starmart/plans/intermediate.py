"""Intermediate models: the dense daily rate table and enriched order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import BASE_CURRENCY, BROADCAST_ROW_LIMIT, CALENDAR_END, CALENDAR_START, DEFAULT_FX_RATE
from starmart.operators.relational import convert_currency, densify, forward_fill, union_distinct


def int_fx__daily_rates(
    fx: DataFrame,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    base: str = BASE_CURRENCY,
) -> DataFrame:
    """Every calendar day x (quoted currencies and ``base``), rate carried forward.

    ``fx`` is the staged quotes.  A day and currency with k quotes gives k
    rows (duplicates are not merged); quotes dated outside the calendar never
    seed the fill; days before a currency's first quote stay NULL; the base
    currency is always 1.0.  Each row of a day with several quotes shows its
    own quote, and the days after carry the highest of them.  The table is bounded by days x currencies, and
    the forward fill is a window per currency over that one calendar.
    """
    currencies = union_distinct(
        fx.select(F.col("quote_currency").alias("currency")),
        fx.sparkSession.range(1).select(F.lit(base).alias("currency")),
    )
    quotes = fx.select(
        "rate_date",
        F.col("quote_currency").alias("currency"),
        F.col("rate_to_usd").alias("quoted_rate"),
    )
    dense = densify(quotes, currencies, "currency", "rate_date", start, end)
    # Within a day, quoted rows come before unquoted ones: each quoted row
    # keeps its own quote and a NULL row on a quoted day takes that day's.
    # Several quotes on one day are ordered by value, so the day after
    # carries the highest one whatever the partitioning.
    order = ["rate_date", F.col("quoted_rate").isNull(), "quoted_rate"]
    filled = forward_fill(dense, "quoted_rate", ["currency"], order, name="carried_rate")
    return filled.select(
        "rate_date",
        "currency",
        F.when(F.col("currency") == F.lit(base), F.lit(1.0))
        .otherwise(F.col("carried_rate"))
        .cast("double")
        .alias("rate_to_usd"),
    )


def int_order_items__enriched(
    items: DataFrame,
    orders: DataFrame,
    daily_rates: DataFrame,
    default_rate: float | None = DEFAULT_FX_RATE,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Order lines with their header, and amounts in US dollars and local currency.

    Lines join headers on ``order_id`` (inner: lines without a header and
    headers without lines drop out) -- one shuffle of each side on the order
    id.  The daily rate is a broadcast lookup on (order day, currency), so the
    joined lines keep their order-id partitioning for the order fact's
    grouping.  ``gross_amount_usd`` is quantity x unit price rounded to cents;
    the local amount is that rounded amount times the rate, rounded per line.
    """
    headers = orders.select(
        "order_id", "customer_id", "order_date", "ordered_at", "order_status", "currency_code"
    )
    lines = items.join(headers, "order_id", "inner").withColumn(
        "gross_amount_usd",
        F.round(F.col("quantity") * F.col("unit_price_usd"), 2).cast("decimal(18,2)"),
    )
    converted = convert_currency(
        lines,
        daily_rates,
        amount="gross_amount_usd",
        date_col="order_date",
        currency_col="currency_code",
        default_rate=default_rate,
        rate_col="fx_rate",
        out_col="gross_amount_local",
        max_broadcast_rows=max_broadcast_rows,
    )
    return converted.select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "ordered_at",
        "order_status",
        "currency_code",
        "quantity",
        "unit_price_usd",
        "gross_amount_usd",
        "fx_rate",
        "gross_amount_local",
    )
