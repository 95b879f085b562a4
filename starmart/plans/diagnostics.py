"""Diagnostics: the rows and groups behind known data problems.

Each function takes staged (or raw) DataFrames and returns the offending
rows or one row per offending group.  Groupings count with partial
aggregation, so a hot key is collapsed on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import BASE_CURRENCY, ORDER_CURRENCIES, ORDER_STATUSES
from starmart.functions import month_key, parse_event_time
from starmart.operators.quality import Check, run_checks
from starmart.operators.relational import broadcast_if_small


def _count() -> F.Column:
    return F.count(F.lit(1))


SOURCE_CONSTRAINTS: tuple[Check, ...] = (
    *(
        Check(table, "not_null", column)
        for table, columns in (
            ("raw_customers", ("customer_id", "first_name", "last_name", "email", "country", "created_at")),
            ("raw_products", ("product_id", "product_name", "category", "price_usd", "created_at")),
            ("raw_orders", ("order_id", "customer_id", "order_date", "status", "currency")),
            ("raw_order_items", ("order_item_id", "order_id", "product_id", "quantity", "unit_price_usd")),
        )
        for column in columns
    ),
    Check("raw_customers", "primary_key", "customer_id"),
    Check("raw_products", "primary_key", "product_id"),
    Check("raw_orders", "primary_key", "order_id"),
    Check("raw_order_items", "primary_key", "order_item_id"),
    Check("raw_customers", "unique_rows", "email", name="unique"),
    Check("raw_orders", "relationships", "customer_id", parent="raw_customers", parent_column="customer_id", name="foreign_key"),
    Check("raw_order_items", "relationships", "order_id", parent="raw_orders", parent_column="order_id", name="foreign_key"),
    Check("raw_order_items", "relationships", "product_id", parent="raw_products", parent_column="product_id", name="foreign_key"),
)


def check_source_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """The order database's declared constraints, checked on its extracts.

    Not-null on every column but the load stamp, the four primary keys
    (rows NULL or shared), the exact-text unique e-mail (rows sharing one)
    and three foreign keys (rows whose non-NULL value has no parent).
    """
    return run_checks(tables, SOURCE_CONSTRAINTS).select(
        F.col("model").alias("table_name"),
        F.col("check_name").alias("constraint_type"),
        "column_name",
        "failures",
        "status",
    )


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged lines whose order is missing from the staged headers."""
    return items.join(orders.select("order_id"), "order_id", "left_anti").select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price_usd"
    )


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Staged headers that no staged line refers to."""
    return orders.join(items.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "order_status", "currency_code"
    )


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """E-mails (lower-cased when staged) held by more than one account."""
    return (
        customers.groupBy("email")
        .agg(
            _count().alias("accounts"),
            F.min("customer_id").alias("first_customer_id"),
            F.max("customer_id").alias("last_customer_id"),
        )
        .where((F.col("accounts") > 1) & F.col("email").isNotNull())
    )


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Event ids on more than one staged row: copies and distinct versions.

    Versions compare (session, customer, type, page, time) with NULL equal
    to NULL, by a 64-bit hash, so page addresses are not shuffled.  Rows are
    first counted per (id, version), so a heavily re-delivered id is
    collapsed map-side before the id-level shuffle.
    """
    compared = ("session_id", "customer_id", "event_type", "page_url", "event_at")
    # The hash skips NULLs; the flags tell which columns they are in.
    version = F.xxhash64(*compared, *(F.col(c).isNull() for c in compared))
    per_version = events.groupBy("event_id", version.alias("version")).agg(_count().alias("n"))
    return (
        per_version.groupBy("event_id")
        .agg(F.sum("n").cast("bigint").alias("copies"), _count().cast("bigint").alias("versions"))
        .where(F.col("copies") > 1)
        .select("event_id", "copies", "versions")
    )


def repeated_rate_quotes(fx: DataFrame) -> DataFrame:
    """Quoted (day, currency) pairs with more than one staged quote."""
    return (
        fx.groupBy("rate_date", "quote_currency")
        .agg(_count().alias("quotes"), F.min("rate_to_usd").alias("min_rate"), F.max("rate_to_usd").alias("max_rate"))
        .where(F.col("quotes") > 1)
    )


def spend_grain_violations(spend: DataFrame) -> DataFrame:
    """Staged (day, channel) pairs with more than one spend row."""
    return (
        spend.groupBy("spend_date", "channel")
        .agg(_count().alias("spend_rows"), F.count_distinct("campaign").alias("campaigns"))
        .where(F.col("spend_rows") > 1)
    )


def nonconforming_order_codes(orders: DataFrame) -> DataFrame:
    """Staged statuses and currency codes outside the known lists, with counts."""
    status = orders.where(~F.col("order_status").isin(*ORDER_STATUSES)).select(
        F.lit("order_status").alias("column_name"), F.col("order_status").alias("value")
    )
    currency = orders.where(~F.col("currency_code").isin(*ORDER_CURRENCIES)).select(
        F.lit("currency_code").alias("column_name"), F.col("currency_code").alias("value")
    )
    return status.unionByName(currency).groupBy("column_name", "value").agg(_count().alias("orders"))


def missing_rate_conversions(enriched: DataFrame, daily_rates: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Non-base-currency lines that found no non-NULL daily rate, per currency.

    The known rates are bounded by calendar days x currencies, so after a
    size check the anti join broadcasts them and the lines are not shuffled.
    """
    known = (
        daily_rates.where(F.col("rate_to_usd").isNotNull())
        .select(F.col("rate_date").alias("order_date"), F.col("currency").alias("currency_code"))
        .distinct()
    )
    missing = enriched.where(F.col("currency_code") != F.lit(base)).join(
        broadcast_if_small(known), ["order_date", "currency_code"], "left_anti"
    )
    return missing.groupBy("currency_code").agg(
        _count().alias("lines"), F.sum("gross_amount_usd").cast("decimal(28,2)").alias("gross_amount_usd")
    )


def fx_conversion_audit(
    enriched: DataFrame, daily_rates: DataFrame, fx: DataFrame, base: str = BASE_CURRENCY
) -> DataFrame:
    """How each converted line got its rate, per currency and order month.

    ``basis`` is 'base' for the base currency, 'quoted' when the order day has
    a staged non-NULL quote for the currency, 'carried' when the daily table
    carried an earlier quote to that day, and 'default' when no rate was
    found and the default was used.  The day sets are bounded by calendar
    days x currencies and are broadcast after a size check.
    """
    quoted = (
        fx.where(F.col("rate_to_usd").isNotNull())
        .select(F.col("rate_date").alias("order_date"), F.col("quote_currency").alias("currency_code"), F.lit(True).alias("quoted"))
        .distinct()
    )
    rated = (
        daily_rates.where(F.col("rate_to_usd").isNotNull())
        .select(F.col("rate_date").alias("order_date"), F.col("currency").alias("currency_code"), F.lit(True).alias("rated"))
        .distinct()
    )
    lines = enriched.join(broadcast_if_small(quoted), ["order_date", "currency_code"], "left").join(
        broadcast_if_small(rated), ["order_date", "currency_code"], "left"
    )
    basis = (
        F.when(F.col("currency_code") == F.lit(base), F.lit("base"))
        .when(F.col("quoted"), F.lit("quoted"))
        .when(F.col("rated"), F.lit("carried"))
        .otherwise(F.lit("default"))
    )
    return lines.groupBy(
        "currency_code", month_key("order_date").alias("order_month"), basis.alias("basis")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("gross_amount_usd").cast("decimal(28,2)").alias("gross_amount_usd"),
        F.sum("gross_amount_local").cast("decimal(28,2)").alias("gross_amount_local"),
    )


def fx_fill_gaps(daily_rates: DataFrame, fx: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Per non-base currency: calendar days quoted, carried forward, or empty.

    Each day counts once however many rows it has.
    """
    quoted = (
        fx.where(F.col("rate_to_usd").isNotNull())
        .select("rate_date", F.col("quote_currency").alias("currency"), F.lit(True).alias("quoted"))
        .distinct()
    )
    per_day = (
        daily_rates.where(F.col("currency") != F.lit(base))
        .groupBy("rate_date", "currency")
        .agg(F.max(F.col("rate_to_usd").isNotNull()).alias("has_rate"))
        .join(quoted, ["rate_date", "currency"], "left")
    )
    quoted_day = F.coalesce(F.col("quoted"), F.lit(False))
    return per_day.groupBy("currency").agg(
        F.count_if(quoted_day).alias("quoted_days"),
        F.count_if(~quoted_day & F.col("has_rate")).alias("filled_days"),
        F.count_if(~F.col("has_rate")).alias("null_days"),
    )


def web_event_load_batches(raw_events: DataFrame) -> DataFrame:
    """Per clickstream load: rows, distinct ids, event-time span and unreadable times."""
    event_at = parse_event_time("event_timestamp")
    return (
        raw_events.select("_loaded_at", "event_id", event_at.alias("event_at"))
        .groupBy("_loaded_at")
        .agg(
            _count().alias("rows"),
            F.count_distinct("event_id").alias("distinct_event_ids"),
            F.min("event_at").alias("min_event_at"),
            F.max("event_at").alias("max_event_at"),
            F.count_if(F.col("event_at").isNull()).alias("null_event_at"),
        )
    )


def late_web_events(raw_events: DataFrame) -> DataFrame:
    """Per event day and type, the rows that came in a later load than they were due in.

    An event is due in the first load whose date is after its own day.
    There are as many loads as deliveries, so their times fit in one row.
    """
    events = raw_events.select(
        parse_event_time("event_timestamp").cast("date").alias("day"),
        F.lower("event_type").alias("event_type"),
        F.col("_loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )
    loads = events.agg(F.array_sort(F.collect_set("loaded_at")).alias("loads"))
    due = F.get(F.filter("loads", lambda load: load.cast("date") > F.col("day")), F.lit(0))
    return (
        events.groupBy("day", "event_type", "loaded_at")
        .agg(_count().alias("n"))
        .crossJoin(F.broadcast(loads))
        .where(F.col("loaded_at") > due)
        .groupBy(F.date_format("day", "yyyyMMdd").cast("int").alias("event_date_key"), "event_type")
        .agg(F.sum("n").alias("late_rows"))
    )


def quarantined_web_events(raw_events: DataFrame) -> DataFrame:
    """Raw clickstream rows whose event time is present but unreadable."""
    return raw_events.where(
        F.col("event_timestamp").isNotNull() & parse_event_time("event_timestamp").isNull()
    ).select("event_id", "session_id", "customer_id", "event_type", "page_url", "event_timestamp", "_loaded_at")


def reconcile_orders_to_source(order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Orders whose lines or revenue in the order fact differ from the order database's own lines.

    Both totals are worked out apart: ``source_*`` from the raw lines alone,
    ``fact_*`` from the finished fact, 0 where it lacks the order.  Lines
    without a header show as lost, lines multiplied on the way as surplus.
    """
    money = "decimal(28,2)"
    source = order_items.groupBy("order_id").agg(
        _count().alias("source_lines"),
        F.sum(F.col("quantity") * F.col("unit_price_usd")).cast(money).alias("source_amount_usd"),
    )
    fact = fct_orders.select(
        "order_id", F.col("num_line_items").alias("fact_lines"), F.col("gross_amount_usd").cast(money).alias("fact_amount_usd")
    )
    numbers = [F.coalesce(c, F.lit(0).cast(t)).alias(c) for c, t in (
        ("source_lines", "bigint"), ("fact_lines", "bigint"), ("source_amount_usd", money), ("fact_amount_usd", money))]
    both = source.join(fact, "order_id", "full").select("order_id", *numbers)
    difference = (F.col("fact_amount_usd") - F.col("source_amount_usd")).cast(money)
    return both.withColumn("difference_usd", difference).where((F.col("source_lines") != F.col("fact_lines")) | (difference != 0))
