"""Business reports over the marts.

Every report aggregates a fact before it meets a dimension, so the large
side is collapsed (with map-side partial aggregation, which also absorbs
hot keys such as one customer holding a large share of orders or events)
before any join shuffle.  The calendar, whose size is fixed by its span,
is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import date_key, month_key


def _n() -> Column:
    return F.count(F.lit(1))


def _zero_if_null(c: Column, dtype: str) -> Column:
    return F.coalesce(c, F.lit(0)).cast(dtype)


def _month_of_key(day_key: str) -> Column:
    """``yyyyMM`` from a ``yyyyMMdd`` key (integer division by 100)."""
    return F.floor(F.col(day_key) / 100).cast("int")


def _month_index(month: str) -> Column:
    """Months since year 0 of a ``yyyyMM`` key, for month differences."""
    return F.floor(F.col(month) / 100) * 12 + F.col(month) % 100


def _cost_per_click(spend: Column, clicks: Column, dtype: str) -> Column:
    return F.when(clicks > 0, F.round(spend / clicks, 2)).otherwise(F.lit(0)).cast(dtype)


def _ranked(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition; the rank window then sees only k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# Marketing ---------------------------------------------------------------------


def channel_monthly_performance(fct_marketing_spend: DataFrame, dim_channels: DataFrame) -> DataFrame:
    """Per month and channel: spend, impressions, clicks, click-through rate
    and cost per click over the sums."""
    channels = dim_channels.select("channel_key", "channel_name")
    sums = (
        fct_marketing_spend.groupBy(_month_of_key("spend_date_key").alias("spend_month"), "channel_key")
        .agg(
            F.sum("spend_usd").alias("spend_usd"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
        )
        .join(channels, "channel_key", "inner")
        .groupBy("spend_month", "channel_name")
        .agg(
            _zero_if_null(F.sum("spend_usd"), "decimal(22,2)").alias("spend_usd"),
            _zero_if_null(F.sum("impressions"), "bigint").alias("impressions"),
            _zero_if_null(F.sum("clicks"), "bigint").alias("clicks"),
        )
    )
    return sums.select(
        "spend_month",
        "channel_name",
        "spend_usd",
        "impressions",
        "clicks",
        F.when(F.col("impressions") != 0, F.col("clicks") / F.col("impressions")).cast("double").alias("click_through_rate"),
        _cost_per_click(F.col("spend_usd"), F.col("clicks"), "decimal(22,2)").alias("cost_per_click"),
    )


def campaign_performance(fct_marketing_spend: DataFrame) -> DataFrame:
    """Per campaign: active days, first and last day, spend, impressions,
    clicks and cost per click over the sums."""
    sums = fct_marketing_spend.groupBy("campaign").agg(
        F.min("spend_date").alias("first_spend_date"),
        F.max("spend_date").alias("last_spend_date"),
        F.count_distinct("spend_date").alias("days"),
        _zero_if_null(F.sum("spend_usd"), "decimal(22,2)").alias("spend_usd"),
        _zero_if_null(F.sum("impressions"), "bigint").alias("impressions"),
        _zero_if_null(F.sum("clicks"), "bigint").alias("clicks"),
    )
    return sums.select(
        "campaign",
        "first_spend_date",
        "last_spend_date",
        F.col("days").cast("bigint").alias("days"),
        "spend_usd",
        "impressions",
        "clicks",
        _cost_per_click(F.col("spend_usd"), F.col("clicks"), "decimal(22,2)").alias("cost_per_click"),
    )


# Calendar-day reports ---------------------------------------------------------------


def _orders_by_day(fct_orders: DataFrame) -> DataFrame:
    return fct_orders.groupBy(F.col("order_date_key").alias("date_key")).agg(
        _n().alias("orders"), F.sum("gross_amount_usd").alias("gross_amount_usd")
    )


def _spend_by_day(fct_marketing_spend: DataFrame) -> DataFrame:
    return fct_marketing_spend.groupBy(F.col("spend_date_key").alias("date_key")).agg(
        F.sum("spend_usd").alias("spend_usd")
    )


def daily_spend_vs_revenue(dim_dates: DataFrame, fct_marketing_spend: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Every calendar day: marketing spend beside orders and US-dollar revenue."""
    days = dim_dates.select("date_key", "date_day")
    joined = days.join(_spend_by_day(fct_marketing_spend), "date_key", "left").join(
        _orders_by_day(fct_orders), "date_key", "left"
    )
    spend = _zero_if_null(F.col("spend_usd"), "decimal(22,2)")
    revenue = _zero_if_null(F.col("gross_amount_usd"), "decimal(38,2)")
    return joined.select(
        "date_key",
        "date_day",
        spend.alias("spend_usd"),
        _zero_if_null(F.col("orders"), "bigint").alias("orders"),
        revenue.alias("gross_amount_usd"),
        F.when(spend != 0, revenue.cast("double") / spend.cast("double")).alias("revenue_per_spend"),
    )


def daily_kpis(
    dim_dates: DataFrame,
    fct_orders: DataFrame,
    fct_marketing_spend: DataFrame,
    fct_web_events: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """One row per calendar day: orders, revenue, spend, web events, sessions
    and new customer accounts."""
    web = fct_web_events.groupBy(F.col("event_date_key").alias("date_key")).agg(
        _n().alias("events"), F.count_distinct("session_id").alias("sessions")
    )
    signups = dim_customers.groupBy(date_key("created_at").alias("date_key")).agg(_n().alias("new_customers"))
    joined = (
        dim_dates.select("date_key", "date_day")
        .join(_orders_by_day(fct_orders), "date_key", "left")
        .join(_spend_by_day(fct_marketing_spend), "date_key", "left")
        .join(web, "date_key", "left")
        .join(signups, "date_key", "left")
    )
    return joined.select(
        "date_key",
        "date_day",
        _zero_if_null(F.col("orders"), "bigint").alias("orders"),
        _zero_if_null(F.col("gross_amount_usd"), "decimal(38,2)").alias("gross_amount_usd"),
        _zero_if_null(F.col("spend_usd"), "decimal(22,2)").alias("spend_usd"),
        _zero_if_null(F.col("events"), "bigint").alias("events"),
        _zero_if_null(F.col("sessions"), "bigint").alias("sessions"),
        _zero_if_null(F.col("new_customers"), "bigint").alias("new_customers"),
    )


def daily_revenue_by_currency(fct_orders: DataFrame) -> DataFrame:
    """Per order day and currency: orders and revenue in US dollars and locally."""
    return fct_orders.groupBy("order_date_key", "currency_code").agg(
        _n().alias("orders"),
        F.sum("gross_amount_usd").cast("decimal(38,2)").alias("gross_amount_usd"),
        F.sum("gross_amount_local").cast("decimal(38,2)").alias("gross_amount_local"),
    )


def weekend_weekday_revenue(fct_orders: DataFrame, dim_dates: DataFrame) -> DataFrame:
    """Orders and revenue on weekend days versus weekdays of the calendar.

    Orders are first counted per day; the calendar has one row per day of
    its fixed span, so it is broadcast.
    """
    dates = F.broadcast(dim_dates.select("date_key", "is_weekend"))
    per_day = _orders_by_day(fct_orders).join(dates, "date_key", "inner")
    return per_day.groupBy("is_weekend").agg(
        _n().alias("days"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("gross_amount_usd").cast("decimal(38,2)").alias("gross_amount_usd"),
    )


# Web traffic ------------------------------------------------------------------------


def web_event_type_daily(fct_web_events: DataFrame) -> DataFrame:
    """Per day and event type: events, distinct sessions and known visitors.

    Events are first counted per session and visitor, so the two distinct
    counts copy a row per session, not per event.
    """
    visits = fct_web_events.groupBy("event_date_key", "event_type", "session_id", "customer_key").agg(_n().alias("events"))
    return visits.groupBy("event_date_key", "event_type").agg(
        F.sum("events").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("customer_key").alias("known_customers"),
    )


def anonymous_traffic_daily(fct_web_events: DataFrame) -> DataFrame:
    """Per day: events, events of visitors not signed in, and their share."""
    counts = fct_web_events.groupBy("event_date_key").agg(
        _n().alias("events"), F.count_if(F.col("customer_key").isNull()).alias("anonymous_events")
    )
    return counts.withColumn("anonymous_share", (F.col("anonymous_events") / F.col("events")).cast("double"))


def session_summary(fct_web_events: DataFrame) -> DataFrame:
    """Per session: visitor, events, first and last event time, duration and
    whether it reached checkout."""
    sessions = fct_web_events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.max("customer_key").alias("customer_key"),
        _n().alias("events"),
        F.min("event_at").alias("first_event_at"),
        F.max("event_at").alias("last_event_at"),
        F.max(F.coalesce(F.col("event_type") == F.lit("checkout"), F.lit(False))).alias("checkout"),
    )
    return sessions.select(
        "session_id",
        "customer_key",
        "events",
        "first_event_at",
        "last_event_at",
        F.timestamp_diff("SECOND", F.col("first_event_at"), F.col("last_event_at")).cast("bigint").alias("duration_seconds"),
        "checkout",
    )


def session_funnel_daily(fct_web_events: DataFrame) -> DataFrame:
    """Per day of a session's first event: sessions reaching product view,
    add to cart and checkout (order of events ignored)."""

    def reached(step: str) -> Column:
        return F.max(F.coalesce(F.col("event_type") == F.lit(step), F.lit(False)))

    sessions = (
        fct_web_events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("event_at").alias("first_event_at"),
            reached("product_view").alias("viewed"),
            reached("add_to_cart").alias("carted"),
            reached("checkout").alias("checked_out"),
        )
        .where(F.col("first_event_at").isNotNull())
    )
    return sessions.groupBy(date_key("first_event_at").alias("session_date_key")).agg(
        _n().alias("sessions"),
        F.count_if("viewed").alias("viewed"),
        F.count_if("carted").alias("carted"),
        F.count_if("checked_out").alias("checked_out"),
    )


def customer_web_activity(fct_web_events: DataFrame) -> DataFrame:
    """Per signed-in visitor: events, sessions, page views, first and last activity."""
    return (
        fct_web_events.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            _n().alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_if(F.col("event_type") == F.lit("page_view")).alias("page_views"),
            F.min("event_at").alias("first_event_at"),
            F.max("event_at").alias("last_event_at"),
        )
    )


def top_pages(fct_web_events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested exact page addresses."""
    views = fct_web_events.where(F.col("page_url").isNotNull()).groupBy("page_url").agg(_n().alias("views"))
    return _ranked(views, k, [F.col("views").desc(), F.col("page_url").asc()]).select("rank", "page_url", "views")


# Orders and customers -------------------------------------------------------------


def fx_monthly_average_rates(daily_rates: DataFrame) -> DataFrame:
    """Per month and currency: mean, lowest and highest daily rate, and days
    with a rate."""
    return daily_rates.groupBy(month_key("rate_date").alias("month"), "currency").agg(
        F.avg("rate_to_usd").alias("avg_rate"),
        F.min("rate_to_usd").alias("min_rate"),
        F.max("rate_to_usd").alias("max_rate"),
        F.count_distinct(F.when(F.col("rate_to_usd").isNotNull(), F.col("rate_date"))).alias("days_with_rate"),
    )


def monthly_revenue_by_category(fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per month and staged category: lines, units and US-dollar revenue.

    Lines are first summed per (month, product), which collapses the large
    fact (and its hot product) before the product lookup.
    """
    per_product = fct_order_items.groupBy(_month_of_key("order_date_key").alias("order_month"), "product_key").agg(
        _n().alias("lines"), F.sum("quantity").alias("quantity"), F.sum("gross_amount_usd").alias("gross_amount_usd")
    )
    products = dim_products.select("product_key", "category")
    return (
        per_product.join(products, "product_key", "left")
        .groupBy("order_month", "category")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("gross_amount_usd").cast("decimal(38,2)").alias("gross_amount_usd"),
        )
    )


def revenue_by_country_month(fct_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per month and staged country code: orders, distinct customers and revenue.

    Orders are first summed per (month, customer), so the customer lookup
    joins at most one row per customer and month.
    """
    per_customer = fct_orders.groupBy(_month_of_key("order_date_key").alias("order_month"), "customer_key").agg(
        _n().alias("orders"), F.sum("gross_amount_usd").alias("gross_amount_usd")
    )
    customers = dim_customers.select("customer_key", "country_code")
    return (
        per_customer.join(customers, "customer_key", "left")
        .groupBy("order_month", "country_code")
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.count_distinct("customer_key").alias("customers"),
            F.sum("gross_amount_usd").cast("decimal(38,2)").alias("gross_amount_usd"),
        )
    )


def order_status_monthly(fct_orders: DataFrame) -> DataFrame:
    """Per month and staged order status: orders and revenue."""
    return fct_orders.groupBy(_month_of_key("order_date_key").alias("order_month"), "order_status").agg(
        _n().alias("orders"), F.sum("gross_amount_usd").cast("decimal(38,2)").alias("gross_amount_usd")
    )


def top_products_by_revenue(fct_order_items: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest US-dollar line revenue."""
    per_product = fct_order_items.groupBy("product_key").agg(
        F.sum("gross_amount_usd").cast("decimal(38,2)").alias("revenue"), _n().alias("lines")
    )
    top = _ranked(per_product, k, [F.col("revenue").desc(), F.col("product_key").asc()])
    names = dim_products.join(F.broadcast(top.select("product_key")), "product_key", "left_semi").select(
        "product_key", "product_id", "product_name", "category"
    )
    return top.join(names, "product_key", "left").select(
        "rank", "product_key", "product_id", "product_name", "category", "lines", "revenue"
    )


def top_customers_by_revenue(fct_orders: DataFrame, dim_customers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest US-dollar order revenue."""
    per_customer = fct_orders.groupBy("customer_key").agg(
        _n().alias("orders"), F.sum("gross_amount_usd").cast("decimal(38,2)").alias("revenue")
    )
    top = _ranked(per_customer, k, [F.col("revenue").desc(), F.col("customer_key").asc()])
    names = dim_customers.join(F.broadcast(top.select("customer_key")), "customer_key", "left_semi").select(
        "customer_key", "customer_id", "full_name", "country_code"
    )
    return top.join(names, "customer_key", "left").select(
        "rank", "customer_key", "customer_id", "full_name", "country_code", "orders", "revenue"
    )


def customer_order_summary(fct_orders: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order day, units and revenue."""
    return fct_orders.groupBy("customer_key").agg(
        _n().alias("orders"),
        F.min("order_date_key").alias("first_order_date_key"),
        F.max("order_date_key").alias("last_order_date_key"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("gross_amount_usd").cast("decimal(38,2)").alias("gross_amount_usd"),
    )


def customer_cohort_retention(fct_orders: DataFrame) -> DataFrame:
    """Customers grouped by month of first order, counted as active in each
    later calendar month they ordered in.

    Orders collapse to distinct (customer, month) pairs first, so the
    per-customer window holds at most one row per month.
    """
    months = fct_orders.select("customer_key", _month_of_key("order_date_key").alias("order_month")).distinct()
    active = months.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_key"))
    ).withColumn("months_since", (_month_index("order_month") - _month_index("cohort_month")).cast("int"))
    counts = active.groupBy("cohort_month", "months_since").agg(_n().alias("active_customers"))
    sizes = counts.where(F.col("months_since") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month", "left").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def new_customers_by_month(dim_customers: DataFrame) -> DataFrame:
    """Sign-ups per month of account creation and staged country code."""
    return dim_customers.groupBy(month_key("created_at").alias("created_month"), "country_code").agg(
        _n().alias("customers")
    )


def order_size_distribution(fct_orders: DataFrame) -> DataFrame:
    """Per number of lines: orders, units and revenue."""
    return fct_orders.groupBy("num_line_items").agg(
        _n().alias("orders"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("gross_amount_usd").cast("decimal(38,2)").alias("gross_amount_usd"),
    )


def customer_360(dim_customers: DataFrame, fct_orders: DataFrame, fct_web_events: DataFrame) -> DataFrame:
    """One row per customer: profile, order totals and web activity.

    Both facts are aggregated per customer key before the joins, so each
    join matches at most one row per customer.
    """
    orders = fct_orders.groupBy("customer_key").agg(
        _n().alias("orders"),
        F.sum("gross_amount_usd").alias("gross_amount_usd"),
        F.max("order_date_key").alias("last_order_date_key"),
    )
    web = (
        fct_web_events.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            _n().alias("web_events"),
            F.count_distinct("session_id").alias("sessions"),
            F.max("event_at").alias("last_event_at"),
        )
    )
    joined = (
        dim_customers.select("customer_key", "customer_id", "full_name", "country_code")
        .join(orders, "customer_key", "left")
        .join(web, "customer_key", "left")
    )
    return joined.select(
        "customer_key",
        "customer_id",
        "full_name",
        "country_code",
        _zero_if_null(F.col("orders"), "bigint").alias("orders"),
        _zero_if_null(F.col("gross_amount_usd"), "decimal(38,2)").alias("gross_amount_usd"),
        "last_order_date_key",
        _zero_if_null(F.col("web_events"), "bigint").alias("web_events"),
        _zero_if_null(F.col("sessions"), "bigint").alias("sessions"),
        "last_event_at",
    )


def product_return_rates(fct_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per month and staged category: lines, returned and cancelled lines,
    their shares, and the US-dollar revenue of returned lines.

    Lines are first counted per (month, product, status), which collapses the
    fact before the product lookup.
    """
    status = F.col("order_status")
    per_product = fct_order_items.groupBy(_month_of_key("order_date_key").alias("order_month"), "product_key").agg(
        _n().alias("lines"),
        F.count_if(status == F.lit("returned")).alias("returned_lines"),
        F.count_if(status == F.lit("cancelled")).alias("cancelled_lines"),
        F.sum(F.when(status == F.lit("returned"), F.col("gross_amount_usd"))).alias("returned_usd"),
    )
    per_category = (
        per_product.join(dim_products.select("product_key", "category"), "product_key", "left")
        .groupBy("order_month", "category")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("returned_lines").cast("bigint").alias("returned_lines"),
            F.sum("cancelled_lines").cast("bigint").alias("cancelled_lines"),
            _zero_if_null(F.sum("returned_usd"), "decimal(38,2)").alias("returned_usd"),
        )
    )
    return per_category.select(
        "order_month",
        "category",
        "lines",
        "returned_lines",
        "cancelled_lines",
        (F.col("returned_lines") / F.col("lines")).cast("double").alias("return_rate"),
        (F.col("cancelled_lines") / F.col("lines")).cast("double").alias("cancel_rate"),
        "returned_usd",
    )


def customer_first_touch(dim_customers: DataFrame, fct_web_events: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Per customer: first web activity, first order day, and the whole days
    from the first visit to the first order (negative when the first order
    came before any recorded visit; NULL when either is missing).

    Both facts are reduced to one row per customer key before the joins.
    """
    visits = (
        fct_web_events.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.min("event_at").alias("first_event_at"))
    )
    orders = fct_orders.groupBy("customer_key").agg(F.min("order_date_key").alias("first_order_date_key"))
    joined = (
        dim_customers.select("customer_key", "customer_id", "created_at")
        .join(visits, "customer_key", "left")
        .join(orders, "customer_key", "left")
    )
    first_order_day = F.to_date(F.col("first_order_date_key").cast("string"), "yyyyMMdd")
    return joined.select(
        "customer_key",
        "customer_id",
        "created_at",
        "first_event_at",
        "first_order_date_key",
        F.datediff(first_order_day, F.to_date("first_event_at")).cast("int").alias("days_to_first_order"),
    )
