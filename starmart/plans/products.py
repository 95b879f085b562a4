"""What happens to catalogue products: seen, put in the cart, ordered, and how many will be needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.relational import cut_lineage, dealt_by

#: The id in the address of a product's page; what follows ``?`` or ``#`` doesn't matter.
PRODUCT_PAGE = r"^/p/(0|[1-9][0-9]*)(?=[?#]|\z)"
CARTED = "add_to_cart"
#: Weeks that a forecast covers.
HORIZON = 4
#: Numbers of past weeks whose mean may serve as the forecast.
SPANS = (1, 2, 4, 8, 13, 26)


def page_product(url: str) -> Column:
    """The product whose page an address names; NULL for all other addresses."""
    return F.regexp_extract(url, PRODUCT_PAGE, 1).try_cast("bigint")


def abandoned_carts(
    events: DataFrame, orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Products that a customer put in the cart and has not ordered since, with the customer's address.

    ``carted_at`` is the last time.  An order at that very time counts as
    later, whatever became of it.  Both sides are reduced to one row per
    customer and product before they meet.
    """
    carted = (
        events.where((F.col("event_type") == CARTED) & F.col("customer_id").isNotNull() & F.col("event_at").isNotNull())
        .select("customer_id", page_product("page_url").alias("product_id"), "event_at")
        .where("product_id is not null")
        .groupBy("customer_id", "product_id").agg(F.max("event_at").alias("carted_at"))
    )
    bought = (
        items.select("order_id", "product_id").join(orders.select("order_id", "customer_id", "ordered_at"), "order_id")
        .groupBy("customer_id", "product_id").agg(F.max("ordered_at").alias("ordered_at"))
    )
    left = carted.join(bought, ["customer_id", "product_id"], "left").where("ordered_at is null or ordered_at < carted_at")
    return (
        left.join(products.select("product_id", "product_name"), "product_id")
        .join(customers.select("customer_id", "email"), "customer_id")
        .select("customer_id", "product_id", "email", "product_name", "carted_at")
    )


def product_conversion(products: DataFrame, events: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sessions that saw each product's page and that put it in the cart, beside its sales.

    Sales come from the order lines themselves, so repeated rate quotes
    can't multiply them.  Sessions and orders are reduced to one row each
    per product before they are counted.
    """
    seen = events.select("session_id", page_product("page_url").alias("product_id"), (F.col("event_type") == CARTED).alias("carted"))
    sessions = (
        seen.where("product_id is not null and session_id is not null")
        .groupBy("product_id", "session_id").agg(F.bool_or("carted").alias("carted"))
        .groupBy("product_id").agg(F.count("*").alias("viewing_sessions"), F.count_if("carted").alias("carting_sessions"))
    )
    amount = F.col("quantity") * F.col("unit_price_usd")
    sales = (
        items.join(dealt_by(orders.select("order_id"), "order_id"), "order_id", "left_semi")
        .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"), F.sum(amount).alias("revenue_usd"))
        .groupBy("product_id").agg(F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("revenue_usd").alias("revenue_usd"))
    )
    counted = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return products.select("product_id").join(sessions, "product_id", "left").join(sales, "product_id", "left").select(
        "product_id", counted("viewing_sessions"), counted("carting_sessions"),
        (F.col("carting_sessions") / F.col("viewing_sessions")).alias("cart_rate"),
        counted("orders"), counted("units"), F.coalesce("revenue_usd", F.lit(0)).cast("decimal(38,2)").alias("revenue_usd"),
    )


def forecast_product_demand(products: DataFrame, orders: DataFrame, items: DataFrame, forecast_from: dt.date) -> DataFrame:
    """Units of every product expected in each of the four weeks from ``forecast_from``, a Monday.

    The forecast is the product's mean over the last weeks.  How many weeks
    is learned: the number that would have forecast the last four known weeks
    of all products with the least absolute error.  Orders dated
    ``forecast_from`` or later are not looked at.
    """
    if forecast_from.weekday():
        raise ValueError(f"{forecast_from} is not a Monday")
    # Weeks back from the forecast: 1 is the last known week.
    age = F.floor((F.datediff(F.lit(forecast_from), "order_date") + 6) / 7)
    past = orders.select("order_id", age.alias("age")).where(F.col("age").between(1, HORIZON + max(SPANS)))
    units = lambda first, last: F.coalesce(F.sum(F.when(F.col("age").between(first, last), F.col("quantity"))), F.lit(0))
    mean = lambda span, known: F.greatest(units(known + 1, known + span) / span, F.lit(0.0))
    sold = cut_lineage(items.join(past, "order_id").groupBy("product_id").agg(
        F.array(*(mean(span, 0) for span in SPANS)).alias("forecasts"),
        F.array(*(mean(span, HORIZON) for span in SPANS)).alias("earlier"),
        F.array(*(units(week, week) for week in range(1, HORIZON + 1))).alias("actual"),
    ))
    missed = lambda i: F.aggregate("actual", F.lit(0.0), lambda total, week: total + F.abs(week - F.col("earlier")[i]))
    errors = sold.agg(*(F.sum(missed(i)) for i in range(len(SPANS)))).first()
    best = min(range(len(SPANS)), key=lambda i: (errors[i] or 0.0, -i))
    weeks = F.array(*(F.lit(forecast_from + dt.timedelta(weeks=week)) for week in range(HORIZON)))
    expected = sold.select("product_id", F.col("forecasts")[best].alias("predicted_units"))
    return products.select("product_id").join(expected, "product_id", "left").select(
        "product_id", F.explode(weeks).alias("week_start"), F.coalesce("predicted_units", F.lit(0.0)).alias("predicted_units")
    )
