"""What customers did before and beside an order: campaigns followed, products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPANIONS = 10
CAMPAIGN_PARAMETER = "utm_campaign"


def url_parameter(url: str, name: str) -> Column:
    """The first non-empty value of a parameter in an address's query, as written; NULL without one.

    The query follows the first ``?`` and ends at the first ``#`` of the address.
    """
    page = F.substring_index(url, "#", 1)
    query = F.when(F.instr(page, "?") > 0, F.substring(page, F.instr(page, "?") + 1, F.length(page)))
    given = F.filter(F.split(query, "&"), lambda p: p.startswith(f"{name}=") & (F.length(p) > len(name) + 1))
    return F.substring(F.get(given, F.lit(0)), len(name) + 2, 1 << 30)


def last_before(asked: DataFrame, seen: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """``asked`` with the ``value`` that ``seen`` last had for the same ``key`` at or before ``at``.

    Among several values at one instant the greatest counts.  A key's history
    is cut into days: each day is searched by itself, and what the days
    before ended with is worked out from one row a day, so a key with a
    large share of all rows is spread over as many tasks as it has days.
    Rows of ``asked`` without a key or a time get NULL.
    """
    day = F.to_date(at).alias("_day")
    known = seen.where(F.col(key).isNotNull() & F.col(at).isNotNull() & F.col(value).isNotNull())
    marks = known.groupBy(key, at).agg(F.max(value).alias(value)).select(key, at, day, value, F.lit(None).alias("_row"))
    rows = asked.select(key, at, day, F.lit(None).cast(seen.schema[value].dataType).alias(value), F.struct(*asked.columns).alias("_row"))
    both = marks.withColumn("_row", F.col("_row").cast(rows.schema["_row"].dataType)).unionByName(rows)
    so_far = Window.partitionBy(key, "_day").orderBy(at, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = both.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).where("_row is not null")

    days = both.groupBy(key, "_day").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")).where("_carried is not null")
    return same_day.join(carried, [key, "_day"], "left").select("_row.*", F.coalesce(value, "_carried").alias(value))


def campaign_attributed_revenue(fct_orders: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders, customers and revenue of each campaign whose link the buyer last followed before ordering.

    Every order counts once: for the campaign of its customer's latest visit
    with a campaign parameter, however long ago, or for NULL.
    """
    buyers = orders.select("order_id", "customer_id", F.col("ordered_at").alias("at"))
    placed = fct_orders.select("order_id", "gross_amount_usd").join(buyers, "order_id", "left")
    visits = events.select("customer_id", F.col("event_at").alias("at"), url_parameter("page_url", CAMPAIGN_PARAMETER).alias(CAMPAIGN_PARAMETER))
    credited = last_before(placed, visits, "customer_id", "at", CAMPAIGN_PARAMETER)
    return credited.groupBy(CAMPAIGN_PARAMETER).agg(
        F.count("*").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("gross_amount_usd").cast("decimal(38,2)").alias("gross_amount_usd"),
    )


def products_bought_together(items: DataFrame, orders: DataFrame, companions: int = COMPANIONS) -> DataFrame:
    """For each product, the others that share most orders with it.

    ``product_id, rank, companion_id, shared_orders, share``, the share being
    of the product's own orders; ties go to the smaller companion.  Products
    are gathered once an order, pairs are counted before they are moved, and
    each task keeps only a product's best candidates, so a product on many
    orders is no task of its own.
    """
    known = items.select("order_id", "product_id").join(orders.select("order_id"), "order_id", "left_semi")
    baskets = known.where("product_id is not null").groupBy("order_id").agg(F.collect_set("product_id").alias("basket"))
    each = baskets.select("basket", F.explode("basket").alias("product_id"))
    pairs = each.select("product_id", F.explode("basket").alias("companion_id")).where("product_id <> companion_id")
    shared = pairs.groupBy("product_id", "companion_id").agg(F.count("*").alias("shared_orders"))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "companion_id")
    ranked = shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions)
    own = each.groupBy("product_id").agg(F.count("*").alias("own_orders"))
    return ranked.join(own, "product_id").select(
        "product_id", "rank", "companion_id", "shared_orders", (F.col("shared_orders") / F.col("own_orders")).alias("share")
    )
