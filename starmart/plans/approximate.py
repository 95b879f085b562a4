"""Approximate reports: sketches where an exact answer needs a large shuffle.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), whose
per-group state is bounded (at most 2^14 four-bit buckets), so a group's
cost does not grow with its distinct values and partial aggregation merges
sketches map-side.  Small groups stay in the sketch's exact list mode, so
a day with a handful of sessions is counted exactly; beyond that the
relative standard error is about 0.8%, far inside a 5% bound.  Quantiles
use Spark's mergeable percentile sketch with 0.01% rank error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the HyperLogLog sketch's bucket count (2^14 buckets).
DISTINCT_LG_BUCKETS = 14

# Rank accuracy of the percentile sketch: rank error is at most 1/accuracy of rows.
QUANTILE_ACCURACY = 10_000

# Quantiles reported for order values.
ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)

# Share of all clickstream rows at which a signed-in visitor counts as heavy.
HEAVY_VISITOR_SHARE = 0.01


def _n() -> Column:
    return F.count(F.lit(1))


def approx_distinct(col: str, lg_buckets: int = DISTINCT_LG_BUCKETS) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_buckets)).cast("bigint")


def approx_distinct_sessions_daily(fct_web_events: DataFrame, lg_buckets: int = DISTINCT_LG_BUCKETS) -> DataFrame:
    """Per event day: events (exact), estimated distinct sessions and visitors."""
    return fct_web_events.groupBy("event_date_key").agg(
        _n().alias("events"),
        approx_distinct("session_id", lg_buckets).alias("approx_sessions"),
        approx_distinct("customer_key", lg_buckets).alias("approx_customers"),
    )


def approx_distinct_customers_monthly(fct_orders: DataFrame, lg_buckets: int = DISTINCT_LG_BUCKETS) -> DataFrame:
    """Per order month: orders (exact) and estimated distinct customers."""
    return fct_orders.groupBy(F.floor(F.col("order_date_key") / 100).cast("int").alias("order_month")).agg(
        _n().alias("orders"), approx_distinct("customer_key", lg_buckets).alias("approx_customers")
    )


def approx_order_value_quantiles(
    fct_orders: DataFrame,
    quantiles: tuple[float, ...] = ORDER_VALUE_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
    all_label: str = "ALL",
) -> DataFrame:
    """Median, 90th and 99th percentile order value, per currency and overall.

    One rollup pass builds a sketch per currency and one over every order;
    each reported value is an actual order amount of its group.
    """
    per_group = fct_orders.rollup("currency_code").agg(
        F.grouping("currency_code").alias("_all"),
        _n().alias("orders"),
        F.percentile_approx("gross_amount_usd", list(quantiles), accuracy).alias("_values"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_group.select(
        F.when(F.col("_all") == 1, F.lit(all_label)).otherwise(F.col("currency_code")).alias("currency_code"),
        "orders",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))).alias("p"),
    ).select(
        "currency_code",
        F.col("p.q").cast("double").alias("q"),
        "orders",
        F.col("p.value").cast("decimal(28,2)").alias("value"),
    )


def approx_heavy_visitors(fct_web_events: DataFrame, share: float = HEAVY_VISITOR_SHARE) -> DataFrame:
    """Signed-in visitors with at least ``share`` of all clickstream rows.

    Counts per visitor are exact (partial aggregation absorbs the hot
    visitor); the total is a scalar subquery, so no row is collected to the
    driver and nothing is cross-joined.
    """
    total = fct_web_events.agg(_n().alias("total")).scalar()
    per_visitor = (
        fct_web_events.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(_n().alias("approx_events"))
    )
    return per_visitor.where(F.col("approx_events") >= F.lit(share) * total).select(
        "customer_key",
        "approx_events",
        (F.col("approx_events") / total).cast("double").alias("share"),
    )
