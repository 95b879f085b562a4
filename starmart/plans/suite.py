"""The declared data-check suite of the warehouse (61 checks).

Twenty checks on staging models, four on intermediate models, twenty-five
on the core dimensions and order facts, eleven on the marketing marts, and
the reconciliation of order totals against their lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.config import ORDER_STATUSES
from starmart.operators.quality import Check, offending_values, reconcile_totals, run_checks


def _unique_not_null(model: str, column: str) -> list[Check]:
    return [Check(model, "unique", column), Check(model, "not_null", column)]


def _rel(model: str, column: str, parent: str, parent_column: str) -> Check:
    return Check(model, "relationships", column, parent=parent, parent_column=parent_column)


STAGING_CHECKS: tuple[Check, ...] = (
    *_unique_not_null("stg_postgres__customers", "customer_id"),
    Check("stg_postgres__customers", "not_null", "email"),
    *_unique_not_null("stg_postgres__products", "product_id"),
    Check("stg_postgres__products", "not_null", "list_price_usd"),
    *_unique_not_null("stg_postgres__orders", "order_id"),
    Check("stg_postgres__orders", "not_null", "customer_id"),
    _rel("stg_postgres__orders", "customer_id", "stg_postgres__customers", "customer_id"),
    Check("stg_postgres__orders", "accepted_values", "order_status", values=ORDER_STATUSES),
    *_unique_not_null("stg_postgres__order_items", "order_item_id"),
    Check("stg_postgres__order_items", "not_null", "order_id"),
    _rel("stg_postgres__order_items", "order_id", "stg_postgres__orders", "order_id"),
    _rel("stg_postgres__order_items", "product_id", "stg_postgres__products", "product_id"),
    *_unique_not_null("stg_s3__web_events", "event_id"),
    Check("stg_s3__marketing_spend", "not_null", "channel"),
    Check("stg_api__fx_rates", "not_null", "rate_to_usd"),
)

INTERMEDIATE_CHECKS: tuple[Check, ...] = (
    Check("int_fx__daily_rates", "not_null", "rate_to_usd"),
    *_unique_not_null("int_order_items__enriched", "order_item_id"),
    Check("int_order_items__enriched", "not_null", "gross_amount_usd"),
)

CORE_MART_CHECKS: tuple[Check, ...] = (
    *_unique_not_null("dim_customers", "customer_key"),
    *_unique_not_null("dim_customers", "customer_id"),
    *_unique_not_null("dim_products", "product_key"),
    *_unique_not_null("dim_products", "product_id"),
    *_unique_not_null("dim_dates", "date_key"),
    *_unique_not_null("dim_dates", "date_day"),
    Check("fct_order_items", "expression", "gross_amount_usd", predicate="gross_amount_usd >= 0"),
    Check("fct_order_items", "expression", "quantity", predicate="quantity > 0"),
    *_unique_not_null("fct_order_items", "order_item_key"),
    _rel("fct_order_items", "customer_key", "dim_customers", "customer_key"),
    _rel("fct_order_items", "product_key", "dim_products", "product_key"),
    _rel("fct_order_items", "order_date_key", "dim_dates", "date_key"),
    Check("fct_order_items", "accepted_values", "order_status", values=ORDER_STATUSES),
    Check("fct_order_items", "not_null", "gross_amount_usd"),
    *_unique_not_null("fct_orders", "order_key"),
    _rel("fct_orders", "customer_key", "dim_customers", "customer_key"),
    _rel("fct_orders", "order_date_key", "dim_dates", "date_key"),
)

MARKETING_MART_CHECKS: tuple[Check, ...] = (
    *_unique_not_null("dim_channels", "channel_key"),
    *_unique_not_null("dim_channels", "channel_name"),
    *_unique_not_null("fct_marketing_spend", "marketing_spend_key"),
    _rel("fct_marketing_spend", "channel_key", "dim_channels", "channel_key"),
    _rel("fct_marketing_spend", "spend_date_key", "dim_dates", "date_key"),
    *_unique_not_null("fct_web_events", "event_id"),
    _rel("fct_web_events", "customer_key", "dim_customers", "customer_key"),
)

ALL_CHECKS: tuple[Check, ...] = STAGING_CHECKS + INTERMEDIATE_CHECKS + CORE_MART_CHECKS + MARKETING_MART_CHECKS

# Models with many ids that are read straight from their source.
READ_DIRECTLY = (
    "stg_postgres__customers", "stg_postgres__orders", "stg_postgres__order_items", "stg_s3__web_events", "dim_customers", "fct_web_events",
)

# The reconciliation is reported under this identity.
RECONCILE_MODEL = "fct_orders"
RECONCILE_CHECK = "reconcile_totals"
RECONCILE_COLUMN = "gross_amount_usd"


def checks_for(models: Sequence[str], checks: Sequence[Check] = ALL_CHECKS) -> tuple[Check, ...]:
    """The declared checks of the given models."""
    wanted = set(models)
    return tuple(c for c in checks if c.model in wanted)


def reconcile_order_totals(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """Orders whose US-dollar total differs by more than a cent from the sum
    of their fact lines: ``order_id, order_total, items_total``."""
    return reconcile_totals(fct_orders, fct_order_items, "order_id", "gross_amount_usd", "0.01")


def reconciliation_result(fct_orders: DataFrame, fct_order_items: DataFrame) -> DataFrame:
    """The reconciliation as one check-result row."""
    failures = reconcile_order_totals(fct_orders, fct_order_items).agg(F.count(F.lit(1)).alias("failures"))
    return failures.select(
        F.lit(RECONCILE_MODEL).alias("model"),
        F.lit(RECONCILE_CHECK).alias("check_name"),
        F.lit(RECONCILE_COLUMN).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


def run_suite(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check] = ALL_CHECKS,
    reconcile: bool = True,
    with_rows: bool = False,
) -> DataFrame:
    """Run ``checks`` and, with ``reconcile``, the order-total reconciliation.

    ``with_rows`` adds each checked model's row count (``model_rows``; NULL
    on the reconciliation row).
    """
    result = run_checks(models, checks, with_rows=with_rows, reread=READ_DIRECTLY)
    if reconcile:
        extra = reconciliation_result(models["fct_orders"], models["fct_order_items"])
        if with_rows:
            extra = extra.withColumn("model_rows", F.lit(None).cast("bigint"))
        result = result.unionByName(extra)
    return result


def failure_details(models: Mapping[str, DataFrame], checks: Sequence[Check] = ALL_CHECKS) -> DataFrame:
    """The offending values behind every failed check, the order-total reconciliation included.

    ``model, check_name, column_name, value, row_count``, as
    :func:`~starmart.operators.quality.offending_values` gives them; an order
    whose total doesn't match its lines is named by its ``order_id``.
    """
    unmatched = reconcile_order_totals(models["fct_orders"], models["fct_order_items"]).select(
        F.lit(RECONCILE_MODEL).alias("model"),
        F.lit(RECONCILE_CHECK).alias("check_name"),
        F.lit(RECONCILE_COLUMN).alias("column_name"),
        F.col("order_id").cast("string").alias("value"),
        F.lit(1).cast("bigint").alias("row_count"),
    )
    return offending_values(models, checks, READ_DIRECTLY).unionByName(unmatched)
