"""The hand-worked warehouse: conversion rules and the checks that fail on it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.plans.models import Models
from starmart.plans.suite import ALL_CHECKS, reconcile_order_totals, run_suite
from tests.golden import EXPECTED_LINE_RATES, EXPECTED_ORDERS, golden_raw


def test_daily_rates_are_dense_and_carried(spark):
    rates = Models(spark, golden_raw(spark)).int_fx__daily_rates
    assert rates.count() == 3 * 368
    nulls = sorted((r.currency, str(r.rate_date)) for r in rates.where(F.col("rate_to_usd").isNull()).collect())
    assert nulls == [
        ("EUR", "2024-12-31"), ("EUR", "2025-01-01"),
        ("JPY", "2024-12-31"), ("JPY", "2025-01-01"), ("JPY", "2025-01-02"),
    ]
    sat = {r.currency: r.rate_to_usd for r in rates.where("rate_date = DATE'2025-01-04'").collect()}
    assert sat == {"EUR": 0.95, "JPY": 157.5, "USD": 1.0}
    assert rates.where("currency = 'EUR' AND rate_date = DATE'2026-01-02'").first().rate_to_usd == 0.97


def test_enriched_lines_convert_per_line(spark):
    m = Models(spark, golden_raw(spark))
    lines = {r.order_item_id: r for r in m.int_order_items__enriched.collect()}
    assert set(lines) == set(EXPECTED_LINE_RATES)
    assert {k: r.fx_rate for k, r in lines.items()} == EXPECTED_LINE_RATES
    assert lines[11].gross_amount_local == Decimal("9.60")
    assert lines[11].order_status == "delivered" and lines[11].currency_code == "EUR"


def test_order_fact(spark):
    m = Models(spark, golden_raw(spark))
    orders = {r.order_id: r for r in m.fct_orders.collect()}
    assert set(orders) == set(EXPECTED_ORDERS)
    for order_id, (lines, usd, local) in EXPECTED_ORDERS.items():
        row = orders[order_id]
        assert (row.num_line_items, row.gross_amount_usd, row.gross_amount_local) == (lines, usd, local)
    assert orders[1].order_date_key == 20250104
    assert orders[1].order_key == "c4ca4238a0b923820dcc509a6f75849b"


def test_customers_are_cleaned(spark):
    rows = {r.customer_id: r for r in Models(spark, golden_raw(spark)).dim_customers.collect()}
    assert rows[1].full_name == "Mary-Jane O'neil"
    assert rows[1].email == "mary@example.com"
    assert rows[2].country_code == " GB"
    assert rows[2].first_name == "John"


def test_exactly_four_checks_fail(spark):
    m = Models(spark, golden_raw(spark))
    results = run_suite(m, ALL_CHECKS, reconcile=True)
    rows = results.collect()
    assert len(rows) == 61
    failing = sorted((r.model, r.check_name, r.column_name, r.failures) for r in rows if r.status == "fail")
    assert failing == [
        ("fct_order_items", "relationships", "order_date_key", 1),
        ("fct_orders", "relationships", "order_date_key", 1),
        ("int_fx__daily_rates", "not_null", "rate_to_usd", 5),
        ("stg_postgres__order_items", "relationships", "order_id", 1),
    ]
    assert reconcile_order_totals(m.fct_orders, m.fct_order_items).count() == 0


def test_reversed_calendar_is_rejected(spark):
    import datetime as dt

    import pytest

    from starmart.operators.relational import date_spine

    with pytest.raises(ValueError):
        date_spine(spark, dt.date(2025, 1, 2), dt.date(2025, 1, 1))
    assert date_spine(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 1)).count() == 1


def test_null_ids_hash_in_order_facts_but_not_in_web_events(spark):
    from starmart.plans.marts import fct_order_items, fct_web_events
    from starmart.plans.staging import stg_s3__web_events
    from starmart.sources.schemas import RAW_WEB_EVENTS

    events = spark.createDataFrame(
        [(1, "s", None, "page_view", "/p/1", "2025-01-01T00:00:00", "x"), (2, "s", 7.0, "Search", "/p/2", None, "x")],
        RAW_WEB_EVENTS,
    )
    rows = {r.event_id: r for r in fct_web_events(stg_s3__web_events(events)).collect()}
    assert rows[1].customer_key is None and rows[1].event_date_key == 20250101
    assert rows[2].customer_key == "8f14e45fceea167a5a36dedd4bea2543" and rows[2].event_date_key is None
    lines = Models(spark, golden_raw(spark)).int_order_items__enriched.withColumn("customer_id", F.lit(None).cast("bigint"))
    assert {r.customer_key for r in fct_order_items(lines).collect()} == {"f14cc5cdce0420f4a5a6b6d9d7b85f39"}
