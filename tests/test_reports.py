"""Reports over the hand-worked warehouse, compared with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starmart.plans import diagnostics, reports, warehouse
from starmart.plans.models import Models
from starmart.plans.staging import unreadable_event_times
from tests.golden import golden_traffic

FIRST, SECOND = "c4ca4238a0b923820dcc509a6f75849b", "c81e728d9d4c2f636f067f89cc14862c"  # keys of customers 1 and 2
usd = Decimal


@pytest.fixture(scope="module")
def m(spark):
    return Models(spark, golden_traffic(spark))


def rows(df, *columns):
    """The rows, or the named columns of them, in any order."""
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def expect(*expected):
    return sorted(expected, key=repr)


def test_traffic_by_day(m):
    assert rows(reports.web_event_type_daily(m.fct_web_events)) == expect(
        (20250104, "page_view", 2, 2, 1), (20250104, "product_view", 1, 1, 1), (20250104, "add_to_cart", 1, 1, 1),
        (20250104, "checkout", 1, 1, 1), (20250105, "search", 2, 2, 1), (20250105, "page_view", 4, 3, 1),
        (None, None, 1, 0, 1), (None, "search", 1, 1, 0),
    )
    assert rows(reports.anonymous_traffic_daily(m.fct_web_events)) == expect((20250104, 5, 1, 0.2), (20250105, 6, 1, 1 / 6), (None, 2, 1, 0.5))


def test_sessions(m):
    found = reports.session_summary(m.fct_web_events)
    assert rows(found, "session_id", "customer_key", "events", "duration_seconds", "checkout") == expect(
        ("a", FIRST, 4, 300, True), ("b", None, 2, 120, False), ("c", SECOND, 3, 600, False),
        ("d", SECOND, 2, 0, False), ("e", None, 1, None, False),
    )
    assert rows(reports.session_funnel_daily(m.fct_web_events)) == expect((20250104, 2, 1, 1, 1), (20250105, 2, 0, 0, 0))


def test_visitors_and_pages(m):
    found = reports.customer_web_activity(m.fct_web_events)
    assert rows(found, "customer_key", "events", "sessions", "page_views") == expect((FIRST, 5, 1, 1), (SECOND, 5, 2, 3))
    assert rows(reports.top_pages(m.fct_web_events, 2)) == expect((1, "/p/1", 6), (2, "/p/2", 3))


def test_repeated_event_ids_and_unreadable_times(m):
    assert rows(diagnostics.duplicate_event_ids(m.stg_s3__web_events)) == expect((8, 2, 1), (9, 2, 2))
    assert unreadable_event_times(m.raw.web_events) == 1


def test_the_build_logs_unreadable_times(spark, m, monkeypatch, caplog):
    monkeypatch.setattr(warehouse, "_build_all", lambda *args: None)
    warehouse.build_warehouse(spark, m.raw, marts_database="marts_logged")
    assert "1 clickstream rows have an unreadable event time" in caplog.text


def test_marketing(m):
    assert rows(reports.channel_monthly_performance(m.fct_marketing_spend, m.dim_channels)) == expect(
        (202501, "google_ads", usd("15.50"), 1500, 4, 4 / 1500, usd("3.88")),
        (202501, "meta", usd("0.00"), 100, 0, 0.0, usd("0.00")),
        (202502, "meta", usd("30.00"), 0, 3, None, usd("10.00")),
    )
    day = lambda month, number: dt.date(2025, month, number)
    assert rows(reports.campaign_performance(m.fct_marketing_spend)) == expect(
        ("google_ads_202501", day(1, 4), day(1, 5), 2, usd("15.50"), 1500, 4, usd("3.88")),
        ("meta_202501", day(1, 5), day(1, 5), 1, usd("0.00"), 100, 0, usd("0.00")),
        ("meta_202502", day(2, 1), day(2, 1), 1, usd("30.00"), 0, 3, usd("10.00")),
    )


def test_calendar_days(m):
    busy = "date_key in (20250104, 20250105)"
    spend = reports.daily_spend_vs_revenue(m.dim_dates, m.fct_marketing_spend, m.fct_orders)
    assert spend.count() == 368
    assert rows(spend.where(busy).drop("date_day")) == expect(
        (20250104, usd("10.00"), 1, usd("20.20"), 2.02), (20250105, usd("5.50"), 0, usd("0.00"), 0.0)
    )
    kpis = reports.daily_kpis(m.dim_dates, m.fct_orders, m.fct_marketing_spend, m.fct_web_events, m.dim_customers)
    assert rows(kpis.where(busy).drop("date_day")) == expect(
        (20250104, 1, usd("20.20"), usd("10.00"), 5, 2, 0), (20250105, 0, usd("0.00"), usd("5.50"), 6, 3, 0)
    )


def test_orders(m):
    assert rows(reports.order_status_monthly(m.fct_orders)) == expect(
        (202501, "delivered", 1, usd("20.20")), (202501, "placed", 1, usd("59.97")), (202501, "cancelled", 1, usd("39.98")),
        (202501, "returned", 1, usd("10.10")), (202602, "shipped", 1, usd("19.99")),
    )
    assert rows(reports.order_size_distribution(m.fct_orders)) == expect((2, 1, 2, usd("20.20")), (1, 4, 7, usd("130.04")))
    assert rows(reports.revenue_by_country_month(m.fct_orders, m.dim_customers)) == expect(
        (202501, "US", 2, 1, usd("60.18")), (202501, " GB", 2, 1, usd("70.07")), (202602, " GB", 1, 1, usd("19.99"))
    )
    products = reports.top_products_by_revenue(m.fct_order_items, m.dim_products)
    assert rows(products, "rank", "product_id", "lines", "revenue") == expect((1, 2, 3, usd("119.94")), (2, 1, 3, usd("30.30")))


def test_customers(m):
    top = reports.top_customers_by_revenue(m.fct_orders, m.dim_customers)
    assert rows(top, "rank", "customer_id", "orders", "revenue") == expect((1, 2, 3, usd("90.06")), (2, 1, 2, usd("60.18")))
    assert rows(reports.customer_cohort_retention(m.fct_orders)) == expect((202501, 0, 2, 2), (202501, 13, 1, 2))
    whole = reports.customer_360(m.dim_customers, m.fct_orders, m.fct_web_events)
    assert rows(whole, "customer_id", "orders", "gross_amount_usd", "last_order_date_key", "web_events", "sessions") == expect(
        (1, 2, usd("60.18"), 20250104, 5, 1), (2, 3, usd("90.06"), 20260201, 5, 2)
    )
    touched = reports.customer_first_touch(m.dim_customers, m.fct_web_events, m.fct_orders)
    assert rows(touched, "customer_id", "first_order_date_key", "days_to_first_order") == expect((1, 20250101, -3), (2, 20250103, -2))
