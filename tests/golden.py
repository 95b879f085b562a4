"""A small hand-worked warehouse: raw rows built here, results worked out by hand.

Two customers, two products, seven orders and a few rate quotes cover the
conversion rules: a weekend day carries Friday's rate, amounts are rounded
per line, a day before the first quote, a day past the calendar and an
unknown currency all convert at 1.0, an order without lines is absent and
an orphan line is dropped.  Names and addresses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import SparkSession

from starmart.sources.raw import RawTables
from starmart.sources.schemas import RAW_SCHEMAS

STAMP = "2026-01-02 01:15:07"

RATE_DOCUMENT = (
    '{"amount": 1.0, "base": "USD", "start_date": "2025-01-02", "end_date": "2025-01-06",'
    ' "rates": {"2025-01-02": {"EUR": 0.96}, "2025-01-03": {"EUR": 0.95, "JPY": 157.5},'
    ' "2025-01-06": {"EUR": 0.97}}}'
)


def golden_raw(spark: SparkSession) -> RawTables:
    def df(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    return RawTables(
        customers=df(
            "raw_customers",
            [
                (1, "mary-jane", "o'neil", "Mary@Example.com", "us", "2024-05-01 10:00:00", STAMP),
                (2, "JOHN", "smith", "john@example.com", " gb", "2024-06-01 11:30:00", STAMP),
            ],
        ),
        products=df(
            "raw_products",
            [
                (1, "Lamp", "Home", Decimal("10.10"), "2023-01-01 00:00:00", STAMP),
                (2, "Mug", "home ", Decimal("19.99"), "2023-01-02 00:00:00", STAMP),
            ],
        ),
        orders=df(
            "raw_orders",
            [
                (1, 1, "2025-01-04 10:00:00", "Delivered", "eur", STAMP),
                (2, 2, "2025-01-03 09:00:00", "placed", "JPY", STAMP),
                (3, 1, "2025-01-01 08:00:00", "cancelled", "EUR", STAMP),
                (4, 2, "2026-02-01 12:00:00", "shipped", "EUR", STAMP),
                (5, 1, "2025-01-05 12:00:00", "placed", "USD", STAMP),
                (6, 2, "2025-01-06 12:00:00", "returned", "CHF", STAMP),
            ],
        ),
        order_items=df(
            "raw_order_items",
            [
                (11, 1, 1, 1, Decimal("10.10"), STAMP),
                (12, 1, 1, 1, Decimal("10.10"), STAMP),
                (21, 2, 2, 3, Decimal("19.99"), STAMP),
                (31, 3, 2, 2, Decimal("19.99"), STAMP),
                (41, 4, 2, 1, Decimal("19.99"), STAMP),
                (61, 6, 1, 1, Decimal("10.10"), STAMP),
                (991, 99, 1, 1, Decimal("10.10"), STAMP),
            ],
        ),
        web_events=df("raw_web_events", []),
        marketing_spend=df("raw_marketing_spend", []),
        fx_payloads=df("fx_payloads", [(1, "rates.json", dt.datetime(2025, 1, 7), RATE_DOCUMENT, STAMP)]),
    )


def golden_traffic(spark: SparkSession) -> RawTables:
    """The same warehouse with visits and marketing spend, made up for the test:
    a full purchase, an anonymous session over midnight, a repeated delivery, an
    id with two versions, a row without a time and one with an impossible day."""
    events = [
        (1, "a", 1.0, "page_view", "/p/1", "2025-01-04T10:00:00"),
        (2, "a", 1.0, "Product_View", "/p/2", "2025-01-04T10:00:30"),
        (3, "a", 1.0, "add_to_cart", "/p/2", "2025-01-04T10:02:00"),
        (4, "a", 1.0, "CHECKOUT", "/p/2", "2025-01-04T10:05:00"),
        (5, "b", None, "page_view", "/p/1", "2025-01-04T23:59:00"),
        (6, "b", None, "page_view", "/p/1", "2025-01-05T00:01:00"),
        (7, "c", 2.0, "search", None, "2025-01-05T08:00:00"),
        (8, "c", 2.0, "page_view", "/p/3", "2025-01-05T08:10:00"),
        (8, "c", 2.0, "page_view", "/p/3", "2025-01-05T08:10:00"),
        (9, "d", 2.0, "page_view", "/p/1", "2025-01-05T09:00:00"),
        (9, "d", 2.0, "search", "/p/1", "2025-01-05T09:00:00"),
        (10, None, 1.0, None, "/p/1", None),
        (11, "e", None, "search", "/p/9", "2025-02-30T00:00:00"),
    ]
    spend = [
        ("2025-01-04", "google_ads", "google_ads_202501", 10.0, 1000, 4.0),
        ("2025-01-05", "Google_Ads", "google_ads_202501", 5.5, 500, 0.0),
        ("2025-01-05", "meta", "meta_202501", None, 100, None),
        ("2025-02-01", "meta", "meta_202502", 30.0, 0, 3.0),
    ]
    table = lambda name, rows: spark.createDataFrame([(*row, STAMP) for row in rows], RAW_SCHEMAS[name])
    return replace(
        golden_raw(spark), web_events=table("raw_web_events", events), marketing_spend=table("raw_marketing_spend", spend)
    )


# Order id -> (fx_rate, gross_amount_usd, gross_amount_local) of the order fact.
EXPECTED_ORDERS = {
    1: (2, Decimal("20.20"), Decimal("19.20")),
    2: (1, Decimal("59.97"), Decimal("9445.28")),
    3: (1, Decimal("39.98"), Decimal("39.98")),
    4: (1, Decimal("19.99"), Decimal("19.99")),
    6: (1, Decimal("10.10"), Decimal("10.10")),
}

EXPECTED_LINE_RATES = {11: 0.95, 12: 0.95, 21: 157.5, 31: 1.0, 41: 1.0, 61: 1.0}
