"""Rate documents applied to a stored order fact, against the fact built anew after each document."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from starmart.plans import rate_updates
from starmart.plans.models import Models
from starmart.plans.rate_updates import DAILY_RATES, changed_rates
from starmart.sources.raw import RawTables
from tests.compare import diff_rows

STAMP = "2026-01-03 06:00:00"


def _document(number, rates):
    return (number, f"{number}.json", dt.datetime(2025, 1, number), json.dumps({"base": "USD", "rates": rates}), STAMP)


# Rates, orders and lines made up for the test: a repeated quote, a wrong shape, an empty document, a new currency.
DOCUMENTS = [
    _document(1, {"2025-01-02": {"EUR": 0.9, "GBP": 0.8}}),
    _document(2, {"EUR": 0.5}),
    _document(3, {}),
    _document(4, {"2025-03-03": {"EUR": 0.7, "CHF": 0.95}}),
    _document(5, {"2025-01-02": {"EUR": 0.91}}),
]
ORDERS = [
    (1, 7, "2025-01-02 10:00:00", "placed", "EUR", STAMP),
    (2, 7, "2025-02-01 10:00:00", "Shipped", "eur", STAMP),
    (3, 8, "2025-03-05 10:00:00", "placed", "CHF", STAMP),
    (4, 8, "2025-03-05 11:00:00", "placed", "USD", STAMP),
    (5, 9, "2024-06-01 11:00:00", "placed", "EUR", STAMP),
    (6, 9, "2025-03-03 11:00:00", "placed", "GBP", STAMP),
]
LINES = [(10 * order + n, order, 3, n, 9.99 + order, STAMP) for order in (1, 2, 3, 4, 5, 6, 99) for n in (1, 2)]


def _raw(spark, data_root, documents):
    from decimal import Decimal

    given = RawTables.from_parquet(spark, str(data_root / "sf0.001"))
    lines = [(*row[:4], Decimal(str(round(row[4], 2))), row[5]) for row in LINES]
    return RawTables(
        given.customers, given.products, spark.createDataFrame(ORDERS, given.orders.schema),
        spark.createDataFrame(lines, given.order_items.schema), given.web_events, given.marketing_spend,
        spark.createDataFrame(documents, given.fx_payloads.schema),
    )


def _fact_anew(spark, raw, documents):
    """The order fact from so many documents, by order id."""
    tables = RawTables(**{**vars(raw), "fx_payloads": spark.createDataFrame(documents, raw.fx_payloads.schema)})
    return {row.order_id: row for row in Models(spark, tables).fct_orders.collect()}


def _apply(folder, raw, documents=None):
    m = Models(raw.orders.sparkSession, raw)
    return rate_updates.apply_rate_documents(folder, m.stg_postgres__order_items, m.stg_postgres__orders, documents or raw.fx_payloads)


@pytest.fixture(scope="module")
def expected(spark, data_root):
    """The changes and the last fact, from facts built anew after each document."""
    raw, changes = _raw(spark, data_root, DOCUMENTS), []
    facts = [_fact_anew(spark, raw, DOCUMENTS[:n]) for n in range(len(DOCUMENTS) + 1)]
    for document, before, after in zip(DOCUMENTS, facts, facts[1:]):
        changed = defaultdict(list)
        for order, row in after.items():
            if row != before[order]:
                changed[row.currency_code].append((before[order], row))
        for currency, pairs in changed.items():
            changes.append((
                document[0], currency, len(pairs), len({new.order_date_key for _, new in pairs}),
                sum(new.gross_amount_usd - old.gross_amount_usd for old, new in pairs),
                sum(new.gross_amount_local - old.gross_amount_local for old, new in pairs),
            ))
    return raw, changes, list(facts[-1].values())


def test_changes_and_fact_equal_facts_built_anew(spark, scratch, expected):
    raw, changes, fact = expected
    folder = str(scratch / "rate_updates" / "all")
    assert not diff_rows(_apply(folder, raw).collect(), changes)
    assert {row[0] for row in changes} == {1, 4, 5}
    assert not diff_rows(rate_updates.current_orders(spark, folder).collect(), fact)
    assert not diff_rows(_apply(folder, raw).collect(), changes)


def test_days_that_a_document_does_not_affect_stay_untouched(spark, scratch, expected):
    folder = scratch / "rate_updates" / "all"
    _apply(str(folder), expected[0])
    written = lambda version: {row.day for row in spark.read.parquet(str(folder / "fact" / f"version={version}")).collect()}
    assert written(0) == {20240601, 20250102, 20250201, 20250303, 20250305}
    assert written(4) == {20250303, 20250305}
    assert not any((folder / "fact" / f"version={version}").exists() for version in (2, 3))


def test_a_document_that_stopped_before_its_log_entry_is_applied_anew(spark, scratch, expected, monkeypatch):
    raw, changes, fact = expected
    folder = str(scratch / "rate_updates" / "stopped")
    note = rate_updates._note

    def stop(spark, folder, version, payload_id, days):
        if payload_id == 4:
            raise KeyboardInterrupt
        return note(spark, folder, version, payload_id, days)

    monkeypatch.setattr(rate_updates, "_note", stop)
    with pytest.raises(KeyboardInterrupt):
        _apply(folder, raw)
    monkeypatch.undo()
    assert not diff_rows(_apply(folder, raw).collect(), changes)
    assert not diff_rows(rate_updates.current_orders(spark, folder).collect(), fact)


def test_no_orders_and_no_documents(spark, scratch, expected):
    raw = expected[0]
    empty = RawTables(**{**vars(raw), "orders": raw.orders.where("false"), "fx_payloads": raw.fx_payloads.where("false")})
    folder = str(scratch / "rate_updates" / "empty")
    assert _apply(folder, empty).count() == 0
    assert _apply(folder, empty, raw.fx_payloads).count() == 0
    assert rate_updates.current_orders(spark, folder).count() == 0


def test_only_currencies_with_other_rates_are_converted_anew(spark):
    day = dt.date(2025, 3, 1)
    rates = lambda eur: spark.createDataFrame([(day, "USD", [1.0]), (day, "GBP", [0.8]), (day, "EUR", [eur])], DAILY_RATES)
    assert changed_rates(rates(0.9), rates(0.95)) == ([20250301], ["EUR"])
