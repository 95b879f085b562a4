"""Erasing customers from stored tables: what goes, what stays, and a stop in between."""

from __future__ import annotations

import pytest

from starmart.functions.columns import surrogate_key
from starmart.plans import erasure
from starmart.sources.landing import overwrite_table, warehouse_root


def _store(spark, name):
    """Small stored tables made up for the test; customers 7 and 8 ask to be erased."""
    raw, marts = f"{name}_raw", f"{name}_marts"
    rows = lambda values, names: spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
    overwrite_table(rows("(7, 'Ann'), (7, 'Ann'), (1, 'Bo')", "CUSTOMER_ID, FIRST_NAME"), raw, "customers")
    orders = rows("(1, 7), (2, 1), (3, NULL), (4, 7)", "ORDER_ID, CUSTOMER_ID")
    overwrite_table(orders, raw, "orders", bucket_by=("ORDER_ID", 2))
    overwrite_table(rows("(1, 7.0D), (2, 8.0D), (3, NULL), (4, 1.0D)", "EVENT_ID, CUSTOMER_ID"), raw, "web_events")
    overwrite_table(orders.select("ORDER_ID", surrogate_key("CUSTOMER_ID").alias("customer_key")), marts, "fct_orders")
    return raw, marts


REPORT = {
    "raw_customers": (3, 2, 0, 1), "raw_orders": (4, 0, 2, 4), "raw_web_events": (4, 0, 2, 4), "fct_orders": (4, 0, 2, 4),
}


def _requests(spark):
    return spark.sql("SELECT * FROM VALUES (7), (8), (8), (NULL) AS t(customer_id)")


def _check(spark, raw, marts):
    assert [tuple(row) for row in spark.table(f"{raw}.customers").collect()] == [(1, "Bo")]
    assert {tuple(row) for row in spark.table(f"{raw}.orders").collect()} == {(1, None), (2, 1), (3, None), (4, None)}
    assert {tuple(row) for row in spark.table(f"{raw}.web_events").collect()} == {(1, None), (2, None), (3, None), (4, 1.0)}
    keys = dict(spark.table(f"{marts}.fct_orders").collect())
    assert keys[1] == keys[3] == keys[4] != keys[2]
    assert erasure._buckets(spark, f"{raw}.orders") == ("ORDER_ID", 2)
    assert not [t.name for t in spark.catalog.listTables(raw) if "erased" in t.name]
    places = (f"{warehouse_root(spark)}/{raw}.db/customers{ending}" for ending in ("", "__erased"))
    assert sorted(spark.read.parquet(place).count() for place in places) == [0, 1]  # nothing but Bo is in storage


def test_rows_go_or_lose_their_customer(spark):
    raw, marts = _store(spark, "erase")
    report = erasure.erase_customers(_requests(spark), raw, marts).collect()
    assert {row[0]: tuple(row[1:]) for row in report} == REPORT
    _check(spark, raw, marts)


def test_a_stop_while_a_table_is_replaced_loses_nothing(spark, monkeypatch):
    raw, marts = _store(spark, "erase_stopped")
    store = erasure.overwrite_table

    def stop(df, database, table, **how):
        if table == "orders":
            spark.sql(f"DROP TABLE {database}.{table}")  # as a replacement that has just begun
            raise RuntimeError("stopped")
        return store(df, database, table, **how)

    monkeypatch.setattr(erasure, "overwrite_table", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_customers(_requests(spark), raw, marts)
    monkeypatch.undo()
    erasure.erase_customers(_requests(spark), raw, marts)
    _check(spark, raw, marts)


def test_rows_are_written_once(spark, monkeypatch):
    raw, marts = _store(spark, "erase_once")
    store, written = erasure.overwrite_table, []
    monkeypatch.setattr(erasure, "overwrite_table", lambda *args, **how: written.append(store(*args, **how)))
    erasure.erase_customers(_requests(spark), raw, marts)
    assert sum(written) == sum(rows_after for *_, rows_after in REPORT.values())


def test_later_requests_leave_no_older_rows(spark):
    raw, marts = _store(spark, "erase_again")
    erasure.erase_customers(_requests(spark), raw, marts)
    report = erasure.erase_customers(spark.sql("SELECT 1 AS customer_id"), raw, marts).collect()
    assert {row[0]: tuple(row[1:]) for row in report} == {
        "raw_customers": (1, 1, 0, 0), "raw_orders": (4, 0, 1, 4), "raw_web_events": (4, 0, 1, 4), "fct_orders": (4, 0, 1, 4),
    }
    assert spark.table(f"{raw}.orders").where("CUSTOMER_ID is not null").isEmpty()
    for table in ("customers", "orders", "web_events"):
        assert spark.read.parquet(f"{warehouse_root(spark)}/{raw}.db/{table}__erased").isEmpty()
