"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starmart import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def test_distinct_sessions_and_visitors_per_day(spark, folder):
    fact = jobs.fct_web_events(spark, folder)
    exact = {
        r.event_date_key: (r.events, r.sessions, r.customers)
        for r in fact.groupBy("event_date_key")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"),
             F.count_distinct("customer_key").alias("customers"))
        .collect()
    }
    got = {r.event_date_key: r for r in jobs.approx_distinct_sessions_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, (events, sessions, customers) in exact.items():
        row = got[day]
        assert row.events == events
        for estimate, truth in ((row.approx_sessions, sessions), (row.approx_customers, customers)):
            assert estimate == truth if truth == 0 else abs(estimate - truth) <= 0.05 * truth


def test_distinct_customers_per_month(spark, folder):
    fact = jobs.fct_orders(spark, folder).withColumn("m", F.floor(F.col("order_date_key") / 100).cast("int"))
    exact = {r.m: (r.n, r.c) for r in fact.groupBy("m").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_key").alias("c")).collect()}
    got = {r.order_month: r for r in jobs.approx_distinct_customers_monthly(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, (orders, customers) in exact.items():
        assert got[month].orders == orders
        assert abs(got[month].approx_customers - customers) <= 0.05 * customers


def test_order_value_quantiles_are_order_amounts_near_their_rank(spark, folder):
    amounts = {}
    for r in jobs.fct_orders(spark, folder).select("currency_code", "gross_amount_usd").collect():
        amounts.setdefault(r.currency_code, []).append(r.gross_amount_usd)
        amounts.setdefault("ALL", []).append(r.gross_amount_usd)
    rows = jobs.approx_order_value_quantiles(spark, folder).collect()
    assert {(r.currency_code, r.q) for r in rows} == {(c, q) for c in amounts for q in (0.5, 0.9, 0.99)}
    for r in rows:
        values = sorted(amounts[r.currency_code])
        n = len(values)
        assert r.orders == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks, "the estimate must be one of the group's amounts"
        slack = max(0.01 * n, math.ceil(r.q * n) - r.q * n)
        assert min(abs(k - r.q * n) for k in ranks) <= slack + 1e-9


def test_heavy_visitors_are_exactly_the_one_percent_set(spark, folder):
    fact = jobs.fct_web_events(spark, folder)
    total = fact.count()
    counts = {r.customer_key: r["count"] for r in fact.where("customer_key IS NOT NULL").groupBy("customer_key").count().collect()}
    got = {r.customer_key: r for r in jobs.approx_heavy_visitors(spark, folder).collect()}
    assert set(got) == {k for k, n in counts.items() if n >= 0.01 * total}
    for key, row in got.items():
        assert abs(row.approx_events - counts[key]) <= 0.001 * total
        assert abs(row.share - counts[key] / total) <= 0.001
