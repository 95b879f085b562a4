"""The full build on the hand-worked warehouse, with and without gating."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from starmart.operators.concurrent import run_all
from starmart.plans.warehouse import build_warehouse, refresh_warehouse
from tests.golden import golden_raw


def test_build_reports_every_model(spark):
    report = {r.model: r for r in build_warehouse(spark, golden_raw(spark), marts_database="marts_plain").collect()}
    assert len(report) == 17
    assert {r.status for r in report.values()} == {"built"}
    assert report["fct_orders"].row_count == 5 and report["fct_orders"].materialized == "table"
    assert report["int_fx__daily_rates"].failed_checks == 1 and report["int_fx__daily_rates"].layer == "intermediate"
    assert report["fct_order_items"].failed_checks == 1
    assert report["dim_dates"].row_count == 368
    assert spark.table("marts_plain.fct_orders").count() == 5
    again = {r.model: r.row_count for r in build_warehouse(spark, golden_raw(spark), marts_database="marts_plain").collect()}
    assert again == {m: r.row_count for m, r in report.items()}


def test_gate_skips_dependants_of_failed_models(spark):
    report = {
        r.model: r for r in build_warehouse(spark, golden_raw(spark), gate=True, marts_database="marts_gated").collect()
    }
    skipped = sorted(m for m, r in report.items() if r.status == "skipped")
    assert skipped == ["fct_order_items", "fct_orders", "int_order_items__enriched"]
    assert report["fct_orders"].row_count is None and report["fct_orders"].failed_checks is None
    assert report["stg_postgres__order_items"].failed_checks == 1
    assert report["dim_customers"].status == "built"


def test_refresh_lands_measures_builds_and_repeats(spark):
    run = lambda: refresh_warehouse(
        spark, golden_raw(spark), dt.datetime(2026, 1, 3, 6), dt.datetime(2026, 1, 4, 12), "raw_refresh", "marts_refresh"
    ).collect()
    report = {(r.stage, r.name): (r.row_count, r.status) for r in run()}
    assert len(report) == 24
    assert report["landed", "orders"] == (6, "warn") and report["landed", "web_events"] == (0, "error")
    assert report["built", "fct_orders"][0] == 5 and report["built", "dim_customers"] == (2, "pass") and report["built", "fct_order_items"][1] == "fail"
    tables = {name: Counter(map(tuple, spark.table(f"marts_refresh.{name}").collect())) for name in ("fct_orders", "dim_customers")}
    assert {(r.stage, r.name): (r.row_count, r.status) for r in run()} == report
    assert tables == {name: Counter(map(tuple, spark.table(f"marts_refresh.{name}").collect())) for name in tables}


def test_builds_of_the_same_marts_take_turns(spark):
    raw = golden_raw(spark)
    builds = {n: lambda: build_warehouse(spark, raw, marts_database="marts_together").collect() for n in range(3)}
    reports = [sorted(report) for report in run_all(builds).values()]
    assert len(reports[0]) == 17 and reports[0] == reports[1] == reports[2]
