"""Demand forecasts, customer grades, table profiles and the order history, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.profile import plain_decimal, profile_tables
from starmart.plans.order_history import applied_extracts, apply_extract, order_versions
from starmart.plans.products import forecast_product_demand, page_product
from starmart.plans.segments import grade_limits

MONDAY = dt.date(2025, 12, 1)


def test_page_product(spark):
    cases = {"/p/8": 8, "/p/8?a=/p/9": 8, "/p/8#top": 8, "/p/08": None, "/p/8/": None, "/p/8\n": None, "/p/": None, "/P/8": None,
             "x/p/8": None, "/p/0": 0, "/p/99999999999999999999": None, "": None, None: None}
    df = spark.createDataFrame(list(cases.items()), "url string, want long")
    assert df.where(~F.col("want").eqNullSafe(page_product("url"))).collect() == []


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_repeating_the_last_week(spark, data_root, sample):
    folder = str(data_root / sample)
    got = {(r.product_id, r.week_start): r.predicted_units for r in jobs.forecast_product_demand(spark, folder, MONDAY).collect()}
    orders = spark.read.parquet(f"{folder}/raw_orders.parquet").select("order_id", F.to_date("order_date").alias("day"))
    week = F.date_trunc("week", "day").cast("date")
    sold = spark.read.parquet(f"{folder}/raw_order_items.parquet").join(orders, "order_id").groupBy("product_id", week.alias("week"))
    actual = {(r.product_id, r.week): r.units for r in sold.agg(F.sum("quantity").alias("units")).collect()}
    assert len(got) == 4 * spark.read.parquet(f"{folder}/raw_products.parquet").count() and min(got.values()) >= 0
    missed = sum(abs(units - actual.get(key, 0)) for key, units in got.items())
    repeated = sum(abs(actual.get((product, MONDAY - dt.timedelta(weeks=1)), 0) - actual.get((product, week), 0)) for product, week in got)
    assert missed <= repeated


def test_forecast_looks_at_earlier_orders_only(spark):
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    days = [(1, dt.date(2025, 11, 30)), (2, MONDAY), (3, None)]
    orders = spark.createDataFrame(days, "order_id long, order_date date")
    items = spark.createDataFrame([(1, 1, 26), (2, 2, 500), (3, 2, 5), (9, 2, 5)], "order_id long, product_id long, quantity long")
    found = forecast_product_demand(products, orders, items, MONDAY).collect()
    assert {(r.product_id, r.predicted_units) for r in found} == {(1, 1.0), (2, 0.0)}
    assert {r.week_start for r in found} == {MONDAY + dt.timedelta(weeks=w) for w in range(4)}
    with pytest.raises(ValueError):
        forecast_product_demand(products, orders, items, dt.date(2025, 12, 2))


@pytest.mark.parametrize("rows", [0, 1, 4, 7, 1500])
def test_grades_match_a_plain_count(spark, rows):
    rng = random.Random(rows)
    # A third of the rows share one value.
    values = [(rng.choice([3, rng.randrange(-900, 900), rng.randrange(5)]), None if i % 3 == 0 else i) for i in range(rows)]
    limits = grade_limits(spark.createDataFrame(values, "a long, b long"), ["a", "b"])
    for column, name in enumerate("ab"):
        known = [row[column] for row in values if row[column] is not None]
        for value in set(known):
            grade = 1 + sum(value > limit for limit in limits[name] if limit is not None)
            assert grade == 1 + 5 * sum(other < value for other in known) // rows


def test_plain_decimal(spark):
    cases = {7.0: "7", 12.5: "12.5", 100.0: "100", 1e7: "10000000", 1.25e10: "12500000000", 1.2345678912345e8: "123456789.12345",
             1e-4: "0.0001", -2.5e-5: "-0.000025", -1e22: "-10000000000000000000000", 0.0: "0", float("nan"): "NaN"}
    df = spark.createDataFrame(list(cases.items()), "n double, want string").withColumn("got", plain_decimal(F.col("n")))
    assert [(r.n, r.got) for r in df.collect() if r.got != r.want] == []


def test_profile_matches_a_plain_count(spark):
    nan = float("nan")
    texts, numbers = ["b", "B", "b ", "", None, "é", "é", "b", "B"], [2.5, nan, None, nan, 10.0, 2.5, 1e9, -0.0, 0.0]
    prices = [Decimal("12.50"), None, Decimal("7.00"), Decimal("7.00")] + [None] * 5
    full = spark.createDataFrame(list(zip(texts, numbers, prices)), "text string, number double, price decimal(10,2)")
    empty = spark.createDataFrame([], "id long, at timestamp_ntz")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile_tables({"full": full, "empty": empty}).collect()}
    top = min((-n, text) for text, n in Counter(t for t in texts if t is not None).items())
    assert got == {
        ("full", "text"): (9, 1, 6, "", "é", top[1], -top[0]),
        ("full", "number"): (9, 1, 5, "0", "NaN", "0", 2),
        ("full", "price"): (9, 6, 2, "7", "12.5", "7", 2),
        ("empty", "id"): (0, 0, 0, None, None, None, 0),
        ("empty", "at"): (0, 0, 0, None, None, None, 0),
    }


def test_order_history_gives_back_every_extract(spark, scratch):
    rng, folder = random.Random(5), str(scratch / "order_history")
    schema = "order_id long, customer_id long, ordered_at timestamp_ntz, order_date date, order_status string, currency_code string"
    start = dt.datetime(2026, 1, 1)
    assert order_versions(spark, folder).count() == 0
    taken = {}
    for day in range(4):
        rows = [(i, rng.choice([1, None]), start, start.date(), rng.choice("ab"), "USD") for i in range(40) if rng.random() < 0.8]
        taken[start + dt.timedelta(days=day)] = rows
        for _ in range(2):  # the second time changes nothing
            apply_extract(folder, spark.createDataFrame(rows, schema), start + dt.timedelta(days=day))
    apply_extract(folder, spark.createDataFrame([], schema), start)
    versions = order_versions(spark, folder).collect()
    assert applied_extracts(spark, folder) == list(taken)
    assert len({(v.order_id, v.valid_from) for v in versions}) == len(versions)
    for at, rows in taken.items():
        valid = {tuple(v)[:5] for v in versions if v.valid_from <= at and (v.valid_to is None or v.valid_to > at)}
        assert valid == {(*row[:3], *row[4:]) for row in rows}
    # Neighbouring versions of an order differ.
    held = {(v.order_id, v.valid_from): tuple(v)[:5] for v in versions}
    assert all(held.get((v.order_id, v.valid_to)) != tuple(v)[:5] for v in versions)
