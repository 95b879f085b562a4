"""Check operators report injected faults and pass clean edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart.operators.quality import (
    Check,
    check_accepted_values,
    check_expression,
    check_not_null,
    check_relationships,
    check_unique,
    offending_values,
    reconcile_totals,
    run_checks,
    source_freshness,
)


def _results(df):
    return {(r.check_name, r.column_name): (r.failures, r.status) for r in df.collect()}


def test_not_null_reports_null_not_empty_string(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "a@example.com")], "id long, email string")
    assert check_not_null(df, "email").count() == 1
    assert _results(run_checks({"t": df}, [Check("t", "not_null", "email")])) == {("not_null", "email"): (1, "fail")}


def test_unique_counts_values_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,), (2,)], "id long")
    rows = check_unique(df, "id").collect()
    assert [(r.id, r["count"]) for r in rows] == [(1, 3)]
    got = _results(run_checks({"t": df}, [Check("t", "unique", "id"), Check("t", "not_null", "id")]))
    assert got == {("unique", "id"): (1, "fail"), ("not_null", "id"): (2, "fail")}


def test_primary_key_and_unique_rows_count_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (2,)], "id long")
    got = _results(
        run_checks({"t": df}, [Check("t", "primary_key", "id"), Check("t", "unique_rows", "id", name="unique")])
    )
    assert got == {("primary_key", "id"): (4, "fail"), ("unique", "id"): (3, "fail")}


def test_ids_counted_apart_give_the_same_failures(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (None, None), (2, "c")], "id long, code string")
    checks = [Check("t", kind, column) for kind in ("unique", "not_null", "primary_key") for column in ("id", "code")]
    checks.append(Check("t", "relationships", "id", parent="t", parent_column="id"))
    got = run_checks({"t": df}, checks, with_rows=True, reread=["t"])
    assert {r.model_rows for r in got.collect()} == {5}
    assert _results(got) == {
        ("unique", "id"): (1, "fail"), ("unique", "code"): (1, "fail"), ("not_null", "id"): (2, "fail"),
        ("not_null", "code"): (1, "fail"), ("primary_key", "id"): (4, "fail"), ("primary_key", "code"): (3, "fail"),
        ("relationships", "id"): (0, "pass"),
    }
    found = offending_values({"t": df}, checks[:4], reread=["t"]).collect()
    assert {(r.check_name, r.column_name, r.value, r.row_count) for r in found} == {
        ("unique", "id", "1", 2), ("unique", "code", "b", 2), ("not_null", "id", None, 2), ("not_null", "code", None, 1),
    }


def test_accepted_values(spark):
    df = spark.createDataFrame([("lost",), ("lost",), (None,), ("placed",)], "status string")
    assert check_accepted_values(df, "status", ["placed"]).count() == 1
    got = _results(run_checks({"t": df}, [Check("t", "accepted_values", "status", values=("placed",))]))
    assert got == {("accepted_values", "status"): (1, "fail")}


def test_relationships(spark):
    child = spark.createDataFrame([(1, 7), (2, 7), (3, None), (4, 1)], "line long, order_id long")
    parent = spark.createDataFrame([(1,), (1,)], "order_id long")
    assert check_relationships(child, "order_id", parent, "order_id").count() == 2
    check = Check("child", "relationships", "order_id", parent="parent", parent_column="order_id")
    assert _results(run_checks({"child": child, "parent": parent}, [check])) == {
        ("relationships", "order_id"): (2, "fail")
    }


def test_relationship_between_a_number_and_text(spark):
    child = spark.createDataFrame([(7,), (8,), (8,), (None,)], "order_id long")
    parent = spark.createDataFrame([("7",), ("x",)], "order_id string")
    checks = [
        Check("child", "relationships", "order_id", parent="parent", parent_column="order_id"),
        Check("child", "unique_rows", "order_id"),
        Check("child", "not_null", "order_id"),
    ]
    assert _results(run_checks({"child": child, "parent": parent}, checks)) == {
        ("relationships", "order_id"): (2, "fail"), ("unique_rows", "order_id"): (2, "fail"), ("not_null", "order_id"): (1, "fail"),
    }


def test_expression_null_passes(spark):
    df = spark.createDataFrame([(0, Decimal("1.00")), (None, Decimal("0.00")), (2, Decimal("-0.01"))], "q long, a decimal(18,2)")
    assert check_expression(df, "q > 0").count() == 1
    got = _results(
        run_checks(
            {"t": df},
            [Check("t", "expression", "q", predicate="q > 0"), Check("t", "expression", "a", predicate="a >= 0")],
        )
    )
    assert got == {("expression", "q"): (1, "fail"), ("expression", "a"): (1, "fail")}


def test_clean_table_passes_every_kind(spark):
    df = spark.createDataFrame([(1, "placed"), (2, "shipped")], "id long, status string")
    checks = [
        Check("t", "unique", "id"),
        Check("t", "not_null", "id"),
        Check("t", "accepted_values", "status", values=("placed", "shipped")),
        Check("t", "relationships", "id", parent="t", parent_column="id"),
        Check("t", "expression", "id", predicate="id > 0"),
    ]
    assert {s for _, s in _results(run_checks({"t": df}, checks)).values()} == {"pass"}


def test_reconcile_tolerance_and_one_sided_orders(spark):
    header = spark.createDataFrame(
        [(1, Decimal("10.02")), (2, Decimal("10.01")), (3, Decimal("5.00"))], "order_id long, gross_amount_usd decimal(28,2)"
    )
    detail = spark.createDataFrame(
        [(1, Decimal("5.00")), (1, Decimal("5.00")), (2, Decimal("10.00")), (4, Decimal("1.00"))],
        "order_id long, gross_amount_usd decimal(18,2)",
    )
    rows = reconcile_totals(header, detail).collect()
    assert [(r.order_id, r.order_total, r.items_total) for r in rows] == [(1, Decimal("10.02"), Decimal("10.00"))]


def test_freshness_thresholds(spark):
    now = dt.datetime(2026, 1, 3, 12, 0, 0)

    def table(age_seconds):
        stamp = (now - dt.timedelta(seconds=age_seconds)).strftime("%Y-%m-%d %H:%M:%S")
        return spark.createDataFrame([(stamp,)], "_loaded_at string")

    tables = {
        "day": table(86400),
        "day_and_a_second": table(86401),
        "two_days": table(172800),
        "two_days_and_a_second": table(172801),
        "empty": spark.createDataFrame([], "_loaded_at string"),
    }
    got = {r.source_table: (r.age_seconds, r.status) for r in source_freshness(tables, now).collect()}
    assert got == {
        "day": (86400, "pass"),
        "day_and_a_second": (86401, "warn"),
        "two_days": (172800, "warn"),
        "two_days_and_a_second": (172801, "error"),
        "empty": (None, "error"),
    }


def test_failure_details_add_up_to_the_failures(spark, data_root):
    from starmart import jobs

    folder = str(data_root / "odd")
    details = jobs.check_failure_details(spark, folder)
    by_rows = {"not_null", "relationships", "expression"}
    sums: dict = {}
    for r in details.collect():
        key = (r.model, r.check_name, r.column_name)
        assert (r.value is None) == (r.check_name == "not_null") and r.row_count > 0
        sums[key] = sums.get(key, 0) + (r.row_count if r.check_name in by_rows else 1)
    failed = {(r.model, r.check_name, r.column_name): r.failures for r in jobs.run_check_suite(spark, folder).collect() if r.failures}
    assert failed and sums == failed
    assert details.groupBy(*details.columns[:4]).count().where("count > 1").count() == 0
