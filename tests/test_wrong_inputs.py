"""Inputs that once slipped through: shared columns of two parents, odd rate documents, odd times."""

from __future__ import annotations

from starmart.functions import parse_event_time
from starmart.operators.quality import Check, run_checks
from starmart.plans.diagnostics import late_web_events
from starmart.sources.rates import flatten_rate_payloads, rejected_rate_payloads


def test_rate_documents_of_a_wrong_shape_are_rejected(spark):
    # Documents made up for the test.
    good = '{"rates": {"2025-01-01": {"EUR": 0.9, "GBP": null}}}'
    wrong = [
        '{"rates": "{\\"2025-01-01\\": {\\"EUR\\": 0.9}}"}',
        '{"rates": {"2025-01-01": {"EUR": "NaN"}}}',
        good + " trailing",
    ]
    rows = [(i, f"{i}.json", body) for i, body in enumerate([good, *wrong])]
    payloads = spark.createDataFrame(rows, "payload_id long, file_name string, body string")
    assert sorted(r[0] for r in rejected_rate_payloads(payloads).collect()) == [1, 2, 3]
    assert sorted(r["currency"] for r in flatten_rate_payloads(payloads).collect()) == ["EUR", "GBP"]


def test_a_line_break_after_a_time_is_no_time(spark):
    times = spark.createDataFrame([("2025-01-01T00:00:00",), ("2025-01-01T00:00:00\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time("t")).collect()] == [False, True]


def test_late_web_events(spark):
    rows = [
        ("2024-12-31T10:00:00", "View", "2025-01-03 01:00:00"),  # due on 2 January
        ("2025-01-02T10:00:00", "view", "2025-01-03 01:00:00"),
        ("2025-01-01T10:00:00", "view", "2025-01-02 01:00:00"),
        ("2025-01-05T10:00:00", None, "2025-01-03 01:00:00"),
        (None, "view", "2025-01-03 01:00:00"),
    ]
    events = spark.createDataFrame(rows, "event_timestamp string, event_type string, _loaded_at string")
    assert [tuple(r) for r in late_web_events(events).collect()] == [(20241231, "view", 1)]


def test_two_parents_of_one_column_are_checked_apart(spark):
    numbers = lambda *n: spark.createDataFrame([(x,) for x in n], "id int")
    models = {"child": numbers(1, 2, 3), "first": numbers(1, 2), "second": numbers(3)}
    checks = [
        Check(model="child", kind="relationships", column="id", parent=parent, parent_column="id")
        for parent in ("first", "second")
    ]
    found = [r["failures"] for r in run_checks(models, checks).collect()]
    assert sorted(found) == [1, 2]
