"""Column helpers against hand-worked examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions import (
    date_key,
    day_of_week,
    is_weekend,
    parse_event_time,
    safe_ratio,
    surrogate_key,
    title_case,
    whole_number,
)


def test_surrogate_key_values(spark):
    df = spark.createDataFrame(
        [(1, 1.0, dt.date(2025, 1, 1), "email", None)], "i long, f double, d date, s string, n string"
    )
    row = df.select(
        surrogate_key("i").alias("one"),
        surrogate_key(whole_number("f")).alias("one_from_float"),
        surrogate_key("d", "s").alias("pair"),
        surrogate_key("n").alias("null"),
    ).first()
    assert row.one == "c4ca4238a0b923820dcc509a6f75849b"
    assert row.one_from_float == row.one
    assert row.pair == "c5c6708f5320d786068338b8b32ddf70"
    assert row.null == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_surrogate_key_argument_order_matters(spark):
    row = spark.range(1).select(
        surrogate_key(F.lit("a"), F.lit("b")).alias("ab"), surrogate_key(F.lit("b"), F.lit("a")).alias("ba")
    ).first()
    assert row.ab != row.ba


def test_title_case(spark):
    cases = [
        ("mary-jane o'neil McDONALD", "Mary-Jane O'neil Mcdonald"),
        ("o'brin", "O'brin"),
        ("mckalo", "Mckalo"),
        ("  zoë  ann ", "  Zoë  Ann "),
        ("ann marie", "Ann Marie"),
        ("ÉLODIE-ÅSA", "Élodie-Åsa"),
        ("émile", "Émile"),
        ("", ""),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [b for _, b in cases]


def test_whole_number_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(7.0,), (2.5,), (-2.5,), (2.4,), (None,)], "v double")
    assert [r[0] for r in df.select(whole_number("v")).collect()] == [7, 3, -3, 2, None]


def test_cost_per_click(spark):
    df = spark.createDataFrame(
        [(Decimal("1.25"), 10), (Decimal("5.00"), 0), (Decimal("5.00"), None), (None, 4), (Decimal("5.00"), -2)],
        "spend decimal(12,2), clicks long",
    )
    got = [r[0] for r in df.select(safe_ratio("spend", "clicks")).collect()]
    assert got == [Decimal("0.13"), Decimal("0.00"), Decimal("0.00"), None, Decimal("0.00")]


def test_calendar_parts(spark):
    row = spark.createDataFrame([(dt.date(2025, 1, 5),)], "d date").select(
        date_key("d").alias("k"), day_of_week("d").alias("dow"), is_weekend("d").alias("we"),
        F.monthname("d").alias("m"), F.dayname("d").alias("dn"),
    ).first()
    assert (row.k, row.dow, row.we, row.m, row.dn) == (20250105, 0, True, "Jan", "Sun")
    assert spark.createDataFrame([(None,)], "d date").select(is_weekend("d")).first()[0] is False


def test_parse_event_time(spark):
    cases = [
        ("2025-01-01T07:08:27", dt.datetime(2025, 1, 1, 7, 8, 27)),
        ("2025-01-01 07:08:27", dt.datetime(2025, 1, 1, 7, 8, 27)),
        ("2025-01-01T07:08:27.123456", dt.datetime(2025, 1, 1, 7, 8, 27, 123456)),
        ("2025-01-01T07:08:27.5", dt.datetime(2025, 1, 1, 7, 8, 27, 500000)),
        ("2025-02-30T01:00:00", None),
        ("2025-01-01", None),
        ("2025-1-1T07:08:27", None),
        ("2025-01-01T07:08:27.1234567", None),
        ("2025-01-01T07:08:27Z", None),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "s string")
    assert [r[0] for r in df.select(parse_event_time("s")).collect()] == [b for _, b in cases]


def test_conform_and_union_distinct(spark):
    from starmart.operators.relational import conform, union_distinct
    from starmart.sources.landing import layer_database

    df = spark.createDataFrame([(1, " a "), (2, None)], "id long, s string")
    out = conform(df, {"key": "id * 10", "text": F.upper("s")})
    assert out.columns == ["key", "text"]
    assert sorted(map(tuple, out.collect()), key=str) == [(10, " A "), (20, None)]
    both = union_distinct(df.select("s"), df.select("s"))
    assert sorted(r.s or "" for r in both.collect()) == ["", " a "]
    assert layer_database("  marts ", "analytics") == "marts"
    assert layer_database(None, "analytics") == "analytics"


def test_staging_counts_unreadable_event_times(spark):
    from pyspark.sql import Observation

    from starmart.plans.staging import stg_s3__web_events
    from starmart.sources.schemas import RAW_WEB_EVENTS

    rows = [
        (1, "s", 1.0, "page_view", "/p/1", "2025-02-30T01:00:00", "x"),
        (2, "s", None, "page_view", "/p/1", None, "x"),
        (3, "s", None, "page_view", "/p/1", "2025-01-01T01:00:00", "x"),
    ]
    seen = Observation("times")
    staged = stg_s3__web_events(spark.createDataFrame(rows, RAW_WEB_EVENTS), unreadable=seen)
    assert staged.count() == 3
    assert seen.get["unreadable_event_times"] == 1
