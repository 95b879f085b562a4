"""Properties of the operators on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.relational import convert_currency, forward_fill
from starmart.plans.intermediate import int_fx__daily_rates

START = dt.date(2025, 1, 1)
END = dt.date(2025, 1, 20)

quotes = st.lists(
    st.tuples(
        st.integers(min_value=-3, max_value=22),
        st.sampled_from(["EUR", "JPY", "USD"]),
        st.one_of(st.none(), st.floats(min_value=0.5, max_value=200, allow_nan=False)),
    ),
    max_size=25,
)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _staged(spark, rows):
    data = [(START + dt.timedelta(days=d), "USD", c, r) for d, c, r in rows]
    return spark.createDataFrame(data, "rate_date date, base_currency string, quote_currency string, rate_to_usd double")


def _brute_force(rows):
    """Daily rates computed directly from the definition."""
    currencies = {c for _, c, _ in rows} | {"USD"}
    out = []
    for c in currencies:
        for k in range((END - START).days + 1):
            day = START + dt.timedelta(days=k)
            here = [r for d, cc, r in rows if cc == c and d == k]
            if c == "USD":
                out += [(day, c, 1.0)] * max(1, len(here))
                continue
            known = [(d, r) for d, cc, r in rows if cc == c and 0 <= d <= k and r is not None]
            last = max(known, key=lambda x: (x[0], x[1]))[1] if known else None
            own = [r for r in here]
            if own:
                out += [(day, c, r if r is not None and max(x for x in [d for d, _ in known]) == k else last) for r in own]
            else:
                out.append((day, c, last))
    return out


@SLOW
@given(rows=quotes)
def test_daily_rates_match_the_definition(spark, rows):
    got = sorted(tuple(r) for r in int_fx__daily_rates(_staged(spark, rows), START, END).collect())
    want = sorted(_brute_force(rows))
    assert got == want


@SLOW
@given(rows=quotes)
def test_daily_rates_do_not_depend_on_partitioning(spark, rows):
    staged = _staged(spark, rows)
    one = sorted(tuple(r) for r in int_fx__daily_rates(staged.coalesce(1), START, END).collect())
    many = sorted(tuple(r) for r in int_fx__daily_rates(staged.repartition(7), START, END).collect())
    assert one == many


def test_forward_fill_is_idempotent(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, 1.5), ("a", 3, None), ("b", 1, 2.0), ("b", 2, None), ("a", 4, 3.0)],
        "k string, t int, v double",
    )
    once = forward_fill(df, "v", ["k"], ["t"])
    twice = forward_fill(once, "v", ["k"], ["t"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == [
        ("a", 1, None), ("a", 2, 1.5), ("a", 3, 1.5), ("a", 4, 3.0), ("b", 1, 2.0), ("b", 2, 2.0)
    ]


@SLOW
@given(n=st.integers(min_value=0, max_value=40))
def test_conversion_keeps_every_line(spark, n):
    lines = spark.range(n).select(
        F.col("id").alias("line"),
        F.date_add(F.lit(START), (F.col("id") % 30).cast("int")).alias("order_date"),
        F.element_at(F.array(F.lit("EUR"), F.lit("CHF"), F.lit("USD")), (F.col("id") % 3 + 1).cast("int")).alias("currency_code"),
        F.lit(10.10).cast("decimal(18,2)").alias("amount"),
    )
    rates = spark.createDataFrame(
        [(START + dt.timedelta(days=d), "EUR", 0.95) for d in range(20)], "rate_date date, currency string, rate_to_usd double"
    )
    out = convert_currency(lines, rates, "amount", "order_date", "currency_code")
    assert out.count() == n
    assert out.where(F.col("fx_rate").isNull()).count() == 0
