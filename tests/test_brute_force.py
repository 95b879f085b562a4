"""Column helpers against direct Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.functions import KEY_NULL_SENTINEL, parse_event_time, safe_ratio, surrogate_key, title_case

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

NAME_CHARS = "abcxyzABCXYZéÉøÅßçÇ'-. \t\u00a0\u2007\u202f\u0301"


def title_case_rule(text: str) -> str:
    out = []
    for i, ch in enumerate(text):
        starts = i == 0 or text[i - 1].isspace() or text[i - 1] == "-"
        out.append(ch.upper() if starts else ch.lower())
    return "".join(out)


@SETTINGS
@given(names=st.lists(st.text(alphabet=NAME_CHARS, max_size=12), min_size=1, max_size=20))
def test_title_case_follows_the_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == [title_case_rule(n) for n in names]


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.one_of(st.none(), st.integers(-10**12, 10**12)), st.one_of(st.none(), st.text(max_size=8))),
        min_size=1,
        max_size=20,
    )
)
def test_surrogate_key_is_md5_of_joined_texts(spark, rows):
    df = spark.createDataFrame(rows, "i long, s string")
    got = [r[0] for r in df.select(surrogate_key("i", "s")).collect()]
    want = [
        hashlib.md5(
            "-".join(KEY_NULL_SENTINEL if v is None else str(v) for v in row).encode("utf-8")
        ).hexdigest()
        for row in rows
    ]
    assert got == want


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(
            st.one_of(st.none(), st.decimals(min_value=0, max_value=99999, places=2, allow_nan=False)),
            st.one_of(st.none(), st.integers(-5, 100000)),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_cost_per_click_rule(spark, rows):
    df = spark.createDataFrame(rows, "spend decimal(12,2), clicks long")
    got = [r[0] for r in df.select(safe_ratio("spend", "clicks")).collect()]

    def rule(spend, clicks):
        if clicks is None or clicks <= 0:
            return Decimal("0.00")
        if spend is None:
            return None
        return (Decimal(spend) / Decimal(clicks)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    assert got == [rule(s, c) for s, c in rows]


TIME_TEXT = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}",
    st.integers(2024, 2026),
    st.integers(1, 13),
    st.integers(1, 31),
    st.sampled_from(["T", " ", "t", "_"]),
    st.integers(0, 24),
    st.integers(0, 59),
    st.integers(0, 59),
    st.sampled_from(["", ".5", ".123456", ".1234567", "Z", "."]),
)


def event_time_rule(text: str):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?", text):
        return None
    base, _, frac = text.replace("T", " ").partition(".")
    try:
        parsed = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed.replace(microsecond=int(frac.ljust(6, "0")) if frac else 0)


@SETTINGS
@given(texts=st.lists(TIME_TEXT, min_size=1, max_size=30))
def test_event_time_parsing_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got == [event_time_rule(t) for t in texts]
