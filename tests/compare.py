"""Multiset comparison of a Spark result with an expected row list."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from decimal import Decimal

import duckdb

RAW_TABLES = (
    "raw_customers",
    "raw_products",
    "raw_orders",
    "raw_order_items",
    "raw_web_events",
    "raw_marketing_spend",
    "fx_payloads",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the raw tables of ``folder``."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, ndigits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, ndigits)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row: tuple) -> tuple:
    exact = tuple((v is None, str(type(v)), v if v is not None else 0) for v in row if not isinstance(v, float))
    approx = tuple((v is None, v if v is not None else 0) for v in row if isinstance(v, float))
    return exact + approx


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(
    got: Iterable[Sequence],
    want: Iterable[Sequence],
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
    sort_digits: int = 6,
) -> list[str]:
    """Differences between two row multisets; empty when they agree.

    Rows are sorted on values with floats rounded to ``sort_digits``, then
    compared position by position within the tolerances.
    """
    g = sorted((tuple(_norm(v, sort_digits) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v, sort_digits) for v in r) for r in want), key=_sort_key)
    g_exact = [tuple(_norm(v, 12) for v in r) for r in sorted(got, key=lambda r: _sort_key(tuple(_norm(v, sort_digits) for v in r)))]
    w_exact = [tuple(_norm(v, 12) for v in r) for r in sorted(want, key=lambda r: _sort_key(tuple(_norm(v, sort_digits) for v in r)))]
    problems = []
    if len(g) != len(w):
        problems.append(f"row counts differ: got {len(g)}, want {len(w)}")
    for a, b in zip(g_exact, w_exact):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            problems.append(f"got {a} want {b}")
            if len(problems) > 10:
                break
    return problems
