"""Every job with a DuckDB statement agrees with it on the sample tables."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import jobs
from starmart.plans.sql import oracle_queries
from tests.compare import diff_rows, duckdb_rows

# Jobs whose amounts depend on which of two near-equal duplicate quotes is
# carried: compared within 0.1% (and a cent).
RATE_TOLERANT = {
    "int_fx__daily_rates", "int_order_items__enriched", "fct_order_items", "fct_orders", "fx_conversion_audit",
}

FRESHNESS_NOW = dt.datetime(2026, 1, 3, 12, 0, 0)

STATEMENTS = oracle_queries()


def _job(name):
    if name == "source_freshness":
        return lambda spark, folder: jobs.source_freshness(spark, folder, now=FRESHNESS_NOW)
    return getattr(jobs, name)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, sample, name):
    folder = str(data_root / sample)
    columns, want = duckdb_rows(folder, STATEMENTS[name])
    df = _job(name)(spark, folder)
    assert df.columns == columns
    got = [tuple(r) for r in df.collect()]
    if name in RATE_TOLERANT:
        problems = diff_rows(got, want, rel=1e-3, abs_tol=0.011)
    else:
        problems = diff_rows(got, want)
    assert not problems, problems[:5]
