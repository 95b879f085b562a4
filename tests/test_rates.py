"""Rate-document parsing: shapes accepted, shapes rejected, the fallback."""

from __future__ import annotations

import datetime as dt

from starmart.sources.rates import fallback_rates, flatten_rate_payloads, rate_quotes, rejected_rate_payloads
from starmart.sources.schemas import FX_PAYLOADS

STAMP = "2026-01-02 01:17:03"


def _payloads(spark, bodies):
    rows = [(i, f"doc{i}.json", dt.datetime(2025, 1, 1), body, STAMP) for i, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, FX_PAYLOADS)


def test_time_series_shape_flattens(spark):
    docs = _payloads(
        spark,
        [
            '{"base": "USD", "rates": {"2025-01-02": {"EUR": 0.96, "gbp": null}, "2025-01-03": {"JPY": 157}}}',
            '{"amount": 1.0, "rates": {"2025-01-02": {"EUR": 0.97}}}',
        ],
    )
    got = sorted(tuple(r) for r in flatten_rate_payloads(docs).collect())
    assert got == [
        ("2025-01-02", "USD", "EUR", 0.96),
        ("2025-01-02", "USD", "EUR", 0.97),
        ("2025-01-02", "USD", "gbp", None),
        ("2025-01-03", "USD", "JPY", 157.0),
    ]


def test_wrong_shapes_are_rejected_and_yield_nothing(spark):
    # Deliberately malformed documents, made up for this test.
    docs = _payloads(
        spark,
        [
            '{"base": "USD", "date": "2025-06-13", "rates": {"EUR": 0.97}}',
            '{"rates": {"2025-01-02": null}}',
            '{"rates": [1, 2]}',
            "not json",
            '{"rates": {"2025-01-02": {"EUR": "high"}}}',
            '{"base": "USD", "rates": {}}',
            '{"base": "USD"}',
            '{"rates": {"2025-01-02": {"EUR": 0.9}}}',
            '{"rates": {"2025-01-02": {"EUR": "Infinity"}}}',
            '{"rates": {"2025-01-02": "{\\"EUR\\": 0.9}"}}',
            '{"rates": {"2025-01-02": {"EUR": "0.9"}}}',
            '{"rates": {"2025-01-02": {"EUR": true}}}',
        ],
    )
    assert sorted(r.payload_id for r in rejected_rate_payloads(docs).collect()) == [1, 2, 3, 4, 5, 9, 10, 11, 12]
    assert [tuple(r) for r in flatten_rate_payloads(docs).collect()] == [("2025-01-02", "USD", "EUR", 0.9)]


def test_fallback_only_when_nothing_is_quoted(spark):
    empty = _payloads(spark, ['{"base": "USD", "rates": {}}', '{"rates": {"EUR": 0.97}}'])
    got = sorted(tuple(r) for r in rate_quotes(empty).collect())
    assert got == sorted(tuple(r) for r in fallback_rates(spark).collect())
    assert len(got) == 4 and ("2025-01-01", "USD", "JPY", 157.0) in got
    quoted = _payloads(spark, ['{"rates": {"2025-03-03": {"EUR": 0.91}}}'])
    assert [tuple(r) for r in rate_quotes(quoted).collect()] == [("2025-03-03", "USD", "EUR", 0.91)]


def test_rate_documents_read_from_files(spark, scratch):
    folder = scratch / "rate_files"
    folder.mkdir()
    (folder / "rates_2025-01.json").write_text(
        '{\n  "base": "USD",\n  "rates": {\n    "2025-01-02": {\n      "EUR": 0.96\n    }\n  }\n}\n'
    )
    # A single-day snapshot, the wrong shape, made up for the test.
    (folder / "rates_latest.json").write_text('{\n  "date": "2025-01-02",\n  "rates": {\n    "EUR": 0.97\n  }\n}\n')
    from starmart.sources.rates import read_rate_documents

    docs = read_rate_documents(spark, str(folder))
    assert docs.count() == 2
    assert [tuple(r) for r in flatten_rate_payloads(docs).collect()] == [("2025-01-02", "USD", "EUR", 0.96)]
    assert [r.file_name for r in rejected_rate_payloads(docs).collect()] == ["rates_latest.json"]
