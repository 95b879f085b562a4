"""Streams over arriving files: final rows equal the batch result, across a restart."""

from __future__ import annotations

from collections import Counter

import pytest

from starmart import jobs
from starmart.plans.marts import fct_web_events
from starmart.plans.staging import stg_s3__web_events
from starmart.sources.schemas import RAW_ORDER_ITEMS, RAW_WEB_EVENTS
from starmart.streaming.common import run_to_end
from starmart.streaming.order_lines import enrich_order_lines
from starmart.streaming.web_events import (
    build_fct_web_events,
    count_events_hourly,
    hourly_event_counts,
    land_web_events,
    read_hourly_counts,
)
from tests.test_loads import ODD_EVENTS

# A late row for an hour already counted, made up for the test.
LATE = [(5, "s-1", 7.0, "PAGE_VIEW", "/p/9", "2025-01-01T00:30:00", "2026-01-04 00:00:00")]


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, RAW_WEB_EVENTS).coalesce(1).write.mode("append").parquet(folder)


def test_landing_survives_a_restart(spark, scratch):
    root = scratch / "stream_land"
    arriving, table, checkpoint = str(root / "in"), str(root / "table"), str(root / "checkpoint")
    _arrive(spark, arriving, ODD_EVENTS[:3])
    run_to_end(land_web_events(spark, arriving, table, checkpoint, max_files_per_trigger=1))
    run_to_end(land_web_events(spark, arriving, table, checkpoint, max_files_per_trigger=1))
    _arrive(spark, arriving, ODD_EVENTS[3:] + LATE)
    run_to_end(land_web_events(spark, arriving, table, checkpoint, max_files_per_trigger=1))
    got = Counter(tuple(r) for r in spark.read.schema(RAW_WEB_EVENTS).parquet(table).collect())
    assert got == Counter(ODD_EVENTS + LATE)


def test_fact_stream_equals_batch_fact(spark, scratch):
    root = scratch / "stream_fact"
    arriving = str(root / "in")
    _arrive(spark, arriving, ODD_EVENTS)
    run_to_end(build_fct_web_events(spark, arriving, str(root / "table"), str(root / "checkpoint")))
    _arrive(spark, arriving, LATE)
    run_to_end(build_fct_web_events(spark, arriving, str(root / "table"), str(root / "checkpoint")))
    batch = fct_web_events(stg_s3__web_events(spark.createDataFrame(ODD_EVENTS + LATE, RAW_WEB_EVENTS)))
    got = Counter(tuple(r) for r in spark.read.parquet(str(root / "table")).select(*batch.columns).collect())
    assert got == Counter(tuple(r) for r in batch.collect())


def test_hourly_counts_update_with_late_rows(spark, scratch):
    root = scratch / "stream_hourly"
    arriving, counts, checkpoint = str(root / "in"), str(root / "counts"), str(root / "checkpoint")
    _arrive(spark, arriving, ODD_EVENTS)
    run_to_end(count_events_hourly(spark, arriving, counts, checkpoint))
    _arrive(spark, arriving, LATE)
    run_to_end(count_events_hourly(spark, arriving, counts, checkpoint))
    batch = hourly_event_counts(stg_s3__web_events(spark.createDataFrame(ODD_EVENTS + LATE, RAW_WEB_EVENTS)))
    got = sorted(tuple(r) for r in read_hourly_counts(spark, counts).select(*batch.columns).collect())
    want = sorted(tuple(r) for r in batch.collect())
    assert got == want
    assert ("page_view", 3) in {(r[1], r[2]) for r in got}


def _break_off(checkpoint, table=None):
    """Make the last micro-batch look unfinished: never committed and, with a
    ``table``, not recorded there either, so that its files are left over."""
    last = max(int(f.name) for f in (checkpoint / "commits").iterdir() if f.name.isdigit())
    logs = [checkpoint / "commits"] + ([table / "_spark_metadata"] if table else [])
    for log in logs:
        (log / str(last)).unlink()
        (log / f".{last}.crc").unlink(missing_ok=True)


def _lines_stream(data_root):
    folder = str(data_root / "sf0.001")

    def start(spark, source, table, checkpoint, **options):
        orders, rates = jobs.stg_postgres__orders(spark, folder), jobs.int_fx__daily_rates(spark, folder)
        return enrich_order_lines(spark, source, orders, rates, table, checkpoint, **options)

    return start


@pytest.mark.parametrize("recorded", [True, False])
@pytest.mark.parametrize("name", ["land", "fact", "counts", "lines"])
def test_a_stop_in_mid_batch_loses_and_repeats_nothing(spark, scratch, data_root, name, recorded):
    start = {
        "land": land_web_events, "fact": build_fct_web_events, "counts": count_events_hourly, "lines": _lines_stream(data_root),
    }[name]
    root = scratch / f"broken_{name}_{recorded}"
    source, table, checkpoint = str(root / "in"), root / "table", root / "checkpoint"
    if name == "lines":
        rows = spark.read.parquet(str(data_root / "sf0.001" / "raw_order_items.parquet")).select(*RAW_ORDER_ITEMS.names)
    else:
        rows = spark.createDataFrame(ODD_EVENTS + LATE, RAW_WEB_EVENTS)
    first, second, third = rows.randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in (first, second):
        part.coalesce(1).write.mode("append").parquet(source)
    run_to_end(start(spark, source, str(table), str(checkpoint), max_files_per_trigger=1))
    _break_off(checkpoint, None if recorded or name == "counts" else table)
    third.coalesce(1).write.mode("append").parquet(source)
    run_to_end(start(spark, source, str(table), str(checkpoint), max_files_per_trigger=1))
    want = {
        "land": lambda: rows,
        "fact": lambda: fct_web_events(stg_s3__web_events(rows)),
        "counts": lambda: hourly_event_counts(stg_s3__web_events(rows)),
        "lines": lambda: jobs.int_order_items__enriched(spark, str(data_root / "sf0.001")),
    }[name]()
    got = read_hourly_counts(spark, str(table)) if name == "counts" else spark.read.parquet(str(table))
    assert Counter(map(tuple, got.select(*want.columns).collect())) == Counter(map(tuple, want.collect()))


def test_stream_jobs_read_tables_in_place_and_resume(spark, data_root):
    folder = str(data_root / "sf0.001")
    events = spark.read.parquet(f"{folder}/raw_web_events.parquet").count()
    assert jobs.stream_land_web_events(spark, folder).count() == events
    assert jobs.stream_land_web_events(spark, folder).count() == events


def test_a_rewritten_file_is_read_anew(spark, scratch, data_root):
    folder = scratch / "rewritten"
    folder.mkdir()
    for size in ("sf0.001", "sf0.01"):
        source = data_root / size / "raw_web_events.parquet"
        (folder / source.name).write_bytes(source.read_bytes())
        assert jobs.stream_land_web_events(spark, str(folder)).count() == spark.read.parquet(str(source)).count()
