"""Merging clickstream loads into the stored fact: order, repetition and stops."""

from __future__ import annotations

from starmart.plans.event_loads import BLOCK, current_events, keyed_events, merge_events, merge_web_event_loads
from starmart.sources.schemas import RAW_WEB_EVENTS

OLD, NEW = "2026-01-02 01:00:00", "2026-01-03 01:00:00"
# Clickstream rows made up for the test: copies, re-sent ids, missing values, ids far apart.
ROWS = [
    (1, "s1", 7.0, "page_view", "/p/1", "2025-12-01T10:00:00", OLD),
    (1, "s1", 7.0, "page_view", "/p/1", "2025-12-01T10:00:00", OLD),
    (1, "s1", 7.0, "checkout", "/p/1", None, NEW),
    (2, "s2", None, None, None, "2025-02-30T10:00:00", OLD),
    (BLOCK + 5, "s3", 1.0, "search", "/a", "2025-12-02T10:00:00", NEW),
    (BLOCK + 5, "s3", 1.0, "search", "/b", "2025-12-02T10:00:00", NEW),
    (BLOCK * 9, "s4", 2.0, "Search", None, "2025-12-03T10:00:00", OLD),
]
CURRENT = {1: ("checkout", "/p/1", NEW), 2: (None, None, OLD), BLOCK + 5: ("search", "/b", NEW), BLOCK * 9: ("search", None, OLD)}


def _found(df):
    rows = df.collect()
    assert len(rows) == len(CURRENT)
    return {r.event_id: (r.event_type, r.page_url, r._loaded_at) for r in rows}


def test_loads_in_any_order_or_twice_give_the_same_fact(spark, scratch):
    raw = spark.createDataFrame(ROWS, RAW_WEB_EVENTS)
    assert _found(merge_web_event_loads(raw, str(scratch / "merged" / "once"))) == CURRENT
    assert _found(merge_web_event_loads(raw, str(scratch / "merged" / "once"))) == CURRENT
    folder = str(scratch / "merged" / "backwards")
    for loaded_at in (NEW, OLD, OLD):
        merge_events(folder, keyed_events(raw, loaded_at))
    assert _found(current_events(spark, folder, keyed_events(raw, None).schema)) == CURRENT


def test_a_merge_that_stopped_between_blocks_runs_again(spark, scratch):
    raw = spark.createDataFrame(ROWS, RAW_WEB_EVENTS)
    folder = str(scratch / "merged" / "stopped")
    merge_events(folder, keyed_events(raw, OLD))
    # As if only the block of the first ids had been moved into place.
    merge_events(folder, keyed_events(raw, NEW).where(f"event_id < {BLOCK}"))
    merge_events(folder, keyed_events(raw, NEW))
    assert _found(current_events(spark, folder, keyed_events(raw, None).schema)) == CURRENT


def test_only_touched_blocks_are_written(spark, scratch):
    raw = spark.createDataFrame(ROWS, RAW_WEB_EVENTS)
    folder = scratch / "merged" / "blocks"
    merge_web_event_loads(raw, str(folder))
    versions = {b: len(list((folder / f"block={b}").glob("version=*"))) for b in (0, 1, 9)}
    assert versions == {0: 2, 1: 1, 9: 1}


def test_no_loads_give_an_empty_fact(spark, scratch):
    merged = merge_web_event_loads(spark.createDataFrame([], RAW_WEB_EVENTS), str(scratch / "merged" / "none"))
    assert merged.count() == 0 and merged.columns[-1] == "_loaded_at"
