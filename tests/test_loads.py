"""Sinks and landing: exact round trips and idempotent reruns."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.sources.files import read_csv, write_csv
from starmart.sources.landing import land, load_raw_sources, overwrite_table
from starmart.sources.schemas import RAW_MARKETING_SPEND, RAW_WEB_EVENTS
from tests.golden import golden_raw

# Clickstream-like rows made up for the test, with awkward text on purpose.
ODD_EVENTS = [
    (1, "s-1", 7.0, "page_view", "/p/1", "2025-01-01T00:00:00", "2026-01-02 01:16:42"),
    (1, "s-1", 7.0, "page_view", "/p/1", "2025-01-01T00:00:00", "2026-01-02 01:16:42"),
    (2, "s,2", None, None, '/search?q="lamp", big', None, "2026-01-02 01:16:42"),
    (3, "s\n3", 3.5, "", "", "2025-02-30T01:00:00", "2026-01-03 02:05:19"),
    (4, None, -1.0, "Checkout", "/p/2?x=1\r\ny=2", "2025-03-01 10:00:00.123456", "2026-01-03 02:05:19"),
    (5, "  padded ", 2.0, " page_view", "/p/3 ", "2025-03-01T11:00:00", "2026-01-03 02:05:19"),
]


def _data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


def test_csv_round_trip_keeps_every_row(spark, scratch):
    df = spark.createDataFrame(ODD_EVENTS, RAW_WEB_EVENTS)
    path = str(scratch / "csv" / "web_events")
    assert write_csv(df, path) == len(ODD_EVENTS)
    back = read_csv(spark, path, RAW_WEB_EVENTS, multi_line=True)
    assert Counter(tuple(r) for r in back.collect()) == Counter(ODD_EVENTS)
    with open(os.path.join(path, sorted(_data_files(path))[0])) as f:
        assert f.readline().strip() == ",".join(RAW_WEB_EVENTS.names)


def test_csv_replaces_output_and_writes_no_data_for_empty_input(spark, scratch):
    path = str(scratch / "csv" / "spend")
    rows = [("2025-01-01", "meta", "meta_202501", 10.5, 100, 3.0, "2026-01-02 01:16:42")]
    write_csv(spark.createDataFrame(rows, RAW_MARKETING_SPEND), path)
    assert write_csv(spark.createDataFrame([], RAW_MARKETING_SPEND), path) == 0
    assert read_csv(spark, path, RAW_MARKETING_SPEND).count() == 0
    assert all(os.path.getsize(os.path.join(path, f)) == 0 for f in _data_files(path))


def test_land_upper_cases_and_stamps(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 9, 2, 30, 0), "x")], "id long, created_at timestamp_ntz, _loaded_at string"
    )
    row = land(df, dt.datetime(2026, 1, 2, 0, 0, 0)).first()
    assert row.asDict() == {"ID": 1, "CREATED_AT": "2025-03-09 02:30:00", "_LOADED_AT": "2026-01-02 00:00:00"}


def test_overwrite_table_replaces_rows(spark):
    first = spark.range(5).withColumn("v", F.lit("a"))
    assert overwrite_table(first, "test_layer", "numbers") == 5
    assert overwrite_table(spark.range(3).withColumn("v", F.lit("b")), "test_layer", "numbers") == 3
    assert sorted(r.id for r in spark.table("test_layer.numbers").collect()) == [0, 1, 2]


def test_load_raw_sources_is_repeatable(spark):
    raw = golden_raw(spark)
    stamp = dt.datetime(2026, 1, 2, 0, 0, 0)
    first = {r.table_name: r.row_count for r in load_raw_sources(spark, raw, stamp, database="raw_test").collect()}
    second = {r.table_name: r.row_count for r in load_raw_sources(spark, raw, stamp, database="raw_test").collect()}
    assert first == second == {
        "customers": 2, "products": 2, "orders": 6, "order_items": 7,
        "web_events": 0, "marketing_spend": 0, "fx_rates": 4,
    }
    orders = spark.table("raw_test.orders")
    assert orders.columns == ["ORDER_ID", "CUSTOMER_ID", "ORDER_DATE", "STATUS", "CURRENCY", "_LOADED_AT"]
    assert {r._LOADED_AT for r in orders.collect()} == {"2026-01-02 00:00:00"}


def test_build_from_the_bucketed_raw_layer_needs_no_order_shuffle(spark, data_root):
    from starmart.plans.models import Models
    from starmart.sources.raw import RawTables
    from tests.test_plans import plan_text, settings

    folder = str(data_root / "sf0.001")
    load_raw_sources(spark, RawTables.from_parquet(spark, folder), dt.datetime(2026, 1, 2), database="raw_bucketed", order_buckets=4)
    landed = Models(spark, RawTables.from_landed(spark, "raw_bucketed"))
    direct = Models.from_parquet(spark, folder)
    assert Counter(map(tuple, landed.fct_orders.collect())) == Counter(map(tuple, direct.fct_orders.collect()))
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        text = plan_text(Models(spark, RawTables.from_landed(spark, "raw_bucketed")).fct_orders)
    assert "SortMergeJoin [order_id" in text
    assert "Exchange hashpartitioning(order_id" not in text


def test_freshness_of_the_landed_raw_layer(spark, data_root):
    from starmart.operators.quality import source_freshness
    from starmart.sources.raw import RawTables

    folder = str(data_root / "sf0.001")
    load_raw_sources(spark, RawTables.from_parquet(spark, folder), dt.datetime(2026, 1, 2), database="raw_fresh")
    found = source_freshness(RawTables.from_landed(spark, "raw_fresh").by_name(), dt.datetime(2026, 1, 2, 1)).collect()
    assert len(found) == 7 and "fx_rates" in {r.source_table for r in found}
    assert {(r.age_seconds, r.status) for r in found} == {(3600, "pass")}


def test_a_large_csv_file_is_read_by_many_tasks(spark, scratch):
    from tests.test_plans import settings

    path = str(scratch / "csv" / "numbers")
    write_csv(spark.range(20_000).coalesce(1), path)
    with settings(spark, **{"spark.sql.files.maxPartitionBytes": "16384", "spark.sql.files.openCostInBytes": "0"}):
        back = read_csv(spark, path, "id long")
        assert back.rdd.getNumPartitions() > 1
        assert back.distinct().count() == 20_000


def test_malformed_csv_fails_instead_of_nulling(spark, scratch):
    import pytest

    folder = scratch / "csv_bad"
    folder.mkdir()
    # A deliberately broken feed file, made up for the test: text in a numeric column.
    (folder / "part-0.csv").write_text("event_id,session_id\n1,a\nnot-a-number,b\n")
    schema = "event_id long, session_id string"
    with pytest.raises(Exception):
        read_csv(spark, str(folder), schema).collect()


def test_raw_tables_from_delivery_formats(spark, data_root, scratch):
    from starmart.plans.models import Models
    from starmart.sources.files import export_feeds_csv
    from starmart.sources.raw import RawTables

    folder = str(data_root / "sf0.001")
    source = RawTables.from_parquet(spark, folder)
    feeds = scratch / "delivered"
    export_feeds_csv(spark, {"web_events": source.web_events, "marketing_spend": source.marketing_spend}, str(feeds))
    documents = feeds / "rates"
    documents.mkdir()
    for r in source.fx_payloads.select("file_name", "body").collect():
        (documents / r.file_name).write_text(r.body)
    extracts = {"customers": source.customers, "products": source.products, "orders": source.orders, "order_items": source.order_items}
    delivered = RawTables.from_feeds(
        spark, extracts, str(feeds / "web_events"), str(feeds / "marketing_spend"), str(documents)
    )
    direct, rebuilt = Models(spark, source), Models(spark, delivered)
    for name in ("fct_web_events", "fct_marketing_spend", "int_fx__daily_rates", "fct_orders"):
        assert Counter(map(tuple, rebuilt.model(name).collect())) == Counter(map(tuple, direct.model(name).collect())), name


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_feed_export_round_trips_the_real_feeds(spark, data_root, scratch, sample):
    from pyspark.sql.types import StructType

    from starmart import jobs
    from starmart.sources.schemas import RAW_SCHEMAS

    folder, out = str(data_root / sample), str(scratch / f"export_{sample}")
    report = {r.feed: r.row_count for r in jobs.export_feeds_csv(spark, folder, out).collect()}
    for feed, table in (("web_events", "raw_web_events"), ("marketing_spend", "raw_marketing_spend")):
        schema = StructType([f for f in RAW_SCHEMAS[table].fields if f.name != "_loaded_at"])
        back = Counter(map(tuple, read_csv(spark, f"{out}/{feed}", schema).collect()))
        source = Counter(map(tuple, spark.read.parquet(f"{folder}/{table}.parquet").drop("_loaded_at").collect()))
        assert back == source
        assert report[feed] == sum(source.values())


def test_stored_tables_are_compressed_with_zstandard(spark):
    overwrite_table(spark.range(3), "compressed", "numbers")
    assert all(".zstd." in file for file in spark.table("compressed.numbers").inputFiles())
    assert spark.table("compressed.numbers").count() == 3
