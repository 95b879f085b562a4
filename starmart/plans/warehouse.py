"""The full warehouse build: raw tables to stored marts, checked.

Staging and intermediate models are exposed as session views; marts are
stored as replaced Parquet tables in a ``marts`` catalog database and read
back from storage by the checks.  The enriched order lines feed two facts
and several checks, so they are stored once, bucketed on the order id: what
groups or joins them by order needs no shuffle, and nothing is lost with an
executor.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import CALENDAR_END, CALENDAR_START
from starmart.operators.concurrent import run_all
from starmart.operators.quality import source_freshness
from starmart.operators.relational import literal_rows
from starmart.plans.models import LINEAGE, Models
from starmart.plans.staging import unreadable_event_times
from starmart.plans.suite import ALL_CHECKS, RECONCILE_MODEL, checks_for, run_suite
from starmart.sources.landing import LOADED_AT_COLUMN, layer_database, load_raw_sources, overwrite_table, sole_writer
from starmart.sources.raw import RawTables

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "model string, layer string, materialized string, status string, row_count bigint, failed_checks int"
)

# Views that several steps of the build read: stored too, in a database of their own.
SHARED_MODELS = ("int_order_items__enriched",)


def _stored_view(df: DataFrame, marts_database: str, name: str) -> DataFrame:
    """The rows of an order-line view, stored in buckets of the order id."""
    spark, database = df.sparkSession, f"{marts_database}_shared"
    overwrite_table(df, database, name, bucket_by=("order_id", int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spark.table(f"`{database}`.`{name}`")


def _failed_by_model(results: DataFrame) -> dict[str, int]:
    """Checks with failures per model (a few dozen rows, collected)."""
    rows = results.where(F.col("failures") > 0).groupBy("model").count().collect()
    return {r["model"]: int(r["count"]) for r in rows}


def build_warehouse(
    spark: SparkSession,
    raw: RawTables,
    gate: bool = False,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    marts_database: str = "marts",
) -> DataFrame:
    """Build all seventeen models, store the marts, run the 61 checks.

    Returns one row per model: ``model, layer, materialized, status,
    row_count, failed_checks``.  With ``gate``, a model is skipped (NULL
    counts) when a model upstream of it failed a check or was skipped, and
    each model's checks run right after it is built; without it every model
    is built and the whole suite runs once at the end.  A rerun replaces
    every stored table with the same rows.  Clickstream rows whose time text
    does not parse are counted and logged as a warning.  Builds of the same
    marts that are started together run one after another.
    """
    if unreadable := unreadable_event_times(raw.web_events):
        log.warning("%d clickstream rows have an unreadable event time", unreadable)
    database = layer_database(marts_database, "marts")
    build = _build_gated if gate else _build_all
    with sole_writer(spark, database):
        return build(spark, raw, start, end, database)


def _report(spark: SparkSession, report: dict[str, tuple], failed: dict[str, int]) -> DataFrame:
    rows = [
        entry if entry[3] == "skipped" else (*entry[:5], int(failed.get(entry[0], 0))) for entry in report.values()
    ]
    names = [f.split()[0] for f in REPORT_SCHEMA.split(", ")]
    types = [f.split()[1] for f in REPORT_SCHEMA.split(", ")]
    return literal_rows(spark, rows, names, types)


def _build_all(
    spark: SparkSession, raw: RawTables, start: dt.date, end: dt.date, marts_database: str
) -> DataFrame:
    """Every model built, independent writes and counts submitted together."""
    models = Models(spark, raw, start, end)
    views = [n for n, (layer, _) in LINEAGE.items() if layer != "marts"]
    marts = [n for n, (layer, _) in LINEAGE.items() if layer == "marts"]
    for name in views:
        df = models.model(name)
        if name in SHARED_MODELS:
            df = _stored_view(df, marts_database, name)
            models = models.with_overrides({name: df})
        df.createOrReplaceTempView(name)
    frames = {name: models.model(name) for name in marts}
    written = run_all(
        {name: (lambda name=name: overwrite_table(frames[name], marts_database, name)) for name in marts}
    )
    models = models.with_overrides({name: spark.table(f"`{marts_database}`.`{name}`") for name in marts})
    # One pass over every model gives both the check results and the
    # views' row counts (a few dozen rows, collected).
    results = run_suite(models, ALL_CHECKS, reconcile=True, with_rows=True).collect()
    failed: dict[str, int] = {}
    counts: dict[str, int] = {}
    for r in results:
        failed[r.model] = failed.get(r.model, 0) + (1 if r.failures > 0 else 0)
        if r.model_rows is not None:
            counts[r.model] = max(counts.get(r.model, 0), r.model_rows)
    report = {
        name: (name, layer, "table" if layer == "marts" else "view", "built", {**counts, **written}[name], 0)
        for name, (layer, _) in LINEAGE.items()
    }
    return _report(spark, report, failed)


def _build_gated(
    spark: SparkSession, raw: RawTables, start: dt.date, end: dt.date, marts_database: str
) -> DataFrame:
    """Models built one by one in dependency order, each checked before its
    dependants; a failed or skipped upstream model skips them."""
    models = Models(spark, raw, start, end)
    report: dict[str, tuple] = {}
    failed: dict[str, int] = {}
    for name, (layer, upstream) in LINEAGE.items():
        materialized = "table" if layer == "marts" else "view"
        if any(report[u][3] == "skipped" or failed.get(u, 0) > 0 for u in upstream):
            report[name] = (name, layer, materialized, "skipped", None, None)
            continue
        df = models.model(name)
        if layer == "marts":
            rows = overwrite_table(df, marts_database, name)
            models = models.with_overrides({name: spark.table(f"`{marts_database}`.`{name}`")})
        else:
            if name in SHARED_MODELS:
                df = _stored_view(df, marts_database, name)
                models = models.with_overrides({name: df})
            df.createOrReplaceTempView(name)
            rows = df.count()
        report[name] = (name, layer, materialized, "built", rows, 0)
        own = run_suite(models, checks_for([name]), reconcile=name == RECONCILE_MODEL)
        failed.update(_failed_by_model(own))
    return _report(spark, report, failed)


def refresh_warehouse(
    spark: SparkSession,
    sources: RawTables,
    loaded_at: dt.datetime,
    now: dt.datetime,
    raw_database: str = "raw",
    marts_database: str = "marts",
) -> DataFrame:
    """Land every source, then build and check the warehouse from what landed.

    Returns ``stage, name, row_count, status``: a row for each landed table,
    with its freshness at ``now``, and one for each model, 'fail' if any of
    its checks fails.  Neither a stale table nor a failed check stops
    anything.  A rerun replaces every table.
    """
    with sole_writer(spark, raw_database):
        landed = {r.table_name: r.row_count for r in load_raw_sources(spark, sources, loaded_at, raw_database).collect()}
        tables = {name: spark.table(f"`{raw_database}`.`{name}`") for name in landed}
        fresh = {r.source_table: r.status for r in source_freshness(tables, now, LOADED_AT_COLUMN).collect()}
        built = build_warehouse(spark, RawTables.from_landed(spark, raw_database), marts_database=marts_database).collect()
    report = [("landed", name, rows, fresh[name]) for name, rows in landed.items()]
    report += [("built", r.model, r.row_count, "fail" if r.failed_checks else "pass") for r in built]
    return literal_rows(spark, report, ("stage", "name", "row_count", "status"), ("string", "string", "bigint", "string"))
