"""Physical plans: no Python evaluation, pruned scans, the intended shuffles."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import relational
from starmart.operators.quality import Check, run_checks
from starmart.plans.event_loads import keyed_events, newest_by_block
from starmart.plans.models import Models
from starmart.sources.schemas import RAW_WEB_EVENTS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@contextlib.contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.mark.parametrize(
    "name",
    [
        "stg_postgres__customers", "fct_orders", "fct_web_events", "run_check_suite", "daily_kpis",
        "customer_360", "session_summary", "approx_order_value_quantiles", "flatten_rate_payloads",
        "top_customers_by_revenue", "customer_cohort_retention",
    ],
)
def test_no_python_evaluation(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in text]


def test_scans_read_only_needed_columns(spark, data_root):
    m = Models.from_parquet(spark, str(data_root / "sf0.001"))
    text = plan_text(m.fct_orders)
    assert "ReadSchema: struct<order_id:bigint,quantity:bigint,unit_price_usd:decimal(10,2)>" in text
    assert "_loaded_at" not in text
    assert "ReadSchema: struct<session_id:string>" in plan_text(m.fct_web_events.select("session_id"))


def test_order_fact_at_scale_shuffles_only_for_the_line_join(spark, data_root):
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        m = Models.from_parquet(spark, str(data_root / "sf0.001"))
        text = plan_text(m.fct_orders)
    assert text.count("Exchange hashpartitioning(order_id") == 2
    assert len(re.findall(r"(?<!Broadcast)Exchange ", text)) == 2
    assert "SortMergeJoin [order_id" in text
    assert "BroadcastHashJoin [order_date" in text and "LeftOuter" in text


def test_customer_report_pre_aggregates_facts(spark, data_root):
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        text = plan_text(jobs.revenue_by_country_month(spark, str(data_root / "sf0.001")))
    join_at = text.index("SortMergeJoin [customer_key")
    assert "partial_count(1)" in text[join_at:]


def test_loaded_events_are_shuffled_once(spark):
    rows = spark.createDataFrame([], keyed_events(spark.createDataFrame([], RAW_WEB_EVENTS), None).schema)
    with settings(spark, **{"spark.sql.optimizer.excludedRules": "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation"}):
        assert plan_text(newest_by_block(rows)).count("Exchange") == 1


@pytest.mark.parametrize("job", [jobs.reconcile_order_totals, jobs.reconcile_orders_to_source, jobs.product_conversion])
def test_orders_are_dealt_over_all_partitions(spark, data_root, job):
    # A shuffle with a stated number of partitions is not packed into a few large tasks.
    assert "REPARTITION_BY_NUM" in plan_text(job(spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize("job", [jobs.checks_staging, jobs.profile_sources])
def test_ids_are_dealt_over_all_partitions(spark, data_root, job):
    assert "REPARTITION_BY_NUM" in plan_text(job(spark, str(data_root / "sf0.001")))


def test_many_rows_are_dealt_to_more_tasks_than_the_session_states(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    assert relational.dealt_by(spark.range(205), "id").rdd.getNumPartitions() == 21
    assert relational.dealt_by(spark.range(5), "id").rdd.getNumPartitions() == 8


def test_parent_keys_are_dealt_before_they_are_counted(spark):
    keys = spark.range(40).withColumn("parent_id", F.col("id") % 30)
    check = Check("child", "relationships", "parent_id", parent="parent", parent_column="id")
    result = run_checks({"child": keys, "parent": spark.range(20)}, [check])
    assert "REPARTITION_BY_NUM" in plan_text(result)
    assert result.first().failures == 10
