"""Named jobs: one ``(spark, folder) -> DataFrame`` entry point each.

``folder`` holds the raw tables as Parquet files named after the tables
(``raw_customers.parquet``, ..., ``fx_payloads.parquet``).  Every job
builds its plan from those scans and returns the result DataFrame.  Jobs
that use exchange rates first materialize the two small rate tables and
check their size; only jobs that write (loads, exports, the warehouse
build, streams) run their main work themselves.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import profile, quality
from starmart.plans import approximate, diagnostics, event_loads, products, rate_updates, recommendations, reports, segments, staging, warehouse
from starmart.plans.models import Models
from starmart.plans.suite import (
    ALL_CHECKS,
    CORE_MART_CHECKS,
    INTERMEDIATE_CHECKS,
    MARKETING_MART_CHECKS,
    STAGING_CHECKS,
    failure_details,
    reconcile_order_totals as _reconcile,
    run_suite,
)
from starmart.sources import files, jdbc, landing, rates
from starmart.sources.raw import RawTables
from starmart.sources.schemas import RAW_WEB_EVENTS
from starmart.streaming import order_lines, web_events
from starmart.streaming.common import run_to_end


def _models(spark: SparkSession, folder: str) -> Models:
    return Models.from_parquet(spark, folder)


# Staging, intermediate and mart models --------------------------------------


def stg_postgres__customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, case-normalised customer accounts."""
    return _models(spark, folder).stg_postgres__customers


def stg_postgres__products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product catalogue."""
    return _models(spark, folder).stg_postgres__products


def stg_postgres__orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order headers with normalised status and currency."""
    return _models(spark, folder).stg_postgres__orders


def stg_postgres__order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines."""
    return _models(spark, folder).stg_postgres__order_items


def stg_s3__web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clickstream; rows with an unreadable event time are counted as
    the observed metric ``unreadable_event_times``."""
    raw = RawTables.from_parquet(spark, folder).web_events
    return staging.stg_s3__web_events(raw, unreadable="unreadable_event_times")


def stg_s3__marketing_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Typed marketing-spend feed."""
    return _models(spark, folder).stg_s3__marketing_spend


def stg_api__fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed exchange-rate quotes."""
    return _models(spark, folder).stg_api__fx_rates


def int_fx__daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Dense daily rate per currency over the calendar."""
    return _models(spark, folder).int_fx__daily_rates


def int_order_items__enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with header and converted amounts."""
    return _models(spark, folder).int_order_items__enriched


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension."""
    return _models(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension."""
    return _models(spark, folder).dim_products


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension (the folder is not read)."""
    return _models(spark, folder).dim_dates


def dim_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channel dimension."""
    return _models(spark, folder).dim_channels


def fct_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line fact."""
    return _models(spark, folder).fct_order_items


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact: what each order was worth in US dollars and locally."""
    return _models(spark, folder).fct_orders


def fct_marketing_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing-spend fact."""
    return _models(spark, folder).fct_marketing_spend


def fct_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Web-event fact."""
    return _models(spark, folder).fct_web_events


def flatten_rate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Rate documents flattened to quotes, or the fallback snapshot."""
    return rates.rate_quotes(RawTables.from_parquet(spark, folder).fx_payloads)


def rejected_rate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Rate documents rejected for their shape."""
    return rates.rejected_rate_payloads(RawTables.from_parquet(spark, folder).fx_payloads)


# Data checks -----------------------------------------------------------------


def checks_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty staging checks."""
    return run_suite(_models(spark, folder), STAGING_CHECKS, reconcile=False)


def checks_intermediate(spark: SparkSession, folder: str) -> DataFrame:
    """The four intermediate checks."""
    return run_suite(_models(spark, folder), INTERMEDIATE_CHECKS, reconcile=False)


def checks_core_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty-five core mart checks."""
    return run_suite(_models(spark, folder), CORE_MART_CHECKS, reconcile=False)


def checks_marketing_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven marketing mart checks."""
    return run_suite(_models(spark, folder), MARKETING_MART_CHECKS, reconcile=False)


def run_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All 61 checks, the reconciliation included."""
    return run_suite(_models(spark, folder), ALL_CHECKS, reconcile=True)


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose total disagrees with their lines by more than a cent."""
    m = _models(spark, folder)
    return _reconcile(m.fct_orders, m.fct_order_items)


def check_source_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """The order database's constraints checked on its extracts."""
    return diagnostics.check_source_constraints(RawTables.from_parquet(spark, folder).by_name())


# Diagnostics ------------------------------------------------------------------


def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose order header is missing."""
    m = _models(spark, folder)
    return diagnostics.orphan_order_items(m.stg_postgres__order_items, m.stg_postgres__orders)


def orders_without_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Headers with no line."""
    m = _models(spark, folder)
    return diagnostics.orders_without_lines(m.stg_postgres__orders, m.stg_postgres__order_items)


def duplicate_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails shared by several accounts once case is ignored."""
    return diagnostics.duplicate_customer_emails(_models(spark, folder).stg_postgres__customers)


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids delivered more than once."""
    return diagnostics.duplicate_event_ids(_models(spark, folder).stg_s3__web_events)


def repeated_rate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Days and currencies quoted more than once."""
    return diagnostics.repeated_rate_quotes(_models(spark, folder).stg_api__fx_rates)


def spend_grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Day and channel pairs with several spend rows."""
    return diagnostics.spend_grain_violations(_models(spark, folder).stg_s3__marketing_spend)


def nonconforming_order_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown order statuses and currency codes."""
    return diagnostics.nonconforming_order_codes(_models(spark, folder).stg_postgres__orders)


def missing_rate_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines converted at the default rate, per currency."""
    m = _models(spark, folder)
    return diagnostics.missing_rate_conversions(m.int_order_items__enriched, m.int_fx__daily_rates)


def fx_fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted, carried and empty calendar days per currency."""
    m = _models(spark, folder)
    return diagnostics.fx_fill_gaps(m.int_fx__daily_rates, m.stg_api__fx_rates)


def fx_conversion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and amounts per currency, month and rate basis (quoted, carried, default)."""
    m = _models(spark, folder)
    return diagnostics.fx_conversion_audit(m.int_order_items__enriched, m.int_fx__daily_rates, m.stg_api__fx_rates)


def web_event_load_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and event-time span per clickstream load."""
    return diagnostics.web_event_load_batches(RawTables.from_parquet(spark, folder).web_events)


def late_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clickstream rows that arrived later than they were due, per day and type."""
    return diagnostics.late_web_events(RawTables.from_parquet(spark, folder).web_events)


def quarantined_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clickstream rows with an unreadable event time."""
    return diagnostics.quarantined_web_events(RawTables.from_parquet(spark, folder).web_events)


# Reports ------------------------------------------------------------------------


def channel_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend, reach and cost per click per channel."""
    m = _models(spark, folder)
    return reports.channel_monthly_performance(m.fct_marketing_spend, m.dim_channels)


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Active days, spend, reach and cost per click per campaign."""
    return reports.campaign_performance(_models(spark, folder).fct_marketing_spend)


def daily_spend_vs_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Spend beside orders and revenue for every calendar day."""
    m = _models(spark, folder)
    return reports.daily_spend_vs_revenue(m.dim_dates, m.fct_marketing_spend, m.fct_orders)


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The day's orders, revenue, spend, traffic and sign-ups."""
    m = _models(spark, folder)
    return reports.daily_kpis(m.dim_dates, m.fct_orders, m.fct_marketing_spend, m.fct_web_events, m.dim_customers)


def daily_revenue_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per day and order currency."""
    return reports.daily_revenue_by_currency(_models(spark, folder).fct_orders)


def weekend_weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue on weekend days versus weekdays."""
    m = _models(spark, folder)
    return reports.weekend_weekday_revenue(m.fct_orders, m.dim_dates)


def web_event_type_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Events, sessions and known visitors per day and event type."""
    return reports.web_event_type_daily(_models(spark, folder).fct_web_events)


def anonymous_traffic_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of anonymous clickstream traffic."""
    return reports.anonymous_traffic_daily(_models(spark, folder).fct_web_events)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Visitor, events, span and checkout per session."""
    return reports.session_summary(_models(spark, folder).fct_web_events)


def session_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sessions reaching product view, cart and checkout."""
    return reports.session_funnel_daily(_models(spark, folder).fct_web_events)


def customer_web_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Web activity per signed-in customer."""
    return reports.customer_web_activity(_models(spark, folder).fct_web_events)


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most requested pages."""
    return reports.top_pages(_models(spark, folder).fct_web_events)


def fx_monthly_average_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean, low and high daily rate per currency."""
    return reports.fx_monthly_average_rates(_models(spark, folder).int_fx__daily_rates)


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lines, units and revenue per product category."""
    m = _models(spark, folder)
    return reports.monthly_revenue_by_category(m.fct_order_items, m.dim_products)


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, customers and revenue per customer country."""
    m = _models(spark, folder)
    return reports.revenue_by_country_month(m.fct_orders, m.dim_customers)


def order_status_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders and revenue per order status."""
    return reports.order_status_monthly(_models(spark, folder).fct_orders)


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the highest revenue."""
    m = _models(spark, folder)
    return reports.top_products_by_revenue(m.fct_order_items, m.dim_products)


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred customers with the highest revenue."""
    m = _models(spark, folder)
    return reports.top_customers_by_revenue(m.fct_orders, m.dim_customers)


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Returned and cancelled shares of order lines per category and month."""
    m = _models(spark, folder)
    return reports.product_return_rates(m.fct_order_items, m.dim_products)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, order days, units and revenue per customer."""
    return reports.customer_order_summary(_models(spark, folder).fct_orders)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per first-order cohort and month since."""
    return reports.customer_cohort_retention(_models(spark, folder).fct_orders)


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups per creation month and country."""
    return reports.new_customers_by_month(_models(spark, folder).dim_customers)


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue per number of lines."""
    return reports.order_size_distribution(_models(spark, folder).fct_orders)


def customer_first_touch(spark: SparkSession, folder: str) -> DataFrame:
    """First visit, first order and the days between, per customer."""
    m = _models(spark, folder)
    return reports.customer_first_touch(m.dim_customers, m.fct_web_events, m.fct_orders)


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """Profile, order totals and web activity per customer."""
    m = _models(spark, folder)
    return reports.customer_360(m.dim_customers, m.fct_orders, m.fct_web_events)


def campaign_attributed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per campaign whose link the buyer last followed."""
    m = _models(spark, folder)
    return recommendations.campaign_attributed_revenue(m.fct_orders, m.stg_postgres__orders, m.stg_s3__web_events)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often ordered with each product."""
    m = _models(spark, folder)
    return recommendations.products_bought_together(m.stg_postgres__order_items, m.stg_postgres__orders)


def product_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that saw each product and put it in the cart, beside its sales."""
    m = _models(spark, folder)
    return products.product_conversion(m.stg_postgres__products, m.stg_s3__web_events, m.stg_postgres__orders, m.stg_postgres__order_items)


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers put in the cart but have not ordered since, for reminder mails."""
    m = _models(spark, folder)
    return products.abandoned_carts(
        m.stg_s3__web_events, m.stg_postgres__orders, m.stg_postgres__order_items, m.dim_customers, m.dim_products
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every buyer by how recently, how often and for how much they ordered."""
    return segments.customer_segments(_models(spark, folder).fct_orders)


def forecast_product_demand(spark: SparkSession, folder: str, forecast_from: dt.date | None = None) -> DataFrame:
    """Units of every product expected in the four weeks from ``forecast_from`` (default: next Monday)."""
    today = dt.date.today()
    m = _models(spark, folder)
    return products.forecast_product_demand(
        m.stg_postgres__products, m.stg_postgres__orders, m.stg_postgres__order_items,
        forecast_from or today + dt.timedelta(days=7 - today.weekday()),
    )


# Approximate reports --------------------------------------------------------------


def approx_distinct_sessions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sessions and visitors per day."""
    return approximate.approx_distinct_sessions_daily(_models(spark, folder).fct_web_events)


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return approximate.approx_distinct_customers_monthly(_models(spark, folder).fct_orders)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate order-value quantiles per currency and overall."""
    return approximate.approx_order_value_quantiles(_models(spark, folder).fct_orders)


def approx_heavy_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Signed-in visitors producing at least 1% of all events."""
    return approximate.approx_heavy_visitors(_models(spark, folder).fct_web_events)


# Loads, exports, the warehouse build and freshness ------------------------------------


def source_freshness(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """Latest load time, age and status per raw table at ``now`` (default:
    the current UTC time)."""
    at = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return quality.source_freshness(RawTables.from_parquet(spark, folder).by_name(), at)


def profile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What every column of every raw table holds: NULLs, distinct, least, greatest and most frequent values."""
    return profile.profile_tables(RawTables.from_parquet(spark, folder).by_name())


def build_warehouse(spark: SparkSession, folder: str, gate: bool = False) -> DataFrame:
    """Build and store the whole warehouse, run the checks, report per model."""
    return warehouse.build_warehouse(spark, RawTables.from_parquet(spark, folder), gate=gate)


def refresh_warehouse(
    spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Land every source, measure its freshness, build and check the warehouse from what landed.

    Both times default to the current UTC time.
    """
    current = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    return warehouse.refresh_warehouse(spark, RawTables.from_parquet(spark, folder), loaded_at or current, now or current)


def check_failure_details(spark: SparkSession, folder: str) -> DataFrame:
    """Store the offending values behind every failed check in ``marts.check_failures``; return them."""
    landing.overwrite_table(failure_details(_models(spark, folder)), "marts", "check_failures")
    return spark.table("marts.check_failures")


def reconcile_orders_to_source(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose lines or revenue differ between the fact and the order database."""
    m = _models(spark, folder)
    return diagnostics.reconcile_orders_to_source(m.stg_postgres__order_items, m.fct_orders)


def merge_web_event_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the clickstream loads one after another into a stored fact with one row per event id."""
    root = _stream_folder(spark, "merged_web_events", folder, "raw_web_events")
    return event_loads.merge_web_event_loads(RawTables.from_parquet(spark, folder).web_events, f"{root}/table")


def apply_rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a stored order fact at the rates of the documents that arrived; what each of them changed."""
    m = _models(spark, folder)
    root = _stream_folder(spark, "orders_at_current_rates", folder, "raw_orders")
    return rate_updates.apply_rate_documents(root, m.stg_postgres__order_items, m.stg_postgres__orders, m.raw.fx_payloads)


def load_raw_sources(spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land the seven sources into the ``raw`` database; rows per table."""
    return landing.load_raw_sources(spark, RawTables.from_parquet(spark, folder), loaded_at)


def export_feeds_csv(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Write the clickstream and spend feeds as CSV folders; rows per feed.

    By default the folders go under ``exports`` in the session warehouse.
    """
    raw = RawTables.from_parquet(spark, folder)
    root = output_root or f"{landing.warehouse_root(spark)}/exports"
    return files.export_feeds_csv(
        spark, {"web_events": raw.web_events, "marketing_spend": raw.marketing_spend}, root
    )


def load_operational_db(spark: SparkSession, folder: str, url: str, properties: dict | None = None) -> DataFrame:
    """Truncate and reload the order database at ``url`` from the extracts."""
    return jdbc.load_operational_db(spark, RawTables.from_parquet(spark, folder).by_name(), url, properties)


# Streams ------------------------------------------------------------------------------


def _arriving(folder: str, table: str) -> str:
    """The table's files in ``folder``: one Parquet file, or a folder that files arrive in."""
    return f"{folder.rstrip('/')}/{table}.parquet*"


def _stream_folder(spark: SparkSession, job: str, folder: str, table: str) -> str:
    """Where a stream over ``table`` in ``folder`` keeps its table and progress.

    The place is the same for every run, so a stream that is started again
    goes on where it stopped.  A table that is one file gets a new place
    when the file is rewritten, and is read anew; in a folder that files
    arrive in, files must not be rewritten.
    """
    found = spark.read.format("binaryFile").load(_arriving(folder, table)).select("path", "modificationTime", "length")
    single = found.where(F.endswith("path", F.lit(f"/{table}.parquet"))).select(F.unix_micros("modificationTime"), "length")
    version = "".join(f"\n{changed} {length}" for changed, length in single.collect())
    source = hashlib.sha256((folder.rstrip("/") + version).encode()).hexdigest()[:16]
    return f"{landing.warehouse_root(spark)}/streams/{job}/{source}"


def stream_land_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Land arriving clickstream files in a raw table; the table after the
    stream has caught up."""
    root = _stream_folder(spark, "land_web_events", folder, "raw_web_events")
    source = _arriving(folder, "raw_web_events")
    run_to_end(web_events.land_web_events(spark, source, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(RAW_WEB_EVENTS).parquet(f"{root}/table")


def stream_fct_web_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build the web-event fact from arriving clickstream files."""
    root = _stream_folder(spark, "fct_web_events", folder, "raw_web_events")
    source = _arriving(folder, "raw_web_events")
    run_to_end(web_events.build_fct_web_events(spark, source, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event counts per type over arriving clickstream files."""
    root = _stream_folder(spark, "hourly_event_counts", folder, "raw_web_events")
    source = _arriving(folder, "raw_web_events")
    run_to_end(web_events.count_events_hourly(spark, source, f"{root}/counts", f"{root}/checkpoint"))
    return web_events.read_hourly_counts(spark, f"{root}/counts")


def stream_enrich_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich arriving order-line files with the folder's headers and rates."""
    m = _models(spark, folder)
    root = _stream_folder(spark, "enrich_order_lines", folder, "raw_order_items")
    query = order_lines.enrich_order_lines(
        spark, _arriving(folder, "raw_order_items"), m.stg_postgres__orders, m.int_fx__daily_rates,
        f"{root}/table", f"{root}/checkpoint",
    )
    run_to_end(query)
    return spark.read.parquet(f"{root}/table")
