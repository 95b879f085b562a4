"""A stored order fact that follows exchange-rate documents as they arrive.

The order lines are stored once, by order day, without rates.  A document
changes the rates of some currencies on some days; only the lines at those
rates are converted anew, and only those days of the fact are written, as a
new version beside the older ones.  A log, written last, says which days each version holds, so a reader
finds the current version of each day without looking into files, and a
document that stopped midway is applied anew on what was there before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.config import DEFAULT_FX_RATE
from starmart.functions.columns import date_key
from starmart.operators.relational import convert_currency, literal_rows
from starmart.plans.intermediate import int_fx__daily_rates, int_order_items__enriched
from starmart.plans.marts import fct_orders
from starmart.plans.staging import stg_api__fx_rates
from starmart.sources.rates import fallback_rates, flatten_rate_payloads

LINES = (
    "order_id bigint, customer_id bigint, order_date date, order_status string, currency_code string, "
    "quantity bigint, gross_amount_usd decimal(18,2)"
)
FACT = (
    "order_key string, order_id bigint, customer_key string, order_date_key int, order_status string, "
    "currency_code string, num_line_items bigint, total_quantity bigint, "
    "gross_amount_usd decimal(28,2), gross_amount_local decimal(28,2)"
)
QUOTES = "rate_date date, base_currency string, quote_currency string, rate_to_usd double"
DAILY_RATES = "rate_date date, currency string, rates array<double>"
CHANGES = (
    "payload_id bigint, currency_code string, changed_orders bigint, changed_days bigint, "
    "change_usd decimal(38,2), change_local decimal(38,2)"
)
#: Per version of the fact: the document applied (none for the first) and the days written.
LOG = "version int, payload_id bigint, days array<int>"
#: Columns that tell orders apart and that no rate changes.
HEADER = ("order_id", "customer_key", "order_date_key", "order_status", "currency_code")
MEASURES = ("num_line_items", "total_quantity", "gross_amount_usd", "gross_amount_local")


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table that needs no Python worker."""
    fields = (field.split() for field in schema.split(", "))
    return spark.range(0).select(*(F.lit(None).cast(kind).alias(name) for name, kind in fields))


def _write_by_day(df: DataFrame, path: str, deal: bool = True) -> None:
    """Store ``df`` with its ``day`` (0: none), sorted, so that readers of a few days skip most.

    Files hold neighbouring days; without ``deal``, the days that ``df`` has
    in each partition, which saves a shuffle.
    """
    placed = df.withColumn("day", F.coalesce("order_date_key", F.lit(0)))
    dealt = placed.repartitionByRange("day", "order_id") if deal else placed
    dealt.sortWithinPartitions("day").write.mode("overwrite").parquet(path)


def _applied(spark: SparkSession, folder: str) -> list[Row]:
    """The log, oldest version first: one row per document."""
    _no_rows(spark, LOG).write.mode("append").parquet(f"{folder}/log")
    return sorted(spark.read.schema(LOG).parquet(f"{folder}/log").collect(), key=lambda row: row.version)


def _note(spark: SparkSession, folder: str, version: int, payload_id: int | None, days: list[int]) -> Row:
    row = Row(version=version, payload_id=payload_id, days=days)
    names, types = zip(*(field.split() for field in LOG.split(", ")))
    literal_rows(spark, [tuple(row)], names, types).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    return row


def _store_rates(spark: SparkSession, folder: str, version: int, quotes: DataFrame) -> DataFrame:
    """Add a document's flattened quotes; the rates that order lines are then converted at, per day and currency.

    Version 0 holds the fallback snapshot, which counts while no document has a quote.
    """
    stg_api__fx_rates(quotes).select(*_columns(QUOTES)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/quotes/version={version}")
    stored = spark.read.schema(f"{QUOTES}, version int").parquet(f"{folder}/quotes").where(F.col("version") <= version)
    quoted = stored.where("version > 0")
    daily = int_fx__daily_rates(stored if quoted.isEmpty() else quoted)
    rate = F.coalesce("rate_to_usd", F.lit(DEFAULT_FX_RATE))
    rates = daily.groupBy("rate_date", "currency").agg(F.sort_array(F.collect_list(rate)).alias("rates"))
    rates.coalesce(1).write.mode("overwrite").parquet(f"{folder}/rates/{version}")
    return _rates(spark, folder, version)


def _rates(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(DAILY_RATES).parquet(f"{folder}/rates/{version}")


def changed_rates(before: DataFrame, after: DataFrame) -> tuple[list[int], list[str]]:
    """The days, as date keys, and the currencies that convert otherwise than before; at most the calendar's days."""
    default = F.array(F.lit(DEFAULT_FX_RATE))  # a currency without rates converts at the default too
    both = before.withColumnRenamed("rates", "was").join(after, ["rate_date", "currency"], "full")
    changed = both.where(F.coalesce("was", default) != F.coalesce("rates", default))
    found = changed.select("rate_date", "currency").collect()
    return sorted({int(f"{row.rate_date:%Y%m%d}") for row in found}), sorted({row.currency for row in found if row.currency is not None})


def _orders_at(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """The order fact of stored lines at the given rates."""
    lookup = rates.select("rate_date", "currency", F.explode("rates").alias("rate_to_usd"))
    return fct_orders(convert_currency(
        lines, lookup, "gross_amount_usd", "order_date", "currency_code", DEFAULT_FX_RATE, "fx_rate", "gross_amount_local",
    ))


def _stored_orders(spark: SparkSession, folder: str, log: list[Row]) -> DataFrame:
    """The fact after the versions in ``log``, with its ``day``; only current files are read."""
    latest = {day: row.version for row in log for day in row.days}
    days: dict[int, list[int]] = {}
    for day, version in latest.items():
        days.setdefault(version, []).append(day)
    held = [(F.col("version") == version) & F.col("day").isin(written) for version, written in days.items()]
    first = (F.col("version") == 0) & ~F.col("day").isin(list(latest))
    stored = spark.read.schema(f"{FACT}, version int, day int").parquet(f"{folder}/fact")
    return stored.where(reduce(lambda a, b: a | b, held, first))


def _differences(before: DataFrame, after: DataFrame, payload_id: int) -> DataFrame:
    """Per currency, how many orders and days differ between two states of the fact, and by how much."""
    signed = [
        df.select(*HEADER, *((F.col(name) * sign).alias(name) for name in MEASURES)) for df, sign in ((before, -1), (after, 1))
    ]
    orders = signed[0].unionAll(signed[1]).groupBy(*HEADER).agg(*(F.sum(name).alias(name) for name in MEASURES))
    changed = orders.where(" or ".join(f"{name} <> 0" for name in MEASURES))
    money = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,2)")
    by_day = changed.groupBy("currency_code", "order_date_key").agg(
        F.count(F.lit(1)).alias("orders"), money("gross_amount_usd").alias("usd"), money("gross_amount_local").alias("local")
    )
    return by_day.groupBy("currency_code").agg(
        F.sum("orders").alias("changed_orders"), F.count(F.lit(1)).alias("changed_days"),
        money("usd").alias("change_usd"), money("local").alias("change_local"),
    ).select(F.lit(payload_id).cast("bigint").alias("payload_id"), *_columns(CHANGES)[1:])


def create_fact(folder: str, items: DataFrame, orders: DataFrame) -> Row:
    """Store the staged order lines by day, and the fact as it is before any document."""
    spark = items.sparkSession
    unrated = _no_rows(spark, "rate_date date, currency string, rate_to_usd double")
    lines = int_order_items__enriched(items, orders, unrated).select(*_columns(LINES))
    _write_by_day(lines.withColumn("order_date_key", date_key("order_date")), f"{folder}/lines")
    rates = _store_rates(spark, folder, 0, fallback_rates(spark))
    stored = spark.read.schema(LINES).parquet(f"{folder}/lines")
    _write_by_day(_orders_at(stored, rates), f"{folder}/fact/version=0")
    _no_rows(spark, CHANGES).write.mode("overwrite").parquet(f"{folder}/changes/version=0")
    return _note(spark, folder, 0, None, [])


def apply_document(folder: str, documents: DataFrame, payload_id: int, log: list[Row]) -> Row:
    """Bring the fact up to one more of ``documents``; ``log`` tells which it holds already."""
    spark, version = documents.sparkSession, len(log)
    rates = _store_rates(spark, folder, version, flatten_rate_payloads(documents.where(F.col("payload_id") == payload_id)))
    days, currencies = changed_rates(_rates(spark, folder, version - 1), rates)
    if days:
        touched = F.col("day").isin(days)
        rerated = F.coalesce(F.col("currency_code").isin(currencies), F.lit(False))
        lines = spark.read.schema(f"{LINES}, day int").parquet(f"{folder}/lines").where(touched & rerated)
        old = _stored_orders(spark, folder, log).where(touched)
        orders = _orders_at(lines, rates).unionByName(old.where(~rerated).select(*_columns(FACT)))
        _write_by_day(orders, f"{folder}/fact/version={version}", deal=False)
        new = spark.read.schema(f"{FACT}, version int, day int").parquet(f"{folder}/fact").where(F.col("version") == version)
        changes = _differences(old.where(rerated), new.where(rerated), payload_id)
        changes.coalesce(1).write.mode("overwrite").parquet(f"{folder}/changes/version={version}")
    return _note(spark, folder, version, payload_id, days)


def apply_rate_documents(folder: str, items: DataFrame, orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Apply every document that the fact in ``folder`` doesn't hold yet, in order of arrival.

    ``items`` and ``orders`` are the staged order lines and headers, read
    only when there is no fact yet.  Returns what each document changed, per
    currency: orders, days, and revenue in US dollars and in the currency.
    Documents that change nothing, such as rejected ones, have no row.
    """
    spark = documents.sparkSession
    log = _applied(spark, folder) or [create_fact(folder, items, orders)]
    held = {row.payload_id for row in log}
    for row in documents.select("payload_id", "fetched_at").orderBy("fetched_at", "payload_id").collect():
        if row.payload_id not in held:
            log.append(apply_document(folder, documents, row.payload_id, log))
            held.add(row.payload_id)
    changes = spark.read.schema(f"{CHANGES}, version int").parquet(f"{folder}/changes")
    # A document that stopped midway may have left changes that it has not made.
    return changes.where(F.col("version").isin([row.version for row in log if row.days])).drop("version")


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact at the rates of all documents applied so far."""
    return _stored_orders(spark, folder, _applied(spark, folder)).select(*_columns(FACT))
