"""Exchange-rate documents: parse, validate, flatten, fall back.

A landed rate document is a JSON object of the time-series shape::

    {"base": "USD", "start_date": ..., "end_date": ...,
     "rates": {"2025-01-02": {"EUR": 0.93, "JPY": 148.0}, ...}}

Rates are quote-currency units per US dollar.  A document is valid when
``rates`` is absent (or JSON null), or is an object whose every value is an
object mapping currency codes to numbers or null.  Any other shape -- for
example a single-day snapshot whose ``rates`` map currencies straight to
numbers -- is rejected as a whole and yields no quotes, so a malformed
document can never pass as an empty feed.

All parsing is ``from_json`` on the executors: documents are never brought
to the driver, and the work is spread over however many documents land.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import BASE_CURRENCY, FALLBACK_RATE_DATE, FALLBACK_RATES
from starmart.operators.relational import literal_rows
from starmart.sources.schemas import FX_RATES

_OBJECT = "map<string,string>"
_QUOTES = "map<string,double>"


def read_rate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Rate documents landed as JSON files under ``path``, one row per file.

    Pretty-printed documents span lines, so each file is read whole; the
    columns match the landed-document table (``payload_id`` is a hash of the
    file's path, ``fetched_at`` its modification time) and feed
    :func:`flatten_rate_payloads` unchanged.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def _is_rate(value: Column) -> Column:
    """Whether a JSON value is a number or null."""
    return value.isNull() | F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT|VOID)")


def _parsed(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed document parts and a validity flag to each payload."""
    # As the only element of a list, so that text after the document makes it invalid.
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<{_OBJECT}>")
    doc = F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))
    typed = F.try_parse_json(F.col(body))
    rates_kind = F.schema_of_variant(F.try_variant_get(typed, "$.rates", "variant"))
    # Text that only looks like a number or an object is told apart by its type.
    typed_days = F.try_variant_get(typed, "$.rates", "map<string,map<string,variant>>")
    rates_text = doc["rates"]
    by_day = F.from_json(rates_text, _OBJECT)
    quotes = F.transform_values(by_day, lambda _day, text: F.from_json(text, _QUOTES))
    return (
        payloads.withColumn("_doc", doc)
        .withColumn("_by_day", quotes)
        .withColumn("_rates_text", rates_text)
        .withColumn("_rates_kind", rates_kind)
        .withColumn(
            "_reason",
            F.when(F.col("_doc").isNull(), F.lit("body is not a JSON object"))
            .when(F.col("_rates_text").isNull(), F.lit(None))
            .when(F.col("_by_day").isNull() | ~F.col("_rates_kind").startswith("OBJECT"), F.lit("rates is not an object"))
            .when(
                ~F.coalesce(F.forall(F.map_values(typed_days), lambda day: day.isNotNull() & F.forall(F.map_values(day), _is_rate)), F.lit(False)),
                F.lit("a rates entry is not a currency-to-number object"),
            ),
        )
    )


def flatten_rate_payloads(
    payloads: DataFrame, default_base: str = BASE_CURRENCY, body: str = "body"
) -> DataFrame:
    """One row per valid document, quoted day and currency.

    Columns ``rate_date`` (the day key text), ``base_currency`` (``base``,
    or ``default_base`` when absent), ``currency`` (the key as written) and
    ``rate_to_usd`` (double, NULL kept).  Days quoted by several documents
    give a row for each; nothing is deduplicated.
    """
    valid = _parsed(payloads, body).where(F.col("_doc").isNotNull() & F.col("_reason").isNull())
    days = valid.select(
        F.coalesce(F.col("_doc")["base"], F.lit(default_base)).alias("base_currency"),
        F.explode(F.col("_by_day")).alias("rate_date", "_quotes"),
    )
    return days.select(
        "rate_date",
        "base_currency",
        F.explode("_quotes").alias("currency", "rate_to_usd"),
    ).select("rate_date", "base_currency", "currency", F.col("rate_to_usd").cast("double"))


def rejected_rate_payloads(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Documents rejected for their shape: ``payload_id, file_name, reason``."""
    return (
        _parsed(payloads, body)
        .where(F.col("_reason").isNotNull())
        .select("payload_id", "file_name", F.col("_reason").alias("reason"))
    )


def fallback_rates(spark: SparkSession) -> DataFrame:
    """The static one-day snapshot, in the flattened quote layout."""
    rows = [(FALLBACK_RATE_DATE, BASE_CURRENCY, code, float(rate)) for code, rate in FALLBACK_RATES]
    return literal_rows(spark, rows, FX_RATES.names, [f.dataType.simpleString() for f in FX_RATES.fields])


def rates_or_fallback(rates: DataFrame, fallback: DataFrame) -> DataFrame:
    """``rates`` when it has any row, otherwise ``fallback``.

    Expressed lazily: the fallback rows are kept only where an uncorrelated
    ``EXISTS`` over ``rates`` is false, which Spark evaluates once as a
    subquery, so no action runs while the plan is built.
    """
    return rates.unionByName(fallback.where(~rates.exists()))


def rate_quotes(payloads: DataFrame, body: str = "body") -> DataFrame:
    """Flattened quotes of every valid document, or the snapshot if none."""
    spark = payloads.sparkSession
    return rates_or_fallback(flatten_rate_payloads(payloads, body=body), fallback_rates(spark))
