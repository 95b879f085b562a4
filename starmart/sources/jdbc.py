"""Relational databases over JDBC: partitioned extracts and truncating loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import literal_rows

# Order-database tables in load order: parents before children.
OPERATIONAL_TABLES = ("customers", "products", "orders", "order_items")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Full extract of one table; column names come from the database.

    With ``partition_column`` and its bounds the extract is split into
    ``num_partitions`` range queries read in parallel by the executors.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Full extract of ``table`` split into ``num_partitions`` range reads.

    The bounds of the integer ``column`` are asked of the database first
    (one tiny query returning its least and greatest value), so the range
    reads cover the table whatever its id span; rows outside the bounds
    still land in the first and last ranges.
    """
    bounds = read_jdbc(
        spark, url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds", properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return read_jdbc(spark, url, table, properties)
    return read_jdbc(
        spark,
        url,
        table,
        properties,
        partition_column=column,
        lower_bound=int(bounds["lo"]),
        upper_bound=int(bounds["hi"]) + 1,
        num_partitions=num_partitions,
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Empty ``table`` and load every row of ``df`` into it.

    Uses truncate-and-insert, so the table definition (and anything granted
    on it) survives; each task inserts its own partition in batches.
    """
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def _ts(c: str):
    return F.col(c).try_cast("timestamp_ntz").alias(c)


def operational_extracts(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four raw extracts typed for the order database, without load stamps.

    Datetime text becomes timestamps, money ``decimal(10,2)``, ids bigint.
    """
    return {
        "customers": raw["raw_customers"].select(
            F.col("customer_id").cast("bigint"), "first_name", "last_name", "email", "country", _ts("created_at")
        ),
        "products": raw["raw_products"].select(
            F.col("product_id").cast("bigint"),
            "product_name",
            "category",
            F.col("price_usd").cast("decimal(10,2)"),
            _ts("created_at"),
        ),
        "orders": raw["raw_orders"].select(
            F.col("order_id").cast("bigint"), F.col("customer_id").cast("bigint"), _ts("order_date"), "status", "currency"
        ),
        "order_items": raw["raw_order_items"].select(
            F.col("order_item_id").cast("bigint"),
            F.col("order_id").cast("bigint"),
            F.col("product_id").cast("bigint"),
            F.col("quantity").cast("bigint"),
            F.col("unit_price_usd").cast("decimal(10,2)"),
        ),
    }


def load_operational_db(
    spark: SparkSession, raw: Mapping[str, DataFrame], url: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Truncate and reload the order database, parents before children.

    No constraint is assumed on the targets, so orphan lines load too.
    Returns ``table_name, row_count`` read back from each target.
    """
    extracts = operational_extracts(raw)
    report = []
    for table in OPERATIONAL_TABLES:
        write_jdbc(extracts[table], url, table, properties)
        report.append((table, read_jdbc(spark, url, table, properties).count()))
    return literal_rows(spark, report, ("table_name", "row_count"), ("string", "bigint"))
