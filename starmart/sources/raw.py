"""Reading the raw layer: seven tables, each with its declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources.schemas import RAW_SCHEMAS


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<folder>/<name>.parquet``.

    The declared schema is passed to the reader, so column types never
    depend on inference and column pruning reaches the Parquet scan.
    """
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Raw table name -> field of RawTables.
_FIELD = {
    "raw_customers": "customers",
    "raw_products": "products",
    "raw_orders": "orders",
    "raw_order_items": "order_items",
    "raw_web_events": "web_events",
    "raw_marketing_spend": "marketing_spend",
    "fx_payloads": "fx_payloads",
}


@dataclass(frozen=True)
class RawTables:
    """The raw tables a warehouse build starts from.

    Rates come either as landed documents (``fx_payloads``) or, from the
    loader's raw layer, as already flattened quotes (``fx_quotes``).
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    web_events: DataFrame
    marketing_spend: DataFrame
    fx_payloads: DataFrame | None
    fx_quotes: DataFrame | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "RawTables":
        """Raw tables stored as Parquet files named after the tables."""
        return cls(**{_FIELD[name]: read_raw_table(spark, folder, name) for name in RAW_SCHEMAS})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "RawTables":
        """Raw tables registered in a catalog database under their names."""
        return cls(**{_FIELD[name]: spark.table(f"{database}.{name}") for name in RAW_SCHEMAS})

    @classmethod
    def from_feeds(
        cls,
        spark: SparkSession,
        extracts: dict[str, DataFrame],
        clickstream_csv: str,
        spend_csv: str,
        rate_documents: str,
        multi_line: bool = False,
    ) -> "RawTables":
        """Raw tables from their delivery formats.

        ``extracts`` holds the four order-database tables (for example from
        :func:`starmart.sources.jdbc.read_jdbc`) under ``customers``,
        ``products``, ``orders`` and ``order_items``; the clickstream and
        spend feeds are CSV folders read with their declared schemas; the
        rate documents are JSON files, one document each.  ``multi_line``
        is for CSV feeds with line breaks inside fields.
        """
        from starmart.sources.files import read_csv
        from starmart.sources.rates import read_rate_documents

        def feed(path: str, name: str) -> DataFrame:
            schema = StructType([f for f in RAW_SCHEMAS[name].fields if f.name != "_loaded_at"])
            return read_csv(spark, path, schema, multi_line)

        return cls(
            customers=extracts["customers"],
            products=extracts["products"],
            orders=extracts["orders"],
            order_items=extracts["order_items"],
            web_events=feed(clickstream_csv, "raw_web_events"),
            marketing_spend=feed(spend_csv, "raw_marketing_spend"),
            fx_payloads=read_rate_documents(spark, rate_documents),
        )

    @classmethod
    def from_landed(cls, spark: SparkSession, database: str = "raw") -> "RawTables":
        """The raw layer written by the loader: six full copies and the
        flattened rate quotes (column names upper-cased, one load stamp)."""
        read = spark.table
        return cls(
            customers=read(f"{database}.customers"),
            products=read(f"{database}.products"),
            orders=read(f"{database}.orders"),
            order_items=read(f"{database}.order_items"),
            web_events=read(f"{database}.web_events"),
            marketing_spend=read(f"{database}.marketing_spend"),
            fx_payloads=None,
            fx_quotes=read(f"{database}.fx_rates"),
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Raw table name -> DataFrame, in load order.

        Rates that were landed as quotes are listed as ``fx_rates``.
        """
        tables = {name: getattr(self, field) for name, field in _FIELD.items()} | {"fx_rates": self.fx_quotes}
        return {name: table for name, table in tables.items() if table is not None}
