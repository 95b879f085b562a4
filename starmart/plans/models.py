"""The seventeen models of the warehouse, composed lazily from raw tables."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmart.config import CALENDAR_END, CALENDAR_START
from starmart.operators.relational import cut_lineage, dealt_by
from starmart.plans import intermediate, marts, staging
from starmart.sources.rates import rate_quotes
from starmart.sources.raw import RawTables

# Model name -> (layer, upstream models).  Staging models read their raw
# table; dim_dates reads nothing.
LINEAGE: dict[str, tuple[str, tuple[str, ...]]] = {
    "stg_postgres__customers": ("staging", ()),
    "stg_postgres__products": ("staging", ()),
    "stg_postgres__orders": ("staging", ()),
    "stg_postgres__order_items": ("staging", ()),
    "stg_s3__web_events": ("staging", ()),
    "stg_s3__marketing_spend": ("staging", ()),
    "stg_api__fx_rates": ("staging", ()),
    "int_fx__daily_rates": ("intermediate", ("stg_api__fx_rates",)),
    "int_order_items__enriched": (
        "intermediate",
        ("stg_postgres__order_items", "stg_postgres__orders", "int_fx__daily_rates"),
    ),
    "dim_customers": ("marts", ("stg_postgres__customers",)),
    "dim_products": ("marts", ("stg_postgres__products",)),
    "dim_dates": ("marts", ()),
    "dim_channels": ("marts", ("stg_s3__marketing_spend",)),
    "fct_order_items": ("marts", ("int_order_items__enriched",)),
    "fct_orders": ("marts", ("int_order_items__enriched",)),
    "fct_marketing_spend": ("marts", ("stg_s3__marketing_spend",)),
    "fct_web_events": ("marts", ("stg_s3__web_events",)),
}

MODEL_NAMES = tuple(LINEAGE)


class Models:
    """Lazily built models over one set of raw tables.

    Each attribute is a DataFrame named after its model and built on first
    use from its upstream attributes, so a report that needs two marts
    composes one plan from the raw scans.  The two rate tables are small
    and feed many plans, so they are materialized once (see
    :func:`~starmart.operators.relational.cut_lineage`).  ``overrides`` replaces any model
    by a given DataFrame (for example a stored table), and every downstream
    model then reads it instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: RawTables,
        start: dt.date = CALENDAR_START,
        end: dt.date = CALENDAR_END,
        overrides: dict[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.raw = raw
        self.start = start
        self.end = end
        self._overrides = dict(overrides or {})

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str, **kwargs) -> "Models":
        """Models over the raw tables stored as Parquet in ``folder``."""
        return cls(spark, RawTables.from_parquet(spark, folder), **kwargs)

    def with_overrides(self, overrides: dict[str, DataFrame]) -> "Models":
        """A copy in which the given models are replaced by the given frames.

        Rate tables that are already stored are used again, unless what they
        are built from is replaced.
        """
        stored = {
            name: self.__dict__[name]
            for name in ("stg_api__fx_rates", "int_fx__daily_rates")
            if name in self.__dict__ and not set(LINEAGE[name][1]) & set(overrides)
        }
        return Models(self.spark, self.raw, self.start, self.end, {**stored, **self._overrides, **overrides})

    def model(self, name: str) -> DataFrame:
        """The DataFrame of the model called ``name``."""
        if name not in LINEAGE:
            raise KeyError(f"unknown model {name!r}")
        return getattr(self, name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.model(name)

    def _get(self, name: str, build) -> DataFrame:
        return self._overrides[name] if name in self._overrides else build()

    @cached_property
    def stg_postgres__customers(self) -> DataFrame:
        return self._get("stg_postgres__customers", lambda: staging.stg_postgres__customers(self.raw.customers))

    @cached_property
    def stg_postgres__products(self) -> DataFrame:
        return self._get("stg_postgres__products", lambda: staging.stg_postgres__products(self.raw.products))

    @cached_property
    def stg_postgres__orders(self) -> DataFrame:
        return self._get("stg_postgres__orders", lambda: staging.stg_postgres__orders(self.raw.orders))

    @cached_property
    def stg_postgres__order_items(self) -> DataFrame:
        return self._get(
            "stg_postgres__order_items", lambda: staging.stg_postgres__order_items(self.raw.order_items)
        )

    @cached_property
    def stg_s3__web_events(self) -> DataFrame:
        return self._get("stg_s3__web_events", lambda: staging.stg_s3__web_events(self.raw.web_events))

    @cached_property
    def stg_s3__marketing_spend(self) -> DataFrame:
        return self._get(
            "stg_s3__marketing_spend", lambda: staging.stg_s3__marketing_spend(self.raw.marketing_spend)
        )

    @cached_property
    def stg_api__fx_rates(self) -> DataFrame:
        def build() -> DataFrame:
            quotes = self.raw.fx_quotes if self.raw.fx_quotes is not None else rate_quotes(self.raw.fx_payloads)
            return cut_lineage(staging.stg_api__fx_rates(quotes))

        return self._get("stg_api__fx_rates", build)

    @cached_property
    def int_fx__daily_rates(self) -> DataFrame:
        return self._get(
            "int_fx__daily_rates",
            lambda: cut_lineage(intermediate.int_fx__daily_rates(self.stg_api__fx_rates, self.start, self.end)),
        )

    @cached_property
    def int_order_items__enriched(self) -> DataFrame:
        def build() -> DataFrame:
            items = self.stg_postgres__order_items
            if self.raw.fx_quotes is None:  # the landed layer is bucketed by order already
                items = dealt_by(items, "order_id")
            return intermediate.int_order_items__enriched(items, self.stg_postgres__orders, self.int_fx__daily_rates)

        return self._get("int_order_items__enriched", build)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._get("dim_customers", lambda: marts.dim_customers(self.stg_postgres__customers))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: marts.dim_products(self.stg_postgres__products))

    @cached_property
    def dim_dates(self) -> DataFrame:
        return self._get("dim_dates", lambda: marts.dim_dates(self.spark, self.start, self.end))

    @cached_property
    def dim_channels(self) -> DataFrame:
        return self._get("dim_channels", lambda: marts.dim_channels(self.stg_s3__marketing_spend))

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return self._get("fct_order_items", lambda: marts.fct_order_items(self.int_order_items__enriched))

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._get("fct_orders", lambda: marts.fct_orders(self.int_order_items__enriched))

    @cached_property
    def fct_marketing_spend(self) -> DataFrame:
        return self._get("fct_marketing_spend", lambda: marts.fct_marketing_spend(self.stg_s3__marketing_spend))

    @cached_property
    def fct_web_events(self) -> DataFrame:
        return self._get("fct_web_events", lambda: marts.fct_web_events(self.stg_s3__web_events))
