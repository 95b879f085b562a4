"""Erasing customers from the stored warehouse, while its totals stay.

A requested customer's account goes; orders and web events stay, but no
longer say whose they are.  Each table is written anew beside the old one,
whose place is then emptied, and takes its name.  So rows are written once,
and a stop at any point loses nothing: the next run finishes the replacement
and goes on.  Nothing keeps the old rows.  A table's files change between
two folders this way, so read it by its name.  As every table is rewritten
whole, gather requests and erase them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import surrogate_key, whole_number
from starmart.operators.concurrent import run_all
from starmart.operators.relational import broadcast_if_small, literal_rows
from starmart.sources.landing import overwrite_table, warehouse_root

#: Reported name -> layer, stored table and the column that names the customer.
TABLES = {
    "raw_customers": ("raw", "customers", "CUSTOMER_ID"),
    "raw_orders": ("raw", "orders", "CUSTOMER_ID"),
    "raw_web_events": ("raw", "web_events", "CUSTOMER_ID"),
    "dim_customers": ("marts", "dim_customers", "customer_key"),
    "fct_order_items": ("marts", "fct_order_items", "customer_key"),
    "fct_orders": ("marts", "fct_orders", "customer_key"),
    "fct_web_events": ("marts", "fct_web_events", "customer_key"),
    "int_order_items__enriched": ("shared", "int_order_items__enriched", "customer_id"),
}
#: Tables that lose the customer's rows; the others keep them without a name.
ACCOUNTS = ("raw_customers", "dim_customers")
#: Facts in which an unknown customer has a key too.
KEYED_WITHOUT_CUSTOMER = ("fct_order_items", "fct_orders")


def _named(column: str) -> Column:
    """Whether a row's customer is the one of a joined request."""
    return F.col(column) == F.col("_key") if column == "customer_key" else whole_number(column) == F.col("_id")


def _about(spark: SparkSession, name: str) -> dict[str, str]:
    """What the catalog says about a stored table."""
    return {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}


def _buckets(spark: SparkSession, name: str) -> tuple[str, int] | None:
    """The column and number of buckets of a stored table, if it has any."""
    about = _about(spark, name)
    return (about["Bucket Columns"].strip("[]`"), int(about["Num Buckets"])) if "Bucket Columns" in about else None


def _other_place(spark: SparkSession, database: str, table: str, name: str) -> str:
    """Of the two folders that ``table`` can have, the one that ``name`` is not stored in."""
    usual = f"{warehouse_root(spark)}/{database}.db/{table}"
    return usual if _about(spark, name)["Location"].rstrip("/").endswith(f"/{table}__erased") else f"{usual}__erased"


def _take_over(spark: SparkSession, database: str, table: str) -> None:
    """Empty a table's old place, and give its name to the finished copy."""
    name, copy = f"`{database}`.`{table}`", f"`{database}`.`{table}__erased`"
    overwrite_table(spark.table(copy).limit(0), database, table, location=_other_place(spark, database, table, copy))
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {copy} RENAME TO {name}")


def _erase(requests: DataFrame, reported: str, database: str, table: str, column: str) -> tuple[int, int, int]:
    """Erase the requested customers from one table; its rows before, removed and anonymised."""
    spark, name = requests.sparkSession, f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"`{database}`.`{table}__erased`"):  # an earlier run stopped before it took over
        _take_over(spark, database, table)
    stored, counts = spark.table(name), Observation(f"erased_{database}_{table}")
    asked = F.col("_id").isNotNull()
    marked = stored.join(requests, _named(column), "left").observe(
        counts, F.count(F.lit(1)).alias("rows"), F.count_if(asked).alias("asked")
    )
    if reported in ACCOUNTS:
        left = marked.where(~asked).select(*stored.columns)
    else:
        nobody = surrogate_key(F.lit(None).cast("bigint")) if reported in KEYED_WITHOUT_CUSTOMER else F.lit(None)
        left = marked.withColumn(column, F.when(asked, nobody).otherwise(F.col(column))).select(*stored.columns)
    place = _other_place(spark, database, table, name)
    overwrite_table(left, database, f"{table}__erased", location=place, bucket_by=_buckets(spark, name))
    _take_over(spark, database, table)
    rows, found = counts.get["rows"], counts.get["asked"]
    return (rows, found, 0) if reported in ACCOUNTS else (rows, 0, found)


def erase_customers(requests: DataFrame, raw_database: str = "raw", marts_database: str = "marts") -> DataFrame:
    """Erase every ``customer_id`` in ``requests`` from the landed tables and the marts built from them.

    ``requests`` must not be read from these tables.  Returns a row for each
    table: ``table_name, rows_before, rows_removed, rows_anonymised,
    rows_after``.  Fails if any customer column still names a requested
    customer.  A table that is not stored is passed over.  Stored results of
    failed checks may quote customers; run the checks again afterwards.
    """
    spark = requests.sparkSession
    asked = requests.where("customer_id is not null").select(F.col("customer_id").cast("bigint").alias("_id")).distinct()
    asked = broadcast_if_small(asked.withColumn("_key", surrogate_key("_id")))
    databases = {"raw": raw_database, "marts": marts_database, "shared": f"{marts_database}_shared"}
    stored = {}
    for reported, (layer, table, column) in TABLES.items():
        names = (f"`{databases[layer]}`.`{table}{ending}`" for ending in ("", "__erased"))
        if any(spark.catalog.tableExists(name) for name in names):
            stored[reported] = (databases[layer], table, column)
    found = run_all({name: (lambda name=name: _erase(asked, name, *stored[name])) for name in stored})

    def still_named(database: str, table: str, column: str) -> bool:
        return not spark.table(f"`{database}`.`{table}`").join(asked, _named(column), "left_semi").isEmpty()

    named = run_all({name: (lambda name=name: still_named(*stored[name])) for name in stored})
    if any(named.values()):
        raise RuntimeError(f"still name an erased customer: {[name for name, still in named.items() if still]}")
    report = [(name, *found[name], found[name][0] - found[name][1]) for name in stored]
    columns = ("table_name", "rows_before", "rows_removed", "rows_anonymised", "rows_after")
    return literal_rows(spark, report, columns, ("string", *["bigint"] * 4))
