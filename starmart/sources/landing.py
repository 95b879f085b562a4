"""Landing sources into the raw layer, and storing tables in the catalog.

Rows go from the source readers to the executors and into Parquet tables;
nothing is collected to the driver.  Row counts are taken with an
:class:`~pyspark.sql.Observation` during the write itself, so a table is
not scanned a second time to report its size.
"""

from __future__ import annotations

import datetime as dt
import fcntl
import hashlib
import os
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from starmart.operators.concurrent import run_all
from starmart.operators.relational import literal_rows
from starmart.sources.rates import rate_quotes
from starmart.sources.raw import RawTables

LOADED_AT_COLUMN = "_LOADED_AT"

# Raw-layer tables bucketed on the order id, so order lines meet their
# headers without a shuffle when the warehouse is built from the raw layer.
ORDER_BUCKETED = ("orders", "order_items")

# Raw-layer table name -> source table it is a full copy of.
RAW_LAYER_TABLES = {
    "customers": "raw_customers",
    "products": "raw_products",
    "orders": "raw_orders",
    "order_items": "raw_order_items",
    "web_events": "raw_web_events",
    "marketing_spend": "raw_marketing_spend",
    "fx_rates": "fx_payloads",
}


def stamp_text(ts: dt.datetime) -> str:
    """A load time as ``yyyy-MM-dd HH:mm:ss`` text (whole seconds)."""
    return ts.strftime("%Y-%m-%d %H:%M:%S")


def land(df: DataFrame, loaded_at: dt.datetime, drop: tuple[str, ...] = ("_loaded_at",)) -> DataFrame:
    """Shape a source for the raw layer.

    Column names are upper-cased, timestamp columns become
    ``yyyy-MM-dd HH:mm:ss`` text (by cast, never through a time zone), and a
    ``_LOADED_AT`` column holds ``loaded_at`` as such text.  Columns named in
    ``drop`` (an earlier load stamp) are left out.
    """
    cols = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            c = F.substring(c.cast("timestamp_ntz").cast("string"), 1, 19)
        cols.append(c.alias(f.name.upper()))
    return df.select(*cols, F.lit(stamp_text(loaded_at)).alias(LOADED_AT_COLUMN))


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse location, where stored tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def layer_database(custom: str | None, default: str) -> str:
    """The catalog database a layer's tables go to: a custom name, trimmed,
    when one is given, else the default."""
    name = (custom or "").strip()
    return name or default


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a catalog database (a layer such as ``raw`` or ``marts``)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


_HELD = threading.local()


@contextmanager
def sole_writer(spark: SparkSession, database: str) -> Iterator[None]:
    """Let one job at a time replace and read back the tables of a layer.

    Jobs of this machine that want the same layer of the same warehouse wait
    for each other, whether they share a process or not; a job that dies
    gives its place up.  Jobs on different machines are not kept apart.
    """
    layer = f"{warehouse_root(spark)}/{database}.db"
    held = _HELD.__dict__.setdefault("layers", set())
    if layer in held:
        yield
        return
    name = f"starmart-{os.getuid()}-{hashlib.sha256(layer.encode()).hexdigest()[:16]}.lock"
    with open(os.path.join(tempfile.gettempdir(), name), "a") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        held.add(layer)
        try:
            yield
        finally:
            held.remove(layer)


def overwrite_table(
    df: DataFrame,
    database: str,
    table: str,
    location: str | None = None,
    bucket_by: tuple[str, int] | None = None,
) -> int:
    """Create or fully replace ``database.table`` with ``df``; return its rows.

    The table is written as Parquet at an explicit location (by default the
    session warehouse's ``<database>.db/<table>``), so a rerun -- in this or
    a new session -- replaces the same files and the same rows.  It is
    compressed with Zstandard, which takes less disk than Spark's default.  With
    ``bucket_by=(column, buckets)`` the rows are hash-bucketed and sorted on
    that column, so later joins and groupings on it between tables with the
    same bucket count read co-located data without a shuffle.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    path = location or f"{warehouse_root(spark)}/{database}.db/{table}"
    if bucket_by is not None:
        df = df.repartition(bucket_by[1], bucket_by[0])  # one file per bucket
    rows = Observation(f"rows_{database}_{table}")
    writer = df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format("parquet")
    writer = writer.option("compression", "zstd")
    if bucket_by is not None:
        column, buckets = bucket_by
        writer = writer.bucketBy(buckets, column).sortBy(column)
    writer.option("path", path).saveAsTable(f"`{database}`.`{table}`")
    return int(rows.get["rows"])


def load_raw_sources(
    spark: SparkSession,
    sources: RawTables,
    loaded_at: dt.datetime | None = None,
    database: str = "raw",
    order_buckets: int | None = None,
) -> DataFrame:
    """Land every source into the raw layer and report rows per raw table.

    The six extracts and feeds are copied in full (every row and copy kept);
    the rate documents are flattened, rejecting wrong shapes.  Each table is
    replaced in full, so a rerun after a stop leaves the same seven tables.
    Order headers and lines are bucketed on the order id (``order_buckets``
    buckets, by default the session's shuffle partition count), so a build
    from this layer joins them without a shuffle.  The seven writes are
    submitted together.  Returns ``table_name, status, row_count``.
    """
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    by_name = sources.by_name()
    landed = {
        table: land(rate_quotes(by_name[source]) if table == "fx_rates" else by_name[source], stamp)
        for table, source in RAW_LAYER_TABLES.items()
    }
    buckets = order_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(table: str) -> int:
        bucket_by = ("ORDER_ID", buckets) if table in ORDER_BUCKETED else None
        return overwrite_table(landed[table], database, table, bucket_by=bucket_by)

    with sole_writer(spark, database):
        written = run_all({table: (lambda t=table: write(t)) for table in landed})
    report = [(table, "ok", written[table]) for table in RAW_LAYER_TABLES]
    return literal_rows(spark, report, ("table_name", "status", "row_count"), ("string", "string", "bigint"))
