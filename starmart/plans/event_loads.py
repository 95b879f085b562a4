"""A stored web-event fact that loads are merged into, with one current row per event id.

The fact is a Parquet folder cut into blocks of neighbouring event ids, one
file each.  A merge writes a new version of only the blocks that its load
touches; readers take each block's latest version.  A file appears whole or
not at all, and the row that stays for an id doesn't depend on the order of
merges, so after a stop at any point the same merge can simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.relational import broadcast_if_small
from starmart.plans.marts import fct_web_events
from starmart.plans.staging import stg_s3__web_events

#: Event ids in a block.
BLOCK = 2_000_000
#: Of several rows for an id, the greatest by these columns is current.
PRECEDENCE = ("_loaded_at", "event_at", "event_type", "page_url", "session_id", "customer_key")


def keyed_events(raw: DataFrame, loaded_at: str | None) -> DataFrame:
    """The rows of the load stamped ``loaded_at``, as in the web-event fact, with the stamp."""
    load = raw.where(F.col("_loaded_at") == loaded_at)
    return fct_web_events(stg_s3__web_events(load)).withColumn("_loaded_at", F.lit(loaded_at).cast("string"))


def placed(schema: StructType) -> StructType:
    """The fact's columns and where a row is stored."""
    return StructType([*schema.fields]).add("block", "long").add("version", "integer")


def create_fact(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Make sure that the fact's folder exists; a stored fact stays as it is."""
    spark.createDataFrame([], placed(schema)).write.mode("append").partitionBy("block", "version").parquet(folder)


def current_events(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The stored fact with its ``block`` and ``version``."""
    stored = spark.read.schema(placed(schema)).parquet(folder)
    # One row per block.  With a condition on it, Spark passes over the files of older versions.
    latest = stored.groupBy("block").agg(F.max("version").alias("version")).where("version > 0")
    return stored.join(broadcast_if_small(latest), ["block", "version"], "left_semi")


def _block() -> Column:
    return F.floor(F.col("event_id") / F.lit(BLOCK)).cast("bigint")


def newest_by_block(rows: DataFrame) -> DataFrame:
    """The current row of every event id, with its ``block``.

    Rows are shuffled once, by block: those of an id meet there, and the
    block's file can be written there.
    """
    others = [name for name in rows.columns if name not in ("event_id", *PRECEDENCE)]
    dealt = rows.withColumn("block", _block()).repartition("block")
    newest = dealt.groupBy("block", "event_id").agg(F.max(F.struct(*PRECEDENCE, *others)).alias("row"))
    return newest.select("block", "event_id", "row.*").select(*rows.columns, "block")


def merge_events(folder: str, load: DataFrame) -> None:
    """Add the new ids of ``load`` to the stored fact and replace rows that it sends again."""
    spark, names = load.sparkSession, load.columns
    create_fact(spark, folder, load.schema)
    stored = current_events(spark, folder, load.schema)
    version = (stored.agg(F.max("version")).first()[0] or 0) + 1
    touched = load.select(_block().alias("block")).distinct()
    kept = stored.join(touched, "block", "left_semi").select(*names)
    merged = newest_by_block(kept.unionByName(load)).withColumn("version", F.lit(version))
    merged.write.mode("append").partitionBy("block", "version").parquet(folder)


def merge_web_event_loads(raw: DataFrame, folder: str) -> DataFrame:
    """Merge every load of ``raw`` into the fact stored in ``folder``, oldest first; return the fact.

    A load is all rows with one ``_loaded_at``.  Merging a load twice, or an
    older one after a newer, leaves the same table.
    """
    loads = [row[0] for row in raw.select("_loaded_at").distinct().orderBy("_loaded_at").collect()]
    for loaded_at in loads:
        merge_events(folder, keyed_events(raw, loaded_at))
    schema = keyed_events(raw, None).schema
    create_fact(raw.sparkSession, folder, schema)
    return current_events(raw.sparkSession, folder, schema).select(*schema.names)
