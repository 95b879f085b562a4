"""The history of order headers, kept from extracts that each overwrite the one before.

A history is a folder with the versions that have ended, one subfolder per
extract that ended them, and the versions that still hold.  The latter are
written in turn to one of two places, so the last complete state stays
readable while the next is written.  An extract counts once its time is in
the log, the last thing written; one that stopped before is applied anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.concurrent import run_all

COLUMNS = "order_id bigint, customer_id bigint, ordered_at timestamp_ntz, order_status string, currency_code string"
HISTORY = f"{COLUMNS}, valid_from timestamp_ntz, valid_to timestamp_ntz"
TRACKED = ("customer_id", "ordered_at", "order_status", "currency_code")


def applied_extracts(spark: SparkSession, folder: str) -> list[dt.datetime]:
    """The times of the extracts that the history holds, oldest first."""
    spark.createDataFrame([], "taken_at timestamp_ntz").write.mode("append").parquet(f"{folder}/log")
    log = spark.read.schema("taken_at timestamp_ntz").parquet(f"{folder}/log")
    return [row.taken_at for row in log.orderBy("taken_at").collect()]


def _holding(spark: SparkSession, folder: str, extracts: int) -> DataFrame:
    """The versions that hold after so many extracts."""
    if not extracts:
        return spark.createDataFrame([], HISTORY)
    return spark.read.schema(HISTORY).parquet(f"{folder}/holding_{extracts % 2}")


def apply_extract(folder: str, orders: DataFrame, taken_at: dt.datetime) -> None:
    """Bring the history up to the extract of staged ``orders`` taken at ``taken_at``.

    ``orders`` has one row per order.  An order that differs from its
    version, or is missing, ends that version.  An extract that is not newer
    than the latest in the history changes nothing.
    """
    spark = orders.sparkSession
    applied = applied_extracts(spark, folder)
    if applied and taken_at <= applied[-1]:
        return
    now = F.lit(taken_at).cast("timestamp_ntz")
    old = _holding(spark, folder, len(applied)).select("order_id", F.struct(*TRACKED).alias("was"), "valid_from")
    new = orders.select("order_id", F.struct(*TRACKED).alias("is"))
    both = old.join(new, "order_id", "full").withColumn("same", F.col("was").eqNullSafe(F.col("is")))
    ended = both.where("was is not null and not same").select("order_id", "was.*", "valid_from", now.alias("valid_to"))
    since = F.when(F.col("same"), F.col("valid_from")).otherwise(now)
    holding = both.where("is is not null").select("order_id", "is.*", since.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    run_all({
        "ended": lambda: ended.write.mode("overwrite").parquet(f"{folder}/ended/extract={taken_at:%Y%m%d%H%M%S%f}"),
        "holding": lambda: holding.write.mode("overwrite").parquet(f"{folder}/holding_{(len(applied) + 1) % 2}"),
    })
    spark.createDataFrame([(taken_at,)], "taken_at timestamp_ntz").write.mode("append").parquet(f"{folder}/log")


def order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every order, with the time from which and up to which it was valid."""
    applied = applied_extracts(spark, folder)
    holding = _holding(spark, folder, len(applied))
    if not applied:
        return holding
    # An extract that stopped midway may have left versions it has not ended yet.
    ended = spark.read.schema(HISTORY).parquet(f"{folder}/ended").where(F.col("valid_to") <= F.lit(applied[-1]))
    return ended.select(*holding.columns).unionAll(holding)
