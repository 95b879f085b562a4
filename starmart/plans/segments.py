"""Scores of buyers by how recently, how often and for how much they ordered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.relational import cut_lineage

GRADES = 5
#: Stretches that the values of a measure are cut into, to be sorted side by side.
STRETCHES = 200


def grade_limits(df: DataFrame, measures: Sequence[str], grades: int = GRADES) -> dict[str, list]:
    """For each measure, the values that must be exceeded for the second grade, the third and so on.

    A value's grade is 1 + the whole part of ``grades`` x the share of rows
    with lower values, so a limit is the value at an exact place of the sort
    order.  Values are counted first and then sorted within stretches of
    about equal size; no task sees all of them.  NULLs count as rows without a
    place; a limit that falls among them is None, and nothing exceeds it.
    """
    pairs = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(38,2)").alias("value")) for m in measures))
    values = df.select(F.inline(pairs)).groupBy("measure", "value").agg(F.count("*").alias("rows"))
    marks = values.groupBy("measure").agg(
        F.percentile_approx("value", [i / STRETCHES for i in range(1, STRETCHES)]).alias("marks"), F.sum("rows").alias("all_rows")
    )
    stretch = F.size(F.filter(F.coalesce("marks", F.array()), lambda mark: mark < F.col("value")))
    placed = values.where("value is not null").join(F.broadcast(marks), "measure").withColumn("stretch", stretch)
    before = Window.partitionBy("measure").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("measure", "stretch").agg(F.sum("rows").alias("size"))
    starts = sizes.select("measure", "stretch", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    so_far = Window.partitionBy("measure", "stretch").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = placed.join(F.broadcast(starts), ["measure", "stretch"]).withColumn("place", F.col("start") + F.sum("rows").over(so_far))
    limit = lambda grade: F.min(F.when(F.col("place") * grades >= F.col("all_rows") * grade, F.col("value")))
    found = ranked.groupBy("measure").agg(F.array(*(limit(grade) for grade in range(1, grades))).alias("limits"))
    limits = {row.measure: row.limits for row in found.collect()}  # one row per measure
    return {m: limits.get(m, [None] * (grades - 1)) for m in measures}


def customer_segments(fct_orders: DataFrame) -> DataFrame:
    """Each buyer's scores from 1 to 5, where 5 is latest, most often and most.

    Customers with equal measures have equal scores.
    """
    measures = ("last_day", "orders", "revenue_usd")
    buyers = cut_lineage(fct_orders.groupBy("customer_key").agg(
        F.max("order_date_key").alias("last_day"), F.count("*").alias("orders"), F.sum("gross_amount_usd").alias("revenue_usd")
    ))
    limits = grade_limits(buyers, measures)

    def score(measure: str) -> Column:
        exceeded = (F.coalesce(F.col(measure) > F.lit(limit), F.lit(False)).cast("int") for limit in limits[measure] if limit is not None)
        return sum(exceeded, F.lit(1))

    return buyers.select(
        "customer_key", score("last_day").alias("recency_score"), score("orders").alias("frequency_score"), score("revenue_usd").alias("value_score")
    )
