"""Connected components of a large graph, with each node's smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the session's checkpoint folder, so that losing an executor costs no recomputation.

    The folder comes from ``spark.checkpoint.dir``, which all executors share.
    """
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node it reaches) for every linked node.

    ``links`` has ``a`` and ``b``.  Alternately every node hands its larger
    and its smaller neighbours to the smallest one it knows; components
    become stars around their smallest node in a number of steps that grows
    with the logarithm of their size.  Each step exchanges at most the
    links, never whole components, and is stored.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.union(smallest(both).where("least < a").select("a", "least")).distinct()
        low = smallest(large)
        small = large.join(low, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(low).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b")).distinct()
