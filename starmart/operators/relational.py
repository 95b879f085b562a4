"""Relational operators reused by several models.

All of them are compositions of built-in DataFrame operations, so Catalyst
sees one plan: filters and projections reach the scans and the only
shuffles are the ones named in each docstring.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.config import BROADCAST_ROW_LIMIT, ROWS_PER_TASK


def literal_rows(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str], types: Sequence[str] | None = None) -> DataFrame:
    """A small table of literal rows, built inside the JVM.

    For metadata such as check definitions, report rows or a fixed rate
    snapshot: the rows become one inline expression, so reading them needs
    no Python worker.  ``types`` optionally casts each column.
    """
    if not rows:
        raise ValueError("literal_rows needs at least one row")
    structs = [F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows]
    table = spark.range(1).select(F.inline(F.array(*structs)))
    if types:
        table = table.select(*[F.col(n).cast(t).alias(n) for n, t in zip(names, types)])
    return table


def conform(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Project ``df`` to the named output columns, in order.

    Each value is a Column or a SQL expression text; picking, renaming,
    casting and deriving are all one ``select``, so nothing is scanned that
    no output column uses.
    """
    return df.select(*[(F.expr(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` or ``b`` once each, matched by column name (NULL equals NULL)."""
    return a.unionByName(b).distinct()


def _check_bounds(start: dt.date, end: dt.date) -> None:
    if end < start:
        raise ValueError(f"calendar end {end} is before its start {start}")


def calendar_days(start: dt.date, end: dt.date) -> Column:
    """Array of every date from ``start`` to ``end``, both included."""
    _check_bounds(start, end)
    return F.sequence(F.lit(start), F.lit(end))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_day") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Generated from ``spark.range`` so the rows are produced in parallel.
    """
    _check_bounds(start, end)
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def densify(
    sparse: DataFrame,
    keys: DataFrame,
    key: str,
    date_col: str,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Every day of the calendar for every key, left-joined to a sparse series.

    ``keys`` holds one row per key value.  Each key row is expanded into its
    calendar days by a generator (no cross join), then the sparse rows are
    matched on (day, key).  Days without a row get NULL measures; a day with
    k rows gives k rows.  Sparse rows dated outside the calendar drop out.
    """
    grid = keys.select(key, F.explode(calendar_days(start, end)).alias(date_col))
    return grid.join(sparse, [date_col, key], "left")


def forward_fill(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    name: str | None = None,
) -> DataFrame:
    """Carry the last non-NULL ``value`` forward within each partition.

    A row keeps its own value when it has one; otherwise it takes the last
    non-NULL value of the rows before it in ``order_by``.  Leading NULLs
    stay NULL.  Shuffles once on ``partition_by``.
    """
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(name or value, F.last(value, ignorenulls=True).over(w))


def dealt_by(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` shuffled by ``columns`` into partitions of about :data:`ROWS_PER_TASK` rows at most.

    Adaptive execution packs partitions by their compressed size.  Ids
    compress so well that one task would then sort and count many millions
    of them.  Dealt out this way, ``df`` takes all shuffle partitions of the
    session, and more if it has too many rows for them, so a task's memory
    stays level while tables grow.  The count is an action on ``df``, meant
    for frames read straight from storage.  Joins and groupings on
    ``columns`` use the same shuffle.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-df.count() // ROWS_PER_TASK)), *columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a small, reused lookup into the shared checkpoint folder.

    Every later plan then scans the stored rows instead of repeating the
    lookup's whole derivation, and the rows survive the loss of an
    executor.  Without a checkpoint folder configured on the session the
    frame is returned unchanged.
    """
    if not checkpoint_dir(df.sparkSession):
        return df
    return df.checkpoint(eager=True)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder ``DataFrame.checkpoint`` writes to in this session.

    A classic session checkpoints into its context's folder (set from the
    ``spark.checkpoint.dir`` setting at start-up); a session without a local
    context (Spark Connect) uses the setting itself.
    """
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return spark.conf.get("spark.checkpoint.dir", None)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is at most ``max_rows``.

    The count is an action on ``df``; call this only for lookup tables that
    are cheap to compute.  Above the limit the frame is returned unchanged
    and the join falls back to a shuffle join, which adaptive execution can
    still split for skewed keys.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def convert_currency(
    lines: DataFrame,
    daily_rates: DataFrame,
    amount: str,
    date_col: str,
    currency_col: str,
    default_rate: float | None = 1.0,
    rate_col: str = "fx_rate",
    out_col: str = "amount_local",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Look up the daily rate of each line and convert ``amount``.

    ``daily_rates`` has columns ``rate_date, currency, rate_to_usd`` (quote
    units per US dollar).  The lookup is a left equi-join on (day, currency),
    so k rate rows give k output rows and no match keeps the line.  The rate
    table is bounded by calendar days x currencies, so it is broadcast after
    a size check and the large line table is never shuffled for it.

    ``rate_col`` is the matched rate, or ``default_rate`` when there is no
    match or it is NULL; ``out_col`` is ``amount`` x rate (the rate taken to
    8 decimals) rounded to cents, halves away from zero.
    """
    lookup = daily_rates.select(
        F.col("rate_date").alias(date_col),
        F.col("currency").alias(currency_col),
        F.col("rate_to_usd").alias("_rate"),
    )
    joined = lines.join(broadcast_if_small(lookup, max_broadcast_rows), [date_col, currency_col], "left")
    rate = F.col("_rate") if default_rate is None else F.coalesce(F.col("_rate"), F.lit(float(default_rate)))
    return (
        joined.withColumn(rate_col, rate.cast("double"))
        .withColumn(
            out_col,
            F.round(F.col(amount) * F.col(rate_col).cast("decimal(18,8)"), 2).cast("decimal(18,2)"),
        )
        .drop("_rate")
    )
