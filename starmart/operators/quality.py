"""Data-quality operators: checks that return violations or failure counts.

A check is declared as data (:class:`Check`) and evaluated by
:func:`run_checks`, which reads each model once for all of its checks:
every checked column -- or a derived flag, for not-null-only columns,
accepted values and expressions -- becomes a (tag, value) row, the
parents of relationship checks add their key values as tagged rows, and
all rows of all models are counted in one grouped aggregation.  Every
failure count is read from those counts: NULL rows, shared values, rows
holding shared values, values outside a list, and child values with no
parent row.  Counting first means a hot value (one key holding a third of
the rows) is collapsed map-side before the single shuffle, and no join of
the large tables is needed.  Ids that should be unique gain nothing from
that; those of models that are cheap to read are dealt out and counted apart.

The result has one row per check: model, check_name, column_name,
failures and status.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.config import FRESHNESS_ERROR_AFTER, FRESHNESS_WARN_AFTER
from starmart.operators.relational import dealt_by, literal_rows

RESULT_COLUMNS = ("model", "check_name", "column_name", "failures", "status")


@dataclass(frozen=True)
class Check:
    """One declared check on one model column.

    ``kind`` decides what a failure is:

    * ``not_null``: a row whose column is NULL;
    * ``unique``: a distinct non-NULL value held by more than one row;
    * ``unique_rows``: a row whose non-NULL value is shared with another row;
    * ``primary_key``: a row whose value is NULL or shared;
    * ``accepted_values``: a distinct non-NULL value outside ``values``
      (exact text);
    * ``relationships``: a row whose non-NULL value is absent from
      ``parent.parent_column``;
    * ``expression``: a row where ``predicate`` (SQL) is false; NULL passes.
    """

    model: str
    kind: str
    column: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None
    predicate: str | None = None
    name: str | None = field(default=None)

    @property
    def check_name(self) -> str:
        return self.name or self.kind


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames with the same columns, pairing them in a balanced tree.

    Each union re-checks the plans beneath it, so pairing keeps building a
    union of many small results close to linear in their number.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    while len(frames) > 1:
        paired = [a.unionByName(b) for a, b in zip(frames[::2], frames[1::2])]
        frames = paired + ([frames[-1]] if len(frames) % 2 else [])
    return frames[0]


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


# Check kind -> the statistics whose sum is its failure count.
_FAILURES = {
    "not_null": ("null_rows",),
    "unique": ("dup_values",),
    "unique_rows": ("dup_rows",),
    "primary_key": ("dup_rows", "null_rows"),
    "accepted_values": ("nonnull_values",),
    "expression": ("nonnull_rows",),
    "relationships": ("orphan_rows",),
}


# Kinds that need a column's actual values; a column checked only for NULLs
# is counted as a NULL / not-NULL flag, so its rows collapse to two groups.
_UNIQUE_KINDS = ("unique", "unique_rows", "primary_key")
_VALUE_KINDS = (*_UNIQUE_KINDS, "relationships")


def _key(check: Check, index: int) -> str:
    """Name of the (key, value) pair a check reads: the column itself for
    kinds that need its values or NULLs, a derived flag for the others."""
    if check.kind == "relationships":
        return f"{check.column} in {check.parent}.{check.parent_column}"
    if check.kind == "accepted_values":
        return f"accepted#{index}"
    if check.kind == "expression":
        return f"expression#{index}"
    return check.column


def _is_whole(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def _entry(tag: int, value: Column, whole: bool, parent: bool = False) -> Column:
    """A counted value: whole numbers stay numbers, everything else is text."""
    return F.struct(
        F.lit(tag).alias("tag"),
        (value if whole else F.lit(None)).cast("bigint").alias("number"),
        (F.lit(None) if whole else value).cast("string").alias("text"),
        F.lit(parent).alias("parent"),
    )


def _child_entry(tag: int, check: Check, needs_values: bool, whole: bool) -> Column:
    col = F.col(check.column)
    if check.kind == "accepted_values":
        return _entry(tag, F.when(col.isNotNull() & ~col.isin(*check.values), col), whole=False)
    if check.kind == "expression":
        failed = ~F.coalesce(F.expr(check.predicate), F.lit(True))
        return _entry(tag, F.when(failed, F.coalesce(col.cast("string"), F.lit(""))), whole=False)
    if needs_values:
        return _entry(tag, col, whole)
    return _entry(tag, F.when(col.isNotNull(), F.lit(1)), whole=True)


def _compares_numbers(models: Mapping[str, DataFrame], check: Check) -> bool:
    """Whether the checked values, and those of the parent if there is one, are whole numbers."""
    own = _is_whole(models[check.model], check.column)
    return own and (check.kind != "relationships" or _is_whole(models[check.parent], check.parent_column))


def _count_values(
    models: Mapping[str, DataFrame], checks: Sequence[Check], reread: Collection[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Checked values with their counts by ``tag``, and the checks' definitions with their tags.

    Each model is scanned once: its checked columns (and derived flags)
    become rows of a small tag and a value; ids travel as numbers.  For a
    relationship the parent's key values join the same rows, marked as parent
    rows, so one grouped count
    over all models yields every statistic: NULL rows, shared values, rows
    holding shared values, values outside a list, and child values with no
    parent row -- no anti join is needed.  Map-side partial aggregation
    collapses repeated values, a hot key included, before the one shuffle.

    Ids that should be unique have nothing to collapse, and a task that tries
    holds all of its ids.  Models named in ``reread`` are scanned again for
    these: their values, NULLs apart, are dealt out over all shuffle
    partitions and counted there.  Key values of parents are dealt out
    too, before they are counted with their children's: one task may read a
    whole well-compressed dimension.
    """
    if not checks:
        raise ValueError("no checks to run")
    unknown = sorted({c.kind for c in checks} - set(_FAILURES))
    if unknown:
        raise ValueError(f"unknown check kinds: {unknown}")
    rows, ids, declared = [], [], []
    tags: dict[tuple[str, str], int] = {}
    for model in dict.fromkeys(c.model for c in checks):
        own = [(i, c) for i, c in enumerate(checks) if c.model == model]
        valued = {c.column for _, c in own if c.kind in _VALUE_KINDS}
        unique = {c.column for _, c in own if c.kind in _UNIQUE_KINDS} if model in reread else set()
        entries: dict[int, Column] = {}
        for i, c in own:
            tag = tags.setdefault((model, _key(c, i)), len(tags))
            if tag not in entries:
                entries[tag] = _child_entry(tag, c, c.column in valued, _compares_numbers(models, c))
                if _key(c, i) in unique:
                    known = F.col(c.column).isNotNull()
                    ids.append(models[model].where(known).select(entries[tag].alias("p")).select("p.*"))
                    entries[tag] = F.when(~known, entries[tag])
            declared.append((c.model, c.check_name, c.column, tag, c.kind))
        rows.append(models[model].select(F.explode(F.array(*entries.values())).alias("p")).where("p is not null").select("p.*"))
    parents = []
    children: dict[tuple[str, str], dict[int, bool]] = {}
    for c in checks:
        if c.kind == "relationships":
            related = children.setdefault((c.parent, c.parent_column), {})
            related[tags[c.model, _key(c, 0)]] = _compares_numbers(models, c)
    for (parent, column), related in children.items():
        # One scan of each parent column serves every check that points at it.
        entries = [_entry(tag, F.col(column), whole, parent=True) for tag, whole in related.items()]
        parents.append(models[parent].where(F.col(column).isNotNull()).select(F.explode(F.array(*entries)).alias("p")).select("p.*"))
    value = ("tag", "number", "text")
    if parents:
        rows.append(dealt_by(union_all(parents), *value))
    found = [union_all(rows), *([dealt_by(union_all(ids), *value)] if ids else [])]
    counts = union_all(
        [f.groupBy(*value).agg(F.count_if(~F.col("parent")).alias("n"), F.max("parent").alias("has_parent")) for f in found]
    )
    return counts, literal_rows(rows[0].sparkSession, declared, ("model", "check_name", "column_name", "tag", "kind"))


def _is_null() -> Column:
    return F.col("number").isNull() & F.col("text").isNull()


def run_checks(
    models: Mapping[str, DataFrame], checks: Sequence[Check], with_rows: bool = False, reread: Collection[str] = ()
) -> DataFrame:
    """Evaluate ``checks`` over ``models`` (model name -> DataFrame).

    Returns one row per check -- ``model, check_name, column_name,
    failures, status`` -- with ``status`` 'pass' when failures is 0.  With
    ``with_rows`` a ``model_rows`` column adds the checked model's row
    count, read from the same pass.  ``reread`` names models that are cheap
    to read twice, such as stored tables; checking their ids then takes less
    memory.
    """
    counts, definitions = _count_values(models, checks, reread)
    is_null = _is_null()
    known = ~is_null & (F.col("n") > 0)
    shared = known & (F.col("n") > 1)
    stats = counts.groupBy("tag").agg(
        F.sum(F.when(is_null, F.col("n"))).alias("null_rows"),
        F.count_if(shared).alias("dup_values"),
        F.sum(F.when(shared, F.col("n"))).alias("dup_rows"),
        F.count_if(known).alias("nonnull_values"),
        F.sum(F.when(known, F.col("n"))).alias("nonnull_rows"),
        F.sum(F.when(known & ~F.col("has_parent"), F.col("n"))).alias("orphan_rows"),
        F.sum("n").alias("model_rows"),
    )
    failures = F.lit(0).cast("bigint")
    for kind, metrics in _FAILURES.items():
        total = F.coalesce(F.col(metrics[0]), F.lit(0))
        for extra in metrics[1:]:
            total = total + F.coalesce(F.col(extra), F.lit(0))
        failures = F.when(F.col("kind") == F.lit(kind), total.cast("bigint")).otherwise(failures)
    extra = [F.coalesce(F.col("model_rows"), F.lit(0)).cast("bigint").alias("model_rows")] if with_rows else []
    return (
        definitions.join(F.broadcast(stats), "tag", "left")  # one row per checked column
        .select("model", "check_name", "column_name", failures.alias("failures"), *extra)
        .withColumn("status", _status(F.col("failures")))
    )


def offending_values(models: Mapping[str, DataFrame], checks: Sequence[Check], reread: Collection[str] = ()) -> DataFrame:
    """The values behind every failure of ``checks``, from the same single count as :func:`run_checks`.

    Returns ``model, check_name, column_name, value, row_count``: one row per
    check and value, as text, with the model's rows that hold it; NULL for
    missing values.
    """
    counts, definitions = _count_values(models, checks, reread)
    known, many = ~_is_null(), F.col("n") > 1
    offends = (
        F.when(F.col("kind") == "not_null", ~known)
        .when(F.col("kind").isin("unique", "unique_rows"), known & many)
        .when(F.col("kind") == "primary_key", ~known | many)
        .when(F.col("kind") == "relationships", known & ~F.col("has_parent"))
        .otherwise(known)
    )
    # Few rows define the checks; what no check can object to is gone before they meet.
    return counts.where(F.col("n") > 0).join(F.broadcast(definitions), "tag").where(offends).select(
        "model", "check_name", "column_name",
        F.coalesce(F.col("number").cast("string"), "text").alias("value"), F.col("n").cast("bigint").alias("row_count"),
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value held by more than one row, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with its count."""
    col = F.col(column)
    return df.where(col.isNotNull() & ~col.isin(*values)).groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no match in ``parent``."""
    keys = parent.select(F.col(parent_column).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows where the SQL ``predicate`` is false; NULL passes."""
    return df.where(~F.coalesce(F.expr(predicate), F.lit(True)))


def reconcile_totals(
    header: DataFrame,
    detail: DataFrame,
    key: str = "order_id",
    amount: str = "gross_amount_usd",
    tolerance: str = "0.01",
    precision: int = 28,
) -> DataFrame:
    """Keys whose header amount differs from the sum of their detail rows.

    Both totals are rounded to cents; keys present on one side only pass
    (inner join), and a difference of exactly ``tolerance`` passes.  Returns
    ``key, order_total, items_total``.
    """
    money = f"decimal({precision},2)"
    totals = header.select(key, F.round(F.col(amount), 2).cast(money).alias("order_total"))
    items = detail.groupBy(key).agg(F.round(F.sum(amount), 2).cast(money).alias("items_total"))
    gap = F.abs(F.col("order_total") - F.col("items_total"))
    return totals.join(items, key, "inner").where(gap > F.lit(tolerance).cast("decimal(10,2)")).select(
        key, "order_total", "items_total"
    )


def source_freshness(
    tables: Mapping[str, DataFrame],
    now: dt.datetime,
    loaded_at: str = "_loaded_at",
    warn_after: int = FRESHNESS_WARN_AFTER,
    error_after: int = FRESHNESS_ERROR_AFTER,
) -> DataFrame:
    """Per table: latest load time, its age at ``now`` and a status.

    ``pass`` up to ``warn_after`` seconds, ``warn`` above it up to and
    including ``error_after``, ``error`` above that or for an empty table.
    Each table contributes one partial-aggregated maximum of its load column.
    """
    now_col = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    rows = [
        df.agg(F.max(F.col(loaded_at).try_cast("timestamp_ntz")).alias("max_loaded_at")).select(
            F.lit(name).alias("source_table"), "max_loaded_at"
        )
        for name, df in tables.items()
    ]
    latest = union_all(rows)
    age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), now_col)
    return latest.select(
        "source_table",
        "max_loaded_at",
        age.cast("bigint").alias("age_seconds"),
    ).withColumn(
        "status",
        F.when(F.col("max_loaded_at").isNull(), F.lit("error"))
        .when(F.col("age_seconds") <= warn_after, F.lit("pass"))
        .when(F.col("age_seconds") <= error_after, F.lit("warn"))
        .otherwise(F.lit("error")),
    )
