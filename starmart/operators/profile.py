"""Profiles of tables: what every column holds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegralType, StringType, TimestampNTZType, TimestampType

from starmart.operators.concurrent import run_all
from starmart.operators.relational import dealt_by, literal_rows

PROFILE = ("rows", "nulls", "distinct_values", "min_value", "max_value", "top_value", "top_rows")


def plain_decimal(number: Column) -> Column:
    """A number as its shortest plain decimal: ``7``, ``12.5``, ``0.0001``; never with an exponent."""
    text = number.cast("string")
    power = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*$", ""), r"[-.]", "")
    large = F.concat(
        F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0")), F.lit("."), F.substring(digits, power + 2, F.length(digits))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.when(power.isNull(), text).when(power >= 0, F.concat(sign, large)).otherwise(F.concat(sign, small))
    return F.when(plain.contains("."), F.regexp_replace(plain, r"\.?0*$", "")).otherwise(plain)


def _kind(dtype: DataType) -> str:
    """The type in which values of a column are compared."""
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, IntegralType):
        return "bigint"
    if isinstance(dtype, DecimalType):
        return f"decimal(38,{dtype.scale})"
    if isinstance(dtype, (DoubleType, FloatType)):
        return "double"
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return "timestamp_ntz"
    raise TypeError(f"no profile of {dtype.simpleString()} columns")


def _shown(kind: str, value: Column) -> Column:
    if kind == "string":
        return value
    if kind == "timestamp_ntz":
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return plain_decimal(value)


def _mostly_different(tables: Mapping[str, DataFrame]) -> set[tuple[str, str]]:
    """Columns, such as ids, whose values repeat less than four times on average, by an estimate."""

    def estimated(table: str) -> list[tuple[str, str]]:
        # Groupings normalise fractions first, so dealing these out would not save them a shuffle.
        names = [f.name for f in tables[table].schema.fields if _kind(f.dataType) != "double"]
        if not names:
            return []
        numbers = [n for name in names for n in (F.count(f"`{name}`"), F.approx_count_distinct(f"`{name}`"))]
        found = tables[table].agg(*numbers).first()
        return [(table, name) for name, rows, different in zip(names, found[::2], found[1::2]) if 4 * different > rows]

    found = run_all({table: (lambda table=table: estimated(table)) for table in tables})
    return {column for columns in found.values() for column in columns}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, NULLs, distinct values, the least, greatest and most frequent value.

    Of several most frequent values the least is named.  Columns of one type
    are counted together, whatever their table: each value once per task,
    then once in all.  Columns of mostly different values would fill a task's
    memory that way; theirs are dealt out over all shuffle partitions and
    counted there.  Empty tables give their columns with zeros.
    """
    columns = [(table, f.name, _kind(f.dataType)) for table, df in tables.items() for f in df.schema.fields]
    different = _mostly_different(tables)

    def counted(kind: str) -> DataFrame:
        repeated, dealt = [], []
        for table, df in tables.items():
            cells = []
            for number, (t, name, k) in enumerate(columns):
                if (t, k) != (table, kind):
                    continue
                value = F.col(f"`{name}`")
                cell = F.struct(F.lit(number).alias("number"), value.cast(kind).alias("value"))
                if (table, name) in different:
                    dealt.append(df.where(value.isNotNull()).select(F.inline(F.array(cell))))
                    cell = F.when(value.isNull(), cell)
                cells.append(cell)
            if cells:
                repeated.append(df.select(F.inline(F.array(*cells))).where("number is not null"))
        parts = [reduce(DataFrame.unionAll, repeated), *([dealt_by(reduce(DataFrame.unionAll, dealt), "number", "value")] if dealt else [])]
        values = reduce(DataFrame.unionAll, (part.groupBy("number", "value").agg(F.count("*").alias("n")) for part in parts))
        known = F.col("value").isNotNull()
        top = F.min(F.when(known, F.struct(-F.col("n"), F.col("value"))))
        found = values.groupBy("number").agg(
            F.sum("n").alias("rows"), F.sum(F.when(~known, F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
            F.min("value").alias("low"), F.max("value").alias("high"), top.alias("top"),
        )
        return found.select(
            "number", "rows", "nulls", "distinct_values", _shown(kind, F.col("low")).alias("min_value"),
            _shown(kind, F.col("high")).alias("max_value"), _shown(kind, F.col("top.value")).alias("top_value"), (-F.col("top.col1")).alias("top_rows"),
        )

    found = reduce(DataFrame.unionAll, (counted(kind) for kind in sorted({kind for _, _, kind in columns})))
    declared = literal_rows(next(iter(tables.values())).sparkSession, [(number, *c[:2]) for number, c in enumerate(columns)], ("number", "table_name", "column_name"))
    numbers = ("rows", "nulls", "distinct_values", "top_rows")
    return declared.join(found, "number", "left").select(
        "table_name", "column_name", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) if name in numbers else F.col(name) for name in PROFILE)
    )
