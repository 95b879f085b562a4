"""Scalar Column helpers: keys, casing, typing, calendar arithmetic."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]

# Text that stands for NULL inside a hashed key, so that a NULL id still
# hashes to a stable value (key(NULL) = f14cc5cdce0420f4a5a6b6d9d7b85f39).
KEY_NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"

# Separator placed between the values of a multi-column key.
KEY_SEPARATOR = "-"

# Event times accepted from the clickstream: a date, 'T' or a space, a time,
# and optionally 1 to 6 fraction digits.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# A word starts after any Unicode whitespace (no-break spaces included) or
# a hyphen; apostrophes do not start a word.
WORD_START_AFTER = r"(?U)(?<=[\s\-])"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: ColumnOrName, word_start_after: str = WORD_START_AFTER) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    The text is split *after* each word delimiter (a zero-width look-behind,
    so nothing is lost), every piece gets its first character upper-cased
    and the rest lower-cased, and the pieces are joined back.  Spaces,
    accents and combining marks are kept; nothing is trimmed.
    """
    pieces = F.split(_col(c), word_start_after)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Deterministic hashed key over one or more columns.

    Each value is rendered as text (integers as digits, dates as
    ``yyyy-MM-dd``), NULL becomes :data:`KEY_NULL_SENTINEL`, the texts are
    joined with ``-`` and the lower-case hex MD5 of the result is the key.
    Argument order matters.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(_col(c).cast("string"), F.lit(KEY_NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def whole_number(c: ColumnOrName) -> Column:
    """Round to the nearest integer, halves away from zero, as bigint.

    Works for integers, decimals and floats (``7.0`` gives 7, ``2.5`` gives
    3); NULL stays NULL.
    """
    return F.round(_col(c), 0).cast("bigint")


def as_money(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, halves away from zero, as a decimal."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def parse_timestamp(c: ColumnOrName) -> Column:
    """Parse database datetime text (``yyyy-MM-dd HH:mm:ss``) without a zone.

    Text that names no real instant becomes NULL instead of failing the job.
    """
    return _col(c).try_cast("timestamp_ntz")


def parse_event_time(c: ColumnOrName) -> Column:
    """Parse clickstream time text strictly, as a timestamp without zone.

    Accepts ``yyyy-MM-dd``, then ``T`` or a space, then ``HH:mm:ss`` and an
    optional ``.`` with 1 to 6 fraction digits.  NULL, any other layout, or a
    day that does not exist (such as February 30) gives NULL.
    """
    text = _col(c)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def date_key(c: ColumnOrName) -> Column:
    """Integer ``yyyyMMdd`` key of a date (or of a timestamp's date)."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(c: ColumnOrName) -> Column:
    """Integer ``yyyyMM`` key of a date (or of a timestamp's date)."""
    d = F.to_date(_col(c))
    return (F.year(d) * 100 + F.month(d)).cast("int")


def day_of_week(c: ColumnOrName) -> Column:
    """Day of the week with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def is_weekend(c: ColumnOrName) -> Column:
    """True on Saturday and Sunday; False otherwise, including a NULL date."""
    return F.when(day_of_week(c).isin(0, 6), F.lit(True)).otherwise(F.lit(False))


def safe_ratio(
    num: ColumnOrName, den: ColumnOrName, precision: int = 12, scale: int = 2, default: float = 0
) -> Column:
    """``num / den`` rounded to ``scale`` decimals, halves away from zero.

    Gives ``default`` when the divisor is zero, negative or NULL, and NULL
    when the divisor is positive but the numerator is NULL.
    """
    d = _col(den)
    ratio = F.round(_col(num) / d, scale)
    return (
        F.when(d > 0, ratio)
        .otherwise(F.lit(default))
        .cast(f"decimal({precision},{scale})")
    )
