"""Column helpers built only from Spark's built-in functions.

Every helper takes and returns a :class:`pyspark.sql.Column`, so it stays
inside whole-stage code generation and can be used in any ``select``.
"""

from starmart.functions.columns import (
    KEY_NULL_SENTINEL,
    as_money,
    date_key,
    day_of_week,
    is_weekend,
    month_key,
    parse_event_time,
    parse_timestamp,
    safe_ratio,
    surrogate_key,
    title_case,
    whole_number,
)

__all__ = [
    "KEY_NULL_SENTINEL",
    "as_money",
    "date_key",
    "day_of_week",
    "is_weekend",
    "month_key",
    "parse_event_time",
    "parse_timestamp",
    "safe_ratio",
    "surrogate_key",
    "title_case",
    "whole_number",
]
