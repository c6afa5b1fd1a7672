"""Column expressions shared by the operators."""

from basketlab.functions.columns import (
    DAY_NAMES,
    clean_gap,
    day_name,
    is_clean_line,
    has_prior_order,
    keyed_uniform,
    positive_log,
    time_slot,
    weekday_position,
)

__all__ = [
    "DAY_NAMES",
    "clean_gap",
    "day_name",
    "is_clean_line",
    "has_prior_order",
    "keyed_uniform",
    "positive_log",
    "time_slot",
    "weekday_position",
]
