"""Column expressions shared by the models: all built-in Spark functions, so
they stay inside whole-stage code generation."""

from martforge.functions.keys import date_key, month_from_date_key, surrogate_key
from martforge.functions.money import to_money, to_total
from martforge.functions.temporal import (
    interval_hours,
    month_start,
    ntz,
    whole_days_between,
)
from martforge.functions.text import lower_trimmed, title_case, trim_spaces, upper_trimmed

__all__ = [
    "date_key",
    "interval_hours",
    "lower_trimmed",
    "month_from_date_key",
    "month_start",
    "ntz",
    "surrogate_key",
    "title_case",
    "to_money",
    "to_total",
    "trim_spaces",
    "upper_trimmed",
    "whole_days_between",
]
