"""Column helpers built only from Spark's own expressions."""

from wattwise.functions.timeparse import parse_time, time_form, format_time, strip_spaces
from wattwise.functions.calendar import (
    hour_of,
    month_of,
    weekday_of,
    is_workday,
    day_type,
    hour_sin,
    hour_cos,
)

__all__ = [
    "parse_time",
    "time_form",
    "format_time",
    "strip_spaces",
    "hour_of",
    "month_of",
    "weekday_of",
    "is_workday",
    "day_type",
    "hour_sin",
    "hour_cos",
]
