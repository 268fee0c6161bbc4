"""Parsing of raw reading-time text.

Meter exports write the hour either as ``yyyy/M/d H:mm`` (fields without
leading zeros) or as ISO ``yyyy-MM-dd HH:mm:ss``.  Parsing is strict: text
that names an impossible date or hour yields null rather than rolling over.
The result is a wall-clock time without zone, independent of the session's
time zone (daylight-saving gaps do not shift it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted text forms, tried in this order: name, Spark pattern, and
# the shape the text must have (so that e.g. a three-digit day is refused).
TIME_FORMATS = (
    ("slash", "yyyy/M/d H:mm", r"^\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}$"),
    ("iso", "yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs and line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _matches(text: Column, fmt: str, shape: str) -> Column:
    return text.rlike(shape) & F.try_to_timestamp(text, F.lit(fmt)).isNotNull()


def _parse_one(text: Column, fmt: str, shape: str) -> Column:
    # try_to_timestamp validates strictly; to_timestamp_ntz then reads the
    # same text as a zone-less wall clock, so no time-zone shift can occur.
    return F.when(_matches(text, fmt, shape), F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_time(c: Column | str, formats=TIME_FORMATS) -> Column:
    """First matching format wins; null when no format matches."""
    text = strip_spaces(c)
    return F.coalesce(*[_parse_one(text, fmt, shape) for _, fmt, shape in formats])


def time_form(c: Column | str, formats=TIME_FORMATS) -> Column:
    """Name of the first format that parses the text, else null."""
    text = strip_spaces(c)
    expr = F.lit(None).cast("string")
    for name, fmt, shape in reversed(formats):
        expr = F.when(_matches(text, fmt, shape), F.lit(name)).otherwise(expr)
    return expr


def format_time(c: Column | str) -> Column:
    """Canonical text ``yyyy-MM-dd HH:mm:ss`` (fractions of a second dropped)."""
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one wall-clock time to another, whatever the session's time zone."""
    gap = _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), gap)
    seconds = part("DAY").cast("long") * 86_400 + part("HOUR") * 3_600 + part("MINUTE") * 60
    return seconds * 1_000_000 + (part("SECOND") * 1_000_000).cast("long")
