"""Calendar attributes of a zone-less time column.

Weekdays count Monday as 0 through Sunday as 6; a workday is Monday to
Friday (no holiday calendar).  The hour is also encoded on the unit circle
so that 23:00 and 00:00 are neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names given to the two day types.
WORKDAY, REST_DAY = "workday", "rest_day"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(c) -> Column:
    return F.hour(_col(c)).cast("int")


def month_of(c) -> Column:
    return F.month(_col(c)).cast("int")


def weekday_of(c) -> Column:
    return F.weekday(_col(c)).cast("int")


def is_workday(c) -> Column:
    return (F.weekday(_col(c)) < 5).cast("int")


def day_type(c, labels: tuple[str, str] = (WORKDAY, REST_DAY)) -> Column:
    return F.when(F.weekday(_col(c)) < 5, F.lit(labels[0])).otherwise(F.lit(labels[1]))


def hour_sin(c, period: int = 24) -> Column:
    return F.sin(F.lit(2 * math.pi) * F.hour(_col(c)) / F.lit(period))


def hour_cos(c, period: int = 24) -> Column:
    return F.cos(F.lit(2 * math.pi) * F.hour(_col(c)) / F.lit(period))
