"""Validation and reduction of raw meter readings.

A reading is valid when its time text parses (see ``wattwise.functions``)
and its load is neither null nor NaN; a load of 0.0 is valid.  Raw exports
repeat rows, redeliver readings and carry corrections (a later delivery
for the same meter and hour), so the operators here offer the reductions
the rest of the library builds on:

* ``clean_series``: distinct valid (meter, zone, time, load) rows, keeping
  both values of a corrected hour;
* ``current_readings``: one value per meter and hour, the latest arrival
  winning (ties: the larger reading id);
* ``zone_hourly_totals``: the sum of current meter values per zone and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.functions.timeparse import parse_time

BAD_TIME, MISSING_LOAD = "bad_time", "missing_load"
#: Readings that one task reduces, about.
READINGS_PER_TASK = 250_000


def tasks_for(raw: DataFrame) -> int:
    """How many tasks to deal the readings out to, so that no task's memory grows with the table."""
    return 1 + raw.count() // READINGS_PER_TASK


def parse_time_col(text_col: str = "reading_time"):
    return parse_time(text_col)


def with_parsed_time(raw: DataFrame, text_col: str = "reading_time", out: str = "time") -> DataFrame:
    return raw.withColumn(out, parse_time(text_col))


def load_is_valid(load_col: str = "power_load"):
    return F.col(load_col).isNotNull() & ~F.isnan(F.col(load_col))


def invalid_reason(time_col: str = "time", load_col: str = "power_load"):
    """bad_time (checked first), missing_load, or null for a valid row."""
    return (
        F.when(F.col(time_col).isNull(), F.lit(BAD_TIME))
        .when(~load_is_valid(load_col), F.lit(MISSING_LOAD))
        .otherwise(F.lit(None).cast("string"))
    )


def valid_readings(raw: DataFrame) -> DataFrame:
    """Valid rows with a parsed ``time`` column; other columns unchanged."""
    return with_parsed_time(raw).where(F.col("time").isNotNull() & load_is_valid())


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Invalid rows, unchanged, with the reason they were refused."""
    parsed = with_parsed_time(raw, out="_time")
    return (
        parsed.withColumn("reason", invalid_reason("_time"))
        .where(F.col("reason").isNotNull())
        .drop("_time")
    )


def clean_series(raw: DataFrame) -> DataFrame:
    """Distinct valid (meter_id, zone_id, time, power_load) rows."""
    return valid_readings(raw).select("meter_id", "zone_id", "time", "power_load").distinct()


def current_readings(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (meter_id, time): the valid row received last.

    Implemented as a hash aggregate of ``max(struct(received_at, reading_id,
    ...))`` so that Spark combines map-side and never sorts the readings.
    """
    cols = ("received_at", "reading_id", "power_load", "zone_id") + tuple(extra)
    latest = F.max(F.struct(*[F.col(c) for c in cols])).alias("_latest")
    return (
        valid_readings(raw)
        .groupBy("meter_id", "time")
        .agg(latest)
        .select("meter_id", "time", *[F.col(f"_latest.{c}").alias(c) for c in cols])
    )


def zone_hourly_totals(raw: DataFrame) -> DataFrame:
    """Total current load per (zone_id, time) and the number of meters summed.

    The valid rows are hash-partitioned once by (zone_id, time); both the
    per-meter reduction and the per-zone sum then run in that partitioning,
    so the job has a single shuffle.  A meter lies in one zone, so grouping
    the meter reduction by (zone_id, time, meter_id) is the same as by
    (meter_id, time).  Partitioning by hour as well as zone spreads a hot zone
    over many tasks.
    """
    latest = F.max(F.struct("received_at", "reading_id", "power_load")).alias("_latest")
    per_meter = (
        valid_readings(raw)
        .select("zone_id", "time", "meter_id", "received_at", "reading_id", "power_load")
        .repartition("zone_id", "time")
        .groupBy("zone_id", "time", "meter_id")
        .agg(latest)
    )
    return per_meter.groupBy("zone_id", "time").agg(
        F.sum("_latest.power_load").alias("total_load"),
        F.count(F.lit(1)).alias("meters"),
    )
