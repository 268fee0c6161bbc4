"""Meter loads far from what the meter usually draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.functions.calendar import hour_of, is_workday
from wattwise.operators import readings as R
from wattwise.plans.meters import meter_readings
from wattwise.plans.readings_sql import CURRENT_READINGS_CTE
from wattwise.session import work_dir
from wattwise.sources import write_table

#: Groups with fewer values are not judged.
LEAST = 10


def judged(series: DataFrame) -> DataFrame:
    """Add ``typical``, ``spread`` and ``suspect`` to meter hours.

    A value is compared with the meter's values of the same hour of day on workdays or on
    rest days: ``typical`` is their median, ``spread`` the median distance from
    it.  It is suspect beyond 3.5 of the deviations that the spread would mean in a normal distribution.
    """
    group = Window.partitionBy("meter_id", is_workday("time"), hour_of("time"))
    typical = series.withColumn("typical", F.median("power_load").over(group)).withColumn("values", F.count("*").over(group))
    away = F.abs(F.col("power_load") - F.col("typical"))
    spread = typical.withColumn("away", away).withColumn("spread", F.median("away").over(group))
    suspect = (F.col("values") >= LEAST) & (0.6745 * F.col("away") > 3.5 * F.col("spread"))
    return spread.withColumn("suspect", suspect).drop("values", "away")


def suspect_meter_hours(spark: SparkSession, root: str) -> DataFrame:
    """Meter hours whose load is far from the meter's usual one.  Also writes the series of all meters without them."""
    out = work_dir(spark, "suspect-hours")
    current = R.current_readings(meter_readings(spark, root)).select("meter_id", "time", "zone_id", "power_load")
    write_table(judged(current), f"{out}/judged")
    rows = spark.read.parquet(f"{out}/judged")
    write_table(rows.where("not suspect").select("meter_id", "time", "zone_id", "power_load"), f"{out}/series")
    return rows.where("suspect").drop("suspect")


SUSPECT_METER_HOURS_SQL = f"""
WITH {CURRENT_READINGS_CTE},
grouped AS (SELECT meter_id, time, zone_id, power_load, isodow(time) <= 5 AS workday, hour(time) AS hour FROM current),
typical AS (SELECT *, median(power_load) OVER g AS typical, count(*) OVER g AS n FROM grouped WINDOW g AS (PARTITION BY meter_id, workday, hour)),
spreads AS (SELECT *, median(abs(power_load - typical)) OVER (PARTITION BY meter_id, workday, hour) AS spread FROM typical)
SELECT meter_id, time, zone_id, power_load, typical, spread FROM spreads WHERE n >= {LEAST} AND 0.6745 * abs(power_load - typical) > 3.5 * spread
"""
