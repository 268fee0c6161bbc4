"""Meter series without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.operators import readings as R
from wattwise.plans.meters import meter_readings
from wattwise.plans.readings_sql import CURRENT_READINGS_CTE
from wattwise.session import work_dir
from wattwise.sources import write_table


def completed(series: DataFrame) -> DataFrame:
    """Add the missing hours of each meter's series (``meter_id``, ``time``, ``zone_id``, ``power_load``), with ``estimated``.

    A missing hour lies on the straight line between the values on both sides
    of its gap.  Every value only needs the next one, so a meter's rows are
    sorted once and its added hours are made where the gap is.
    """
    ordered = Window.partitionBy("meter_id").orderBy("time")
    after = F.lead(F.struct("time", "power_load")).over(ordered)
    hours = F.greatest(F.timestamp_diff("HOUR", F.col("time"), F.col("after.time")), F.lit(1))
    gaps = series.withColumn("after", after).withColumn("hours", F.coalesce(hours, F.lit(1)))
    each = gaps.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("hours") - 1)).alias("step"))
    line = F.col("power_load") + (F.col("after.power_load") - F.col("power_load")) * F.col("step") / F.col("hours")
    return each.select(
        "meter_id",
        F.timestamp_add("HOUR", F.col("step").cast("int"), F.col("time")).alias("time"),
        "zone_id",
        F.when(F.col("step") == 0, F.col("power_load")).otherwise(line).alias("power_load"),
        (F.col("step") > 0).alias("estimated"),
    )


def complete_meter_series(spark: SparkSession, root: str) -> DataFrame:
    """Every meter's hourly series from its first to its last value, missing hours estimated.

    Also writes the zones' hourly totals of the completed series, with how many of their values are estimated.
    """
    out = work_dir(spark, "complete-series")
    current = R.current_readings(meter_readings(spark, root)).select("meter_id", "time", "zone_id", "power_load")
    write_table(completed(current), f"{out}/series")
    series = spark.read.parquet(f"{out}/series")
    totals = series.groupBy("zone_id", "time").agg(
        F.sum("power_load").alias("total_load"), F.count("*").alias("meters"), F.count_if("estimated").alias("estimated"))
    write_table(totals, f"{out}/zone_totals")
    return series


COMPLETE_METER_SERIES_SQL = f"""
WITH {CURRENT_READINGS_CTE},
ends AS (SELECT meter_id, min(zone_id) AS zone_id, min(time) AS first, max(time) AS last FROM current GROUP BY meter_id),
spans AS (SELECT meter_id, zone_id, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS time FROM ends),
near AS (
  SELECT s.*, c.power_load AS own,
    last_value(c.power_load IGNORE NULLS) OVER past AS v0, last_value(c.time IGNORE NULLS) OVER past AS t0,
    first_value(c.power_load IGNORE NULLS) OVER ahead AS v1, first_value(c.time IGNORE NULLS) OVER ahead AS t1
  FROM spans s LEFT JOIN current c ON c.meter_id = s.meter_id AND c.time = s.time
  WINDOW past AS (PARTITION BY s.meter_id ORDER BY s.time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         ahead AS (PARTITION BY s.meter_id ORDER BY s.time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT meter_id, time, zone_id, coalesce(own, v0 + (v1 - v0) * epoch(time - t0) / epoch(t1 - t0)) AS power_load, own IS NULL AS estimated
FROM near
"""
