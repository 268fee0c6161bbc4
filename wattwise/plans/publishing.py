"""Choice among forecasts made elsewhere by how right they have been so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators import readings as R
from wattwise.operators.joins import broadcast_if_small
from wattwise.plans.meters import meter_readings
from wattwise.plans.readings_sql import CURRENT_READINGS_CTE
from wattwise.session import work_dir
from wattwise.sources import read_table, write_table

#: Tables of zones, months and runs up to this many rows are broadcast.
SMALL = 1_000_000


def current_forecasts(forecasts: DataFrame) -> DataFrame:
    """The forecast issued last for each run, meter and hour; there is none where it is null or NaN."""
    latest = F.max(F.struct("issued_at", "forecast_id", "y_pred")).alias("f")
    current = forecasts.groupBy("run_id", "meter_id", "target_time").agg(latest)
    return current.where(F.col("f.y_pred").isNotNull() & ~F.isnan("f.y_pred")).select(
        "run_id", "meter_id", F.col("target_time").alias("time"), "f.forecast_id", "f.y_pred", "f.issued_at")


def runs_so_far(errors: DataFrame, months: DataFrame) -> DataFrame:
    """Each run's root mean squared error over all earlier months, for each zone and month.

    ``errors`` has sums by zone, month and run, ``months`` the zones and months asked for: both are small whatever the
    number of forecasts.
    """
    earlier = months.join(errors.withColumnRenamed("month", "before"), "zone_id").where("before < month")
    sums = earlier.groupBy("zone_id", "month", "run_id").agg(F.sum("squares").alias("squares"), F.sum("pairs").alias("pairs"))
    return sums.select("zone_id", "month", "run_id", F.sqrt(F.col("squares") / F.col("pairs")).alias("rmse"), "pairs")


def publish_best_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Each month's forecasts of the run with the smallest error in the meter's zone over all earlier months.

    Writes every run's error by zone and month, the chosen runs and the
    published forecasts.  Loads of a month never affect its own choice.
    """
    out = work_dir(spark, "published-forecasts")
    raw = meter_readings(spark, root)
    forecasts = current_forecasts(read_table(spark, root, "load_forecasts"))
    zones = raw.groupBy("meter_id").agg(F.min("zone_id").alias("zone_id"))
    placed = forecasts.join(zones, "meter_id").withColumn("month", F.trunc("time", "month"))
    write_table(placed, f"{out}/current_forecasts")
    placed = spark.read.parquet(f"{out}/current_forecasts")
    actual = R.current_readings(raw).select("meter_id", "time", "power_load")
    squared = (F.col("power_load") - F.col("y_pred")) ** 2
    errors = placed.join(actual, ["meter_id", "time"]).groupBy("zone_id", "month", "run_id").agg(
        F.sum(squared).alias("squares"), F.count("*").alias("pairs"))
    write_table(errors, f"{out}/month_errors")
    months = placed.select("zone_id", "month").distinct()
    write_table(runs_so_far(spark.read.parquet(f"{out}/month_errors"), months), f"{out}/run_errors")
    best = F.min(F.struct("rmse", "run_id"))["run_id"]
    write_table(spark.read.parquet(f"{out}/run_errors").groupBy("zone_id", "month").agg(best.alias("run_id")), f"{out}/chosen")
    chosen = broadcast_if_small(spark.read.parquet(f"{out}/chosen"), SMALL)
    published = placed.join(chosen, ["zone_id", "month", "run_id"])
    write_table(published.select("meter_id", "time", "zone_id", "run_id", "forecast_id", "y_pred"), f"{out}/published")
    return spark.read.parquet(f"{out}/published")


PUBLISH_BEST_FORECASTS_SQL = f"""
WITH {CURRENT_READINGS_CTE},
forecasts AS (
  SELECT run_id, meter_id, target_time AS time, forecast_id, y_pred, date_trunc('month', target_time) AS month, zone_id
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, meter_id, target_time ORDER BY issued_at DESC, forecast_id DESC) AS _rn FROM load_forecasts)
  JOIN (SELECT meter_id, min(zone_id) AS zone_id FROM meter_readings GROUP BY meter_id) USING (meter_id)
  WHERE _rn = 1 AND y_pred IS NOT NULL AND NOT isnan(y_pred)
),
pairs AS (SELECT f.zone_id, f.month, f.run_id, (c.power_load - f.y_pred) ^ 2 AS e FROM forecasts f JOIN current c ON c.meter_id = f.meter_id AND c.time = f.time),
months AS (SELECT DISTINCT zone_id, month FROM forecasts),
scores AS (SELECT m.zone_id, m.month, p.run_id, sqrt(avg(p.e)) AS rmse FROM months m JOIN pairs p ON p.zone_id = m.zone_id AND p.month < m.month GROUP BY ALL),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, month ORDER BY rmse, run_id) AS _rn FROM scores) WHERE _rn = 1)
SELECT f.meter_id, f.time, f.zone_id, f.run_id, f.forecast_id, f.y_pred
FROM forecasts f JOIN chosen c ON c.zone_id = f.zone_id AND c.month = f.month AND c.run_id = f.run_id
"""
