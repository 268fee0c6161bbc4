"""Error bands of forecasts from the errors known when they were issued."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators import readings as R
from wattwise.plans.meters import meter_readings
from wattwise.plans.publishing import current_forecasts
from wattwise.plans.readings_sql import CURRENT_READINGS_CTE
from wattwise.session import work_dir
from wattwise.sources import read_table, write_table

HOUR = np.timedelta64(1, "h")


def _bands(rows: pd.DataFrame) -> pd.DataFrame:
    """The bands of one run's forecasts for one meter: errors are added in order of their hours as the issues go on."""
    times, issues, errors = (rows[c].to_numpy() for c in ("time", "issued_at", "error"))
    known = [i for i in np.argsort(times, kind="stable") if not np.isnan(errors[i])]
    held, done = [], 0
    margins, counts = np.full(len(rows), np.nan), np.zeros(len(rows), np.int64)
    for i in np.argsort(issues, kind="stable"):
        while done < len(known) and times[known[done]] + HOUR <= issues[i]:
            insort(held, errors[known[done]])
            done += 1
        # a forecast issued after its own hour does not count itself
        own = not np.isnan(errors[i]) and times[i] + HOUR <= issues[i]
        count = len(held) - own
        place = (9 * (count + 1) + 9) // 10
        if place <= count:
            margins[i] = held[place - (not own or place - 1 < bisect_left(held, errors[i]))]
        counts[i] = count
    return rows.assign(margin=margins, earlier_errors=counts)[["run_id", "meter_id", "time", "forecast_id", "y_pred", "actual", "margin", "earlier_errors"]]


def forecast_error_bands(spark: SparkSession, root: str) -> DataFrame:
    """Every current forecast with a band that should hold its load nine times in ten.

    The band's half width is the 90 % order statistic of the run's errors on the meter in hours over
    before the forecast was issued.  A run's forecasts for one meter are one group, bounded by the
    hours covered.  Also writes the share of loads inside their band per run.
    """
    out = work_dir(spark, "error-bands")
    forecasts = current_forecasts(read_table(spark, root, "load_forecasts"))
    actual = R.current_readings(meter_readings(spark, root)).select("meter_id", "time", F.col("power_load").alias("actual"))
    rows = forecasts.join(actual, ["meter_id", "time"], "left").withColumn("error", F.abs(F.col("actual") - F.col("y_pred")))
    schema = "run_id string, meter_id long, time timestamp_ntz, forecast_id long, y_pred double, actual double, margin double, earlier_errors long"
    bands = rows.groupBy("run_id", "meter_id").applyInPandas(_bands, schema)
    margin = F.nanvl("margin", F.lit(None).cast("double"))
    write_table(bands.withColumn("lower", F.col("y_pred") - margin).withColumn("upper", F.col("y_pred") + margin), f"{out}/bands")
    written = spark.read.parquet(f"{out}/bands")
    inside = F.col("actual").between(F.col("lower"), F.col("upper")).cast("int")
    write_table(written.where("not isnan(actual) and lower is not null").groupBy("run_id").agg(F.avg(inside).alias("inside"), F.count("*").alias("rows")), f"{out}/coverage")
    return written.select("run_id", "meter_id", "time", "forecast_id", "y_pred", "lower", "upper", "earlier_errors")


FORECAST_ERROR_BANDS_SQL = f"""
WITH {CURRENT_READINGS_CTE},
f AS (
  SELECT run_id, meter_id, target_time AS time, forecast_id, y_pred, issued_at
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, meter_id, target_time ORDER BY issued_at DESC, forecast_id DESC) AS _rn FROM load_forecasts)
  WHERE _rn = 1 AND y_pred IS NOT NULL AND NOT isnan(y_pred)
),
e AS (SELECT f.run_id, f.meter_id, f.time, abs(c.power_load - f.y_pred) AS error FROM f JOIN current c ON c.meter_id = f.meter_id AND c.time = f.time),
known AS (
  SELECT f.run_id, f.meter_id, f.time, f.forecast_id, f.y_pred, count(e.error) AS n, list_sort(list(e.error) FILTER (e.error IS NOT NULL)) AS errors
  FROM f LEFT JOIN e ON e.run_id = f.run_id AND e.meter_id = f.meter_id AND e.time <> f.time AND e.time + INTERVAL 1 HOUR <= f.issued_at
  GROUP BY ALL
)
SELECT run_id, meter_id, time, forecast_id, y_pred, y_pred - errors[(9 * (n + 1) + 9) // 10] AS lower, y_pred + errors[(9 * (n + 1) + 9) // 10] AS upper, n AS earlier_errors
FROM known
"""
