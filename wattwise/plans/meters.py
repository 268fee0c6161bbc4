"""Jobs over the raw meter export: parsing, cleaning, quality and the
per-meter feature tables.

Each public function takes a session and the folder holding the tables and
returns a DataFrame.  ``*_SQL`` constants state the same results in DuckDB
SQL; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.functions.calendar import (
    day_type,
    hour_cos,
    hour_of,
    hour_sin,
    is_workday,
    month_of,
    weekday_of,
)
from wattwise.functions.timeparse import format_time, micros_between, parse_time, time_form
from wattwise.operators import readings as R
from wattwise.operators import series as S
from wattwise.plans.readings_sql import CLEAN_SERIES_CTE, CURRENT_READINGS_CTE, PARSED_READINGS_CTE
from wattwise.session import work_dir
from wattwise.sources import add_once, content_name, read_table

HOUR_MICROS = 3_600_000_000


def meter_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meter_readings")


# ---------------------------------------------------------------- parsing

def reading_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw time text with its parsed time, form and canonical text.

    The rows are counted per text first, so parsing runs once per distinct
    text rather than once per reading.
    """
    texts = meter_readings(spark, root).groupBy("reading_time").agg(F.count(F.lit(1)).alias("rows"))
    return texts.select(
        "reading_time",
        parse_time("reading_time").alias("time"),
        time_form("reading_time").alias("form"),
        format_time(parse_time("reading_time")).alias("canonical"),
        "rows",
    )


READING_TIME_PARSE_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT reading_time, any_value(time) AS time,
  CASE WHEN any_value(time) IS NULL THEN NULL
       WHEN regexp_full_match(regexp_replace(reading_time, '^\\s+|\\s+$', '', 'g'), '\\d{{4}}/\\d{{1,2}}/\\d{{1,2}} \\d{{1,2}}:\\d{{2}}') THEN 'slash'
       ELSE 'iso' END AS form,
  strftime(any_value(time), '%Y-%m-%d %H:%M:%S') AS canonical,
  count(*) AS rows
FROM parsed GROUP BY reading_time
"""


# ---------------------------------------------------------------- ingest

def ingest(raw: DataFrame, out_dir: str) -> dict[str, list[str]]:
    """Add an export to the clean hourly series and to the quarantine of invalid rows.

    An export is known by its rows: the same one is added once, another one
    beside it.  What a stopped run left unfinished is written anew.  Returns the folders of
    both tables, with all exports added so far; a row that two exports have is in both.
    """
    out, name = out_dir.rstrip("/"), content_name(raw)
    return {
        "quarantine": add_once(R.quarantined_readings(raw), f"{out}/quarantine", name),
        "clean": add_once(R.clean_series(raw), f"{out}/clean_series", name),
    }


def ingest_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Clean hourly series: distinct valid (meter, zone, time, load) rows.

    Runs the full ingest (quarantine and clean tables) into a fresh folder
    inside the session's checkpoint folder and returns the written clean table.
    """
    paths = ingest(meter_readings(spark, root), work_dir(spark, "ingest"))
    return spark.read.parquet(*paths["clean"]).select("meter_id", "zone_id", "time", "power_load")


INGEST_METER_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT DISTINCT meter_id, zone_id, time, power_load FROM valid
"""


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of every distinct hour with a valid reading."""
    times = R.valid_readings(meter_readings(spark, root)).select("time").distinct()
    return times.select(
        "time",
        format_time("time").alias("time_text"),
        hour_of("time").alias("hour"),
        month_of("time").alias("month"),
        weekday_of("time").alias("weekday"),
        is_workday("time").alias("is_workday"),
        day_type("time").alias("day_type"),
        hour_sin("time").alias("hour_sin"),
        hour_cos("time").alias("hour_cos"),
    )


CALENDAR_FEATURES_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT time, strftime(time, '%Y-%m-%d %H:%M:%S') AS time_text,
  CAST(hour(time) AS INTEGER) AS hour, CAST(month(time) AS INTEGER) AS month,
  CAST(isodow(time) - 1 AS INTEGER) AS weekday,
  CASE WHEN isodow(time) <= 5 THEN 1 ELSE 0 END AS is_workday,
  CASE WHEN isodow(time) <= 5 THEN 'workday' ELSE 'rest_day' END AS day_type,
  sin(2 * pi() * hour(time) / 24) AS hour_sin, cos(2 * pi() * hour(time) / 24) AS hour_cos
FROM (SELECT DISTINCT time FROM valid)
"""


# ---------------------------------------------------------------- quality

def conflicting_readings(spark: SparkSession, root: str) -> DataFrame:
    """Meter hours with two or more distinct valid loads.

    Hours whose least and greatest load differ are found first; only their
    readings are compared in detail, in the same partitioning.
    """
    raw = meter_readings(spark, root)
    hour = ["meter_id", "time"]
    valid = (R.valid_readings(raw).select(*hour, "reading_id", "power_load", "received_at")
             .repartition(R.tasks_for(raw), *hour))
    differing = valid.groupBy(*hour).agg(F.min("power_load").alias("low"), F.max("power_load").alias("high")).where("low < high")
    return (
        valid.join(differing.select(*hour).hint("shuffle_hash"), hour, "left_semi")
        .groupBy(*hour)
        .agg(
            F.count_distinct("power_load").alias("n_values"),
            F.count_distinct("reading_id").alias("n_readings"),
            F.min("power_load").alias("min_load"),
            F.max("power_load").alias("max_load"),
            F.max(F.struct("received_at", "reading_id", "power_load")).alias("_latest"),
        )
        .select("meter_id", "time", "n_values", "n_readings", "min_load", "max_load",
                F.col("_latest.power_load").alias("latest_load"))
    )


CONFLICTING_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT meter_id, time, count(DISTINCT power_load) AS n_values, count(DISTINCT reading_id) AS n_readings,
  min(power_load) AS min_load, max(power_load) AS max_load,
  arg_max(power_load, (received_at, reading_id)) AS latest_load
FROM valid GROUP BY meter_id, time HAVING count(DISTINCT power_load) >= 2
"""


def late_readings(spark: SparkSession, root: str, threshold_hours: float = 24.0) -> DataFrame:
    """Per zone: valid readings, those arriving over ``threshold_hours`` after
    their hour ended, their share and the worst delay in hours."""
    readings = meter_readings(spark, root).dropDuplicates(["reading_id"])
    valid = R.valid_readings(readings)
    delay = (micros_between("time", "received_at") - HOUR_MICROS) / F.lit(float(HOUR_MICROS))
    return (
        valid.withColumn("_delay", delay)
        .groupBy("zone_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("_delay") > threshold_hours, 1)).alias("late"),
            F.max("_delay").alias("max_delay_hours"),
        )
        .select("zone_id", "readings", "late", (F.col("late") / F.col("readings")).alias("late_share"),
                "max_delay_hours")
    )


LATE_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE},
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS _k FROM valid) WHERE _k = 1),
d AS (SELECT zone_id, epoch_us(received_at - (time + INTERVAL 1 HOUR)) / 3600000000.0 AS delay FROM one)
SELECT zone_id, count(*) AS readings, count(*) FILTER (WHERE delay > 24) AS late,
  count(*) FILTER (WHERE delay > 24) / count(*) AS late_share, max(delay) AS max_delay_hours
FROM d GROUP BY zone_id
"""


def meter_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One data-quality row per meter.

    The rows are hash-partitioned by meter once; the per-reading reduction and
    the per-meter summary both run inside that partitioning.
    """
    raw = meter_readings(spark, root)
    per_reading = (
        raw.withColumn("time", parse_time("reading_time"))
        .repartition(R.tasks_for(raw), "meter_id")
        .groupBy("meter_id", "reading_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("zone_id").alias("zone_id"),
            F.first("time", ignorenulls=True).alias("time"),
            F.max(R.load_is_valid().cast("int")).alias("load_ok"),
            F.max((F.col("power_load") == 0).cast("int")).alias("is_zero"),
        )
    )
    valid = F.col("time").isNotNull() & (F.col("load_ok") == 1)
    summary = per_reading.groupBy("meter_id").agg(
        F.first("zone_id").alias("zone_id"),
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("time").isNull(), 1)).alias("bad_time"),
        F.count(F.when(F.col("time").isNotNull() & (F.col("load_ok") == 0), 1)).alias("missing_load"),
        F.count(F.when(valid & (F.col("is_zero") == 1), 1)).alias("zero_load"),
        F.min(F.when(valid, F.col("time"))).alias("first_time"),
        F.max(F.when(valid, F.col("time"))).alias("last_time"),
        F.count_distinct(F.when(valid, F.col("time"))).alias("valid_hours"),
    )
    span = F.floor(micros_between("first_time", "last_time") / HOUR_MICROS) + 1
    return summary.select(
        "meter_id",
        "zone_id",
        F.col("raw_rows").cast("long").alias("raw_rows"),
        "readings",
        (F.col("raw_rows") - F.col("readings")).cast("long").alias("repeated_rows"),
        "bad_time",
        "missing_load",
        "zero_load",
        "first_time",
        "last_time",
        "valid_hours",
        F.coalesce(span - F.col("valid_hours"), F.lit(0)).cast("long").alias("missing_hours"),
    )


METER_QUALITY_REPORT_SQL = f"""
WITH {PARSED_READINGS_CTE},
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS _k FROM parsed) WHERE _k = 1),
raw AS (SELECT meter_id, count(*) AS raw_rows FROM meter_readings GROUP BY meter_id),
s AS (
  SELECT meter_id, any_value(zone_id) AS zone_id, count(*) AS readings,
    count(*) FILTER (WHERE time IS NULL) AS bad_time,
    count(*) FILTER (WHERE time IS NOT NULL AND (power_load IS NULL OR isnan(power_load))) AS missing_load,
    count(*) FILTER (WHERE time IS NOT NULL AND power_load = 0) AS zero_load,
    min(time) FILTER (WHERE time IS NOT NULL AND power_load IS NOT NULL AND NOT isnan(power_load)) AS first_time,
    max(time) FILTER (WHERE time IS NOT NULL AND power_load IS NOT NULL AND NOT isnan(power_load)) AS last_time,
    count(DISTINCT time) FILTER (WHERE time IS NOT NULL AND power_load IS NOT NULL AND NOT isnan(power_load)) AS valid_hours
  FROM one GROUP BY meter_id
)
SELECT s.meter_id, zone_id, raw_rows, readings, raw_rows - readings AS repeated_rows, bad_time, missing_load,
  zero_load, first_time, last_time, valid_hours,
  coalesce(date_diff('hour', first_time, last_time) + 1 - valid_hours, 0) AS missing_hours
FROM s JOIN raw USING (meter_id)
"""


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of missing hours inside each meter's reading span."""
    hours = R.valid_readings(meter_readings(spark, root)).select("meter_id", "time").distinct()
    w = Window.partitionBy("meter_id").orderBy("time")
    prev = F.lag("time").over(w)
    step = F.floor(micros_between("_prev", "time") / HOUR_MICROS)
    return (
        hours.withColumn("_prev", prev)
        .where(F.col("_prev").isNotNull())
        .withColumn("_step", step)
        .where(F.col("_step") > 1)
        .select(
            "meter_id",
            (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
            (F.col("time") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
            (F.col("_step") - 1).cast("long").alias("missing_hours"),
        )
    )


READING_GAPS_SQL = f"""
WITH {PARSED_READINGS_CTE},
h AS (SELECT DISTINCT meter_id, time FROM valid),
p AS (SELECT meter_id, time, lag(time) OVER (PARTITION BY meter_id ORDER BY time) AS prev FROM h)
SELECT meter_id, prev + INTERVAL 1 HOUR AS gap_start, time - INTERVAL 1 HOUR AS gap_end,
  date_diff('hour', prev, time) - 1 AS missing_hours
FROM p WHERE prev IS NOT NULL AND date_diff('hour', prev, time) > 1
"""


def meter_count_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates per zone of distinct meters and meter-hour texts.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimates well within a 5% error.  Sketches merge map-side, so the job's
    memory does not grow with the rows.
    """
    raw = meter_readings(spark, root)
    return raw.groupBy("zone_id").agg(
        F.approx_count_distinct("meter_id", rsd).cast("double").alias("meters_approx"),
        F.approx_count_distinct(F.struct("meter_id", "reading_time"), rsd).cast("double").alias("meter_hours_approx"),
    )


# ---------------------------------------------------------------- per-meter series

def _clean_meter_series(spark: SparkSession, root: str) -> DataFrame:
    return R.valid_readings(meter_readings(spark, root)).select("meter_id", "time", "power_load").distinct()


def meter_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Row lags 1, 24 and 48 of each meter's cleaned series."""
    w = S.series_window(["meter_id"], "time", ["power_load"])
    return _clean_meter_series(spark, root).select("meter_id", "time", "power_load", *S.lag_columns("power_load", w))


METER_LAG_FEATURES_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT meter_id, time, power_load,
  lag(power_load, 1) OVER w AS lag_1, lag(power_load, 24) OVER w AS lag_24, lag(power_load, 48) OVER w AS lag_48
FROM clean WINDOW w AS (PARTITION BY meter_id ORDER BY time, power_load)
"""


def meter_rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """24-row rolling mean with and without the current row."""
    w = S.series_window(["meter_id"], "time", ["power_load"])
    return _clean_meter_series(spark, root).select(
        "meter_id",
        "time",
        "power_load",
        S.rolling("power_load", w, 24, "mean", True).alias("rolling_mean_24"),
        S.rolling("power_load", w, 24, "mean", False).alias("rolling_mean_24_prior"),
    )


METER_ROLLING_MEAN_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT meter_id, time, power_load,
  CASE WHEN count(power_load) OVER w24 = 24 THEN avg(power_load) OVER w24 END AS rolling_mean_24,
  CASE WHEN count(power_load) OVER p24 = 24 THEN avg(power_load) OVER p24 END AS rolling_mean_24_prior
FROM clean
WINDOW w24 AS (PARTITION BY meter_id ORDER BY time, power_load ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
       p24 AS (PARTITION BY meter_id ORDER BY time, power_load ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""


def meter_rolling_std(spark: SparkSession, root: str) -> DataFrame:
    """24-row rolling sample standard deviation, current row included."""
    w = S.series_window(["meter_id"], "time", ["power_load"])
    return _clean_meter_series(spark, root).select(
        "meter_id", "time", "power_load", S.rolling("power_load", w, 24, "std", True).alias("rolling_std_24")
    )


METER_ROLLING_STD_SQL = f"""
WITH {CLEAN_SERIES_CTE}
SELECT meter_id, time, power_load,
  CASE WHEN count(power_load) OVER w24 = 24 THEN stddev_samp(power_load) OVER w24 END AS rolling_std_24
FROM clean
WINDOW w24 AS (PARTITION BY meter_id ORDER BY time, power_load ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""


def meter_forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten forecasting features on every meter's cleaned series."""
    clean = _clean_meter_series(spark, root)
    return S.forecast_features(clean, "power_load", "time", keys=["meter_id"], tiebreak=["power_load"])


METER_FORECAST_FEATURES_SQL = f"""
WITH {CLEAN_SERIES_CTE},
f AS (
  SELECT meter_id, time, power_load,
    CAST(hour(time) AS INTEGER) AS hour, CAST(month(time) AS INTEGER) AS month,
    CASE WHEN isodow(time) <= 5 THEN 1 ELSE 0 END AS is_workday,
    sin(2 * pi() * hour(time) / 24) AS hour_sin, cos(2 * pi() * hour(time) / 24) AS hour_cos,
    lag(power_load, 1) OVER w AS lag_1, lag(power_load, 24) OVER w AS lag_24, lag(power_load, 48) OVER w AS lag_48,
    CASE WHEN count(power_load) OVER w24 = 24 THEN avg(power_load) OVER w24 END AS rolling_mean_24,
    CASE WHEN count(power_load) OVER w24 = 24 THEN stddev_samp(power_load) OVER w24 END AS rolling_std_24
  FROM clean
  WINDOW w AS (PARTITION BY meter_id ORDER BY time, power_load),
         w24 AS (PARTITION BY meter_id ORDER BY time, power_load ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)
SELECT * FROM f WHERE lag_48 IS NOT NULL AND rolling_mean_24 IS NOT NULL AND rolling_std_24 IS NOT NULL
"""


# ---------------------------------------------------------------- forecasts made elsewhere

def forecast_actual_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each run's latest non-null forecast per meter hour beside the actual load."""
    forecasts = read_table(spark, root, "load_forecasts")
    latest = (
        forecasts.groupBy("run_id", "meter_id", "target_time")
        .agg(F.max(F.struct("issued_at", "forecast_id", "y_pred")).alias("_f"))
        .where(F.col("_f.y_pred").isNotNull())
        .select("run_id", "meter_id", F.col("target_time").alias("time"), F.col("_f.y_pred").alias("y_pred"))
    )
    actual = R.current_readings(meter_readings(spark, root)).select(
        "meter_id", "time", "zone_id", F.col("power_load").alias("y_true")
    )
    return latest.join(actual, on=["meter_id", "time"]).select(
        "run_id", "meter_id", "time", "zone_id", "y_true", "y_pred"
    )


FORECAST_ACTUAL_PAIRS_SQL = f"""
WITH {CURRENT_READINGS_CTE},
f AS (
  SELECT run_id, meter_id, target_time AS time, y_pred FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, meter_id, target_time ORDER BY issued_at DESC, forecast_id DESC) AS _rn
    FROM load_forecasts) WHERE _rn = 1
)
SELECT f.run_id, f.meter_id, f.time, c.zone_id, c.power_load AS y_true, f.y_pred
FROM f JOIN current c ON f.meter_id = c.meter_id AND f.time = c.time
WHERE f.y_pred IS NOT NULL
"""


def forecast_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE, MAPE and R2 of each forecast run against actual loads."""
    from wattwise.operators.explore import regression_metrics

    return regression_metrics(forecast_actual_pairs(spark, root), "y_true", "y_pred", keys=["run_id"])


REGRESSION_METRICS_SELECT = """
  count(*) AS rows, avg(abs(y_true - y_pred)) AS mae, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
  100 * avg(CASE WHEN y_true <> 0 THEN abs(y_true - y_pred) / abs(y_true) END) AS mape,
  CASE WHEN var_pop(y_true) * count(*) = 0 THEN CASE WHEN sum((y_true - y_pred) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((y_true - y_pred) ^ 2) / (var_pop(y_true) * count(*)) END AS r2"""

FORECAST_ERROR_METRICS_SQL = f"""
WITH pairs AS ({FORECAST_ACTUAL_PAIRS_SQL})
SELECT run_id, {REGRESSION_METRICS_SELECT}
FROM pairs GROUP BY run_id
"""
