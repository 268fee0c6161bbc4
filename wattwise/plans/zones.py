"""Jobs over zone hourly total load: the series, its features, folds and the
exploratory tables behind load profiles and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.functions.calendar import day_type, hour_of
from wattwise.operators import explore as E
from wattwise.operators import readings as R
from wattwise.operators import series as S
from wattwise.plans.meters import REGRESSION_METRICS_SELECT, meter_readings
from wattwise.plans.readings_sql import ZONE_FEATURES_CTE, ZONE_TOTALS_CTE
from wattwise.session import work_dir
from wattwise.sources import read_table, write_table

DEFAULT_CUTOFF = "2025-10-01 00:00:00"
ZONE_KEYS = ["zone_id"]


def zone_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.zone_hourly_totals(meter_readings(spark, root))


def zone_hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total current load and meter count per zone and hour."""
    return zone_totals(spark, root).select("zone_id", "time", "total_load", "meters")


ZONE_HOURLY_TOTALS_SQL = f"WITH {ZONE_TOTALS_CTE} SELECT * FROM zone_totals"


def zone_features(totals: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    return S.forecast_features(
        totals.select("zone_id", "time", "total_load"), "total_load", "time", keys=ZONE_KEYS,
        drop_incomplete=drop_incomplete,
    )


def zone_forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """The ten forecasting features on each zone's series, warm-up dropped."""
    return zone_features(zone_totals(spark, root))


ZONE_FORECAST_FEATURES_SQL = f"WITH {ZONE_FEATURES_CTE} SELECT * FROM zone_features"


def future_features(totals: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Features of hours at or after ``cutoff`` with the history visible.

    The windows run over the whole series, which is only then filtered:
    filtering first would cut the history the lags and rolling frames need.
    """
    return zone_features(totals).where(F.col("time") >= F.lit(cutoff).cast("timestamp_ntz"))


def zone_future_features(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    return future_features(zone_totals(spark, root), cutoff)


ZONE_FUTURE_FEATURES_SQL = (
    f"WITH {ZONE_FEATURES_CTE} SELECT * FROM zone_features WHERE time >= TIMESTAMP '{DEFAULT_CUTOFF}'"
)


def zone_series_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` hours of each zone's series (a per-group top-n)."""
    w = Window.partitionBy("zone_id").orderBy("time")
    return (
        zone_totals(spark, root)
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("zone_id", F.col("position").cast("int").alias("position"), "time", "total_load")
    )


ZONE_SERIES_PREVIEW_SQL = f"""
WITH {ZONE_TOTALS_CTE}
SELECT * FROM (
  SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY time) AS INTEGER) AS position, time, total_load
  FROM zone_totals) WHERE position <= 5
"""


def zone_time_series_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over each zone's feature rows."""
    feats = zone_forecast_features(spark, root).select("zone_id", "time")
    return S.time_series_folds(feats, "time", ZONE_KEYS, k).select(
        "zone_id", F.col("fold").cast("int").alias("fold"), "time", "role"
    )


ZONE_TIME_SERIES_FOLDS_SQL = f"""
WITH {ZONE_FEATURES_CTE},
p AS (
  SELECT zone_id, time, row_number() OVER (PARTITION BY zone_id ORDER BY time) - 1 AS pos,
    count(*) OVER (PARTITION BY zone_id) AS n FROM zone_features
),
q AS (SELECT *, n // 6 AS t FROM p WHERE n // 6 > 0),
f AS (SELECT q.*, fold FROM q, range(1, 6) r(fold))
SELECT zone_id, CAST(fold AS INTEGER) AS fold, time,
  CASE WHEN pos < n - (6 - fold) * t THEN 'train' ELSE 'test' END AS role
FROM f WHERE pos <= n - (5 - fold) * t - 1
"""


# ---------------------------------------------------------------- exploration

def zone_load_describe(spark: SparkSession, root: str) -> DataFrame:
    return E.describe(zone_totals(spark, root), "total_load", ZONE_KEYS)


ZONE_LOAD_DESCRIBE_SQL = f"""
WITH {ZONE_TOTALS_CTE}
SELECT zone_id, count(total_load) AS count, avg(total_load) AS mean,
  CASE WHEN count(*) > 1 THEN stddev_samp(total_load) END AS std, min(total_load) AS min,
  quantile_cont(total_load, 0.25) AS q25, quantile_cont(total_load, 0.5) AS q50,
  quantile_cont(total_load, 0.75) AS q75, max(total_load) AS max
FROM zone_totals GROUP BY zone_id
"""


def zone_load_by_month(spark: SparkSession, root: str) -> DataFrame:
    return E.mean_by(zone_totals(spark, root), "time", "total_load", "month", ZONE_KEYS)


ZONE_LOAD_BY_MONTH_SQL = f"""
WITH {ZONE_TOTALS_CTE}
SELECT zone_id, CAST(month(time) AS INTEGER) AS month, count(*) AS hours, avg(total_load) AS mean_load
FROM zone_totals GROUP BY ALL
"""


def zone_load_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return E.mean_by(zone_totals(spark, root), "time", "total_load", "hour", ZONE_KEYS)


ZONE_LOAD_BY_HOUR_SQL = f"""
WITH {ZONE_TOTALS_CTE}
SELECT zone_id, CAST(hour(time) AS INTEGER) AS hour, count(*) AS hours, avg(total_load) AS mean_load
FROM zone_totals GROUP BY ALL
"""


def zone_load_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    return E.mean_by(zone_totals(spark, root), "time", "total_load", "day_type", ZONE_KEYS)


ZONE_LOAD_BY_DAY_TYPE_SQL = f"""
WITH {ZONE_TOTALS_CTE}
SELECT zone_id, CASE WHEN isodow(time) <= 5 THEN 'workday' ELSE 'rest_day' END AS day_type,
  count(*) AS hours, avg(total_load) AS mean_load
FROM zone_totals GROUP BY ALL
"""


def zone_workday_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean load by day type and hour, and each cell's ratio to the zone mean."""
    totals = zone_totals(spark, root)
    cells = totals.groupBy("zone_id", day_type("time").alias("day_type"), hour_of("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("total_load").alias("_sum")
    )
    # The zone mean is derived from the cell sums (a window over at most 48
    # cells per zone), so the hourly rows are scanned only once.
    zone = Window.partitionBy("zone_id")
    zone_mean = F.sum("_sum").over(zone) / F.sum("hours").over(zone)
    return cells.select(
        "zone_id",
        "day_type",
        "hour",
        "hours",
        (F.col("_sum") / F.col("hours")).alias("mean_load"),
        F.when(zone_mean != 0, (F.col("_sum") / F.col("hours")) / zone_mean).alias("index"),
    )


ZONE_WORKDAY_HOUR_PROFILE_SQL = f"""
WITH {ZONE_TOTALS_CTE},
z AS (SELECT zone_id, avg(total_load) AS zmean FROM zone_totals GROUP BY zone_id),
c AS (
  SELECT zone_id, CASE WHEN isodow(time) <= 5 THEN 'workday' ELSE 'rest_day' END AS day_type,
    CAST(hour(time) AS INTEGER) AS hour, count(*) AS hours, avg(total_load) AS mean_load
  FROM zone_totals GROUP BY ALL
)
SELECT c.*, CASE WHEN zmean <> 0 THEN mean_load / zmean END AS index FROM c JOIN z USING (zone_id)
"""


def zone_load_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    return E.histogram(zone_totals(spark, root), "total_load", ZONE_KEYS, bins)


ZONE_LOAD_HISTOGRAM_SQL = f"""
WITH {ZONE_TOTALS_CTE},
b AS (
  SELECT zone_id,
    CASE WHEN min(total_load) = max(total_load) THEN min(total_load) - 0.5 ELSE min(total_load) END AS lo,
    CASE WHEN min(total_load) = max(total_load) THEN max(total_load) + 0.5 ELSE max(total_load) END AS hi
  FROM zone_totals GROUP BY zone_id
),
c AS (
  SELECT t.zone_id, CAST(least(floor((total_load - lo) / ((hi - lo) / 50)), 49) AS INTEGER) AS bin, count(*) AS rows
  FROM zone_totals t JOIN b USING (zone_id) GROUP BY ALL
)
SELECT b.zone_id, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 50) AS lower,
  lo + (g.bin + 1) * ((hi - lo) / 50) AS upper, coalesce(c.rows, 0) AS rows
FROM b CROSS JOIN range(0, 50) g(bin) LEFT JOIN c ON c.zone_id = b.zone_id AND c.bin = g.bin
"""

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def zone_load_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of zone load, rank error at most n/10000."""
    return E.quantiles_approx(zone_totals(spark, root), "total_load", QUANTILE_PROBS, ZONE_KEYS)


def explore_zone_series(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """The five exploratory views of each zone's load, written as one long table."""
    out_dir = work_dir(spark, "zone-views")
    write_table(zone_totals(spark, root), f"{out_dir}/totals")
    totals = spark.read.parquet(f"{out_dir}/totals")
    S.require_columns(totals, "time", "total_load")
    d = E.describe(totals, "total_load", ZONE_KEYS)
    stats = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    names = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    describe_view = d.select(
        "zone_id",
        F.lit("describe").alias("view"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("item"), F.col(s).cast("double").alias("value"))
                            for n, s in zip(names, stats)])).alias("_kv"),
    ).select("zone_id", "view", "_kv.item", "_kv.value")
    views = [describe_view]
    for by in ("month", "hour", "day_type"):
        m = E.mean_by(totals, "time", "total_load", by, ZONE_KEYS)
        views.append(m.select("zone_id", F.lit(by).alias("view"), F.col(by).cast("string").alias("item"),
                              F.col("mean_load").alias("value")))
    h = E.histogram(totals, "total_load", ZONE_KEYS, bins)
    views.append(h.select("zone_id", F.lit("histogram").alias("view"), F.col("bin").cast("string").alias("item"),
                          F.col("rows").cast("double").alias("value")))
    out = views[0]
    for v in views[1:]:
        out = out.unionByName(v)
    write_table(out, f"{out_dir}/views")
    return spark.read.parquet(f"{out_dir}/views")


EXPLORE_ZONE_SERIES_SQL = f"""
WITH {ZONE_TOTALS_CTE},
d AS ({ZONE_LOAD_DESCRIBE_SQL.replace(f"WITH {ZONE_TOTALS_CTE}", "")}),
h AS ({ZONE_LOAD_HISTOGRAM_SQL.replace(f"WITH {ZONE_TOTALS_CTE},", "WITH")})
SELECT zone_id, 'describe' AS view, item, value FROM (
  SELECT zone_id, unnest(['count','mean','std','min','25%','50%','75%','max']) AS item,
    unnest([CAST(count AS DOUBLE), mean, std, min, q25, q50, q75, max]) AS value FROM d)
UNION ALL SELECT zone_id, 'month', CAST(month(time) AS VARCHAR), avg(total_load) FROM zone_totals GROUP BY 1, 2, 3
UNION ALL SELECT zone_id, 'hour', CAST(hour(time) AS VARCHAR), avg(total_load) FROM zone_totals GROUP BY 1, 2, 3
UNION ALL SELECT zone_id, 'day_type', CASE WHEN isodow(time) <= 5 THEN 'workday' ELSE 'rest_day' END,
  avg(total_load) FROM zone_totals GROUP BY 1, 2, 3
UNION ALL SELECT zone_id, 'histogram', CAST(bin AS VARCHAR), CAST(rows AS DOUBLE) FROM h
"""


def naive_forecast_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the previous-hour and same-hour-yesterday forecasts per zone."""
    feats = zone_forecast_features(spark, root)
    stacked = feats.select(
        "zone_id",
        F.col("total_load").alias("y_true"),
        F.explode(F.array(
            F.struct(F.lit("lag_1").alias("forecast"), F.col("lag_1").alias("y_pred")),
            F.struct(F.lit("lag_24").alias("forecast"), F.col("lag_24").alias("y_pred")),
        )).alias("_f"),
    ).select("zone_id", "_f.forecast", "y_true", "_f.y_pred")
    return E.regression_metrics(stacked, "y_true", "y_pred", keys=["zone_id", "forecast"])


NAIVE_FORECAST_BASELINE_SQL = f"""
WITH {ZONE_FEATURES_CTE},
s AS (
  SELECT zone_id, 'lag_1' AS forecast, total_load AS y_true, lag_1 AS y_pred FROM zone_features
  UNION ALL SELECT zone_id, 'lag_24', total_load, lag_24 FROM zone_features
)
SELECT zone_id, forecast, {REGRESSION_METRICS_SELECT}
FROM s GROUP BY zone_id, forecast
"""


# ---------------------------------------------------------------- joins with the zone list

def _zones(spark: SparkSession, root: str) -> DataFrame:
    # The zone list is a dimension table with one row per load zone; it is
    # broadcast to avoid shuffling the hourly totals.
    from wattwise.operators.joins import broadcast_if_small

    return broadcast_if_small(read_table(spark, root, "zones"), max_rows=1_000_000)


def region_daily_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy, hour count and peak hourly load per region."""
    totals = zone_totals(spark, root)
    zones = _zones(spark, root).select("zone_id", "region")
    region_hour = (
        totals.join(zones, on="zone_id")
        .groupBy("region", "time")
        .agg(F.sum("total_load").alias("load"))
    )
    return (
        region_hour.groupBy("region", F.to_date("time").alias("day"))
        .agg(
            F.sum("load").alias("energy_kwh"),
            F.count(F.lit(1)).alias("hours"),
            # smallest (-load, time): the largest load, earliest hour on ties
            F.min(F.struct((-F.col("load")).alias("neg_load"), F.col("time"))).alias("_peak"),
        )
        .select("region", "day", "energy_kwh", "hours", (-F.col("_peak.neg_load")).alias("peak_load"),
                F.col("_peak.time").alias("peak_time"))
    )


REGION_DAILY_LOAD_SQL = f"""
WITH {ZONE_TOTALS_CTE},
rh AS (SELECT region, time, sum(total_load) AS load FROM zone_totals JOIN zones USING (zone_id) GROUP BY ALL)
SELECT region, CAST(time AS DATE) AS day, sum(load) AS energy_kwh, count(*) AS hours, max(load) AS peak_load,
  arg_min(time, (-load, time)) AS peak_time
FROM rh GROUP BY ALL
"""


def zone_capacity_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly peak and mean load of each zone and peak over rated capacity."""
    totals = zone_totals(spark, root)
    monthly = totals.groupBy("zone_id", F.trunc(F.to_date("time"), "month").alias("month_start")).agg(
        F.max("total_load").alias("peak_load"), F.avg("total_load").alias("mean_load")
    )
    zones = _zones(spark, root).select("zone_id", "zone_code", "region", "capacity_kw")
    return monthly.join(zones, on="zone_id").select(
        "zone_id", "month_start", "zone_code", "region", "peak_load", "mean_load",
        F.when(F.col("capacity_kw") != 0, F.col("peak_load") / F.col("capacity_kw")).alias("utilisation"),
    )


ZONE_CAPACITY_UTILISATION_SQL = f"""
WITH {ZONE_TOTALS_CTE},
m AS (SELECT zone_id, CAST(date_trunc('month', time) AS DATE) AS month_start, max(total_load) AS peak_load,
  avg(total_load) AS mean_load FROM zone_totals GROUP BY ALL)
SELECT m.zone_id, month_start, zone_code, region, peak_load, mean_load,
  CASE WHEN capacity_kw <> 0 THEN peak_load / capacity_kw END AS utilisation
FROM m JOIN zones USING (zone_id)
"""
