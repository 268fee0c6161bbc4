"""Reference SQL (DuckDB dialect) shared by the meter-reading queries.

Each query's own reference SQL lives beside it and is built from these
common table expressions, over a view named ``meter_readings``.
"""

# Valid readings: trimmed time text in one of the two accepted forms, and a
# load that is neither null nor NaN.
PARSED_READINGS_CTE = r"""
parsed AS (
  SELECT *,
    coalesce(
      CASE WHEN regexp_full_match(regexp_replace(reading_time, '^\s+|\s+$', '', 'g'), '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}')
           THEN try_strptime(regexp_replace(reading_time, '^\s+|\s+$', '', 'g'), '%Y/%m/%d %H:%M') END,
      CASE WHEN regexp_full_match(regexp_replace(reading_time, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           THEN try_strptime(regexp_replace(reading_time, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END
    ) AS time
  FROM meter_readings
),
valid AS (
  SELECT * FROM parsed WHERE time IS NOT NULL AND power_load IS NOT NULL AND NOT isnan(power_load)
)"""

# One current value per meter and hour: the latest arrival, ties by the
# larger reading id.
CURRENT_READINGS_CTE = PARSED_READINGS_CTE + r""",
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, time ORDER BY received_at DESC, reading_id DESC) AS _rn
    FROM valid) WHERE _rn = 1
)"""

# Sum of current meter values per zone and hour.
ZONE_TOTALS_CTE = CURRENT_READINGS_CTE + r""",
zone_totals AS (
  SELECT zone_id, time, sum(power_load) AS total_load, count(*) AS meters FROM current GROUP BY zone_id, time
)"""

# The ten forecasting features on each zone's series, warm-up rows dropped.
ZONE_FEATURES_CTE = ZONE_TOTALS_CTE + r""",
zone_feat_all AS (
  SELECT zone_id, time, total_load,
    CAST(hour(time) AS INTEGER) AS hour, CAST(month(time) AS INTEGER) AS month,
    CASE WHEN isodow(time) <= 5 THEN 1 ELSE 0 END AS is_workday,
    sin(2 * pi() * hour(time) / 24) AS hour_sin, cos(2 * pi() * hour(time) / 24) AS hour_cos,
    lag(total_load, 1) OVER w AS lag_1, lag(total_load, 24) OVER w AS lag_24, lag(total_load, 48) OVER w AS lag_48,
    CASE WHEN count(total_load) OVER w24 = 24 THEN avg(total_load) OVER w24 END AS rolling_mean_24,
    CASE WHEN count(total_load) OVER w24 = 24 THEN stddev_samp(total_load) OVER w24 END AS rolling_std_24
  FROM zone_totals
  WINDOW w AS (PARTITION BY zone_id ORDER BY time),
         w24 AS (PARTITION BY zone_id ORDER BY time ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
),
zone_features AS (
  SELECT * FROM zone_feat_all WHERE lag_48 IS NOT NULL AND rolling_mean_24 IS NOT NULL AND rolling_std_24 IS NOT NULL
)"""

# Distinct valid (meter, time, load) rows: the cleaned meter series.
CLEAN_SERIES_CTE = PARSED_READINGS_CTE + r""",
clean AS (SELECT DISTINCT meter_id, time, power_load FROM valid)"""
