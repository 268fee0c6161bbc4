import pytest

from wattwise.plans import meters as M
from wattwise.plans import zones as Z
from tests.compare import assert_same

CASES = [
    (M.reading_time_parse, M.READING_TIME_PARSE_SQL),
    (M.ingest_meter_readings, M.INGEST_METER_READINGS_SQL),
    (M.calendar_features, M.CALENDAR_FEATURES_SQL),
    (M.conflicting_readings, M.CONFLICTING_READINGS_SQL),
    (M.late_readings, M.LATE_READINGS_SQL),
    (M.meter_quality_report, M.METER_QUALITY_REPORT_SQL),
    (M.reading_gaps, M.READING_GAPS_SQL),
    (M.meter_lag_features, M.METER_LAG_FEATURES_SQL),
    (M.meter_rolling_mean, M.METER_ROLLING_MEAN_SQL),
    (M.meter_rolling_std, M.METER_ROLLING_STD_SQL),
    (M.meter_forecast_features, M.METER_FORECAST_FEATURES_SQL),
    (M.forecast_actual_pairs, M.FORECAST_ACTUAL_PAIRS_SQL),
    (M.forecast_error_metrics, M.FORECAST_ERROR_METRICS_SQL),
    (Z.zone_hourly_totals, Z.ZONE_HOURLY_TOTALS_SQL),
    (Z.zone_forecast_features, Z.ZONE_FORECAST_FEATURES_SQL),
    (Z.zone_future_features, Z.ZONE_FUTURE_FEATURES_SQL),
    (Z.zone_series_preview, Z.ZONE_SERIES_PREVIEW_SQL),
    (Z.zone_time_series_folds, Z.ZONE_TIME_SERIES_FOLDS_SQL),
    (Z.zone_load_describe, Z.ZONE_LOAD_DESCRIBE_SQL),
    (Z.zone_load_by_month, Z.ZONE_LOAD_BY_MONTH_SQL),
    (Z.zone_load_by_hour, Z.ZONE_LOAD_BY_HOUR_SQL),
    (Z.zone_load_by_day_type, Z.ZONE_LOAD_BY_DAY_TYPE_SQL),
    (Z.zone_workday_hour_profile, Z.ZONE_WORKDAY_HOUR_PROFILE_SQL),
    (Z.zone_load_histogram, Z.ZONE_LOAD_HISTOGRAM_SQL),
    (Z.explore_zone_series, Z.EXPLORE_ZONE_SERIES_SQL),
    (Z.naive_forecast_baseline, Z.NAIVE_FORECAST_BASELINE_SQL),
    (Z.region_daily_load, Z.REGION_DAILY_LOAD_SQL),
    (Z.zone_capacity_utilisation, Z.ZONE_CAPACITY_UTILISATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_small, odd_root, fn, sql, which):
    root = sf_small if which == "sf" else odd_root
    assert_same(fn(spark, root), root, sql)


def test_quantiles_within_rank_error(spark, odd_root):
    import math

    from tests.compare import duck

    got = Z.zone_load_quantiles_approx(spark, odd_root).toPandas()
    totals = duck(odd_root, Z.ZONE_HOURLY_TOTALS_SQL)
    for zone, g in got.groupby("zone_id"):
        vals = sorted(totals[totals.zone_id == zone].total_load)
        n = len(vals)
        for _, r in g.iterrows():
            target = math.ceil(r.q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
        assert list(g.sort_values("q").value) == sorted(g.value)


def test_meter_counts_within_five_percent(spark, odd_root):
    from tests.compare import duck

    got = M.meter_count_approx(spark, odd_root).toPandas().set_index("zone_id")
    exact = duck(odd_root, """
        SELECT zone_id, count(DISTINCT meter_id) AS m,
          count(DISTINCT (meter_id, coalesce(reading_time, chr(0)))) AS mh
        FROM meter_readings GROUP BY zone_id""").set_index("zone_id")
    for zone, r in exact.iterrows():
        assert abs(got.loc[zone, "meters_approx"] - r.m) <= 0.05 * r.m
        assert abs(got.loc[zone, "meter_hours_approx"] - r.mh) <= 0.05 * r.mh
