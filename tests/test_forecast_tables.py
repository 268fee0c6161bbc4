"""Completed series, published forecasts and scored incomplete samples."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattwise.plans import error_bands as EB
from wattwise.plans import meter_series as MS
from wattwise.plans import publishing as PB
from wattwise.plans import suspects as SU
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tables_match_reference_sql(spark, sf_small, odd_root, which):
    root = sf_small if which == "sf" else odd_root
    assert_same(MS.complete_meter_series(spark, root), root, MS.COMPLETE_METER_SERIES_SQL)
    assert_same(PB.publish_best_forecasts(spark, root), root, PB.PUBLISH_BEST_FORECASTS_SQL)
    assert_same(SU.suspect_meter_hours(spark, root), root, SU.SUSPECT_METER_HOURS_SQL)
    assert_same(EB.forecast_error_bands(spark, root), root, EB.FORECAST_ERROR_BANDS_SQL)


def test_completing_twice_changes_nothing(spark):
    """A made-up series with a gap of three hours and one of a day."""
    rows = spark.sql("""select 1L meter_id, timestamp_ntz'2024-03-30 22:00' + make_dt_interval(0, h) time, 5L zone_id, v power_load
                        from values (0, 1.0D), (4, 9.0D), (5, 2.0D), (29, 2.5D) as t(h, v)""")
    once = MS.completed(rows).collect()
    assert [(r.power_load, r.estimated) for r in sorted(once, key=lambda r: r.time)[:6]] == [(1, False), (3, True), (5, True), (7, True), (9, False), (2, False)]
    assert len(once) == 30
    twice = MS.completed(spark.createDataFrame(once).drop("estimated").withColumn("time", F.col("time").cast("timestamp_ntz"))).collect()
    assert sorted(r[:4] for r in twice) == sorted(r[:4] for r in once) and not any(r.estimated for r in twice)


def test_later_loads_leave_the_choice_alone(spark):
    """Made-up errors: the run that is best so far changes only after its bad month."""
    errors = spark.createDataFrame([(1, m, r, float(e), 1) for m, r, e in [(1, "a", 1), (1, "b", 4), (2, "a", 100), (2, "b", 4)]],
                                   "zone_id int, month int, run_id string, squares double, pairs int")
    months = spark.createDataFrame([(1, m) for m in (1, 2, 3)], "zone_id int, month int")
    found = {(r.month, r.run_id): r.rmse for r in PB.runs_so_far(errors, months).collect()}
    assert found == {(2, "a"): 1.0, (2, "b"): 2.0, (3, "a"): np.sqrt(50.5), (3, "b"): 2.0}


def test_a_late_forecast_does_not_count_itself():
    """Made-up errors of one run on one meter: the last forecast was issued after its own hour."""
    hours = pd.date_range("2024-01-01", periods=30, freq="h")
    rows = pd.DataFrame({"run_id": "r", "meter_id": 1, "time": hours, "forecast_id": range(30), "y_pred": 0.0, "actual": 0.0,
                         "issued_at": hours[0], "error": np.arange(30.0)[::-1]})
    rows.loc[29, "issued_at"] = hours[29] + pd.Timedelta(hours=5)
    rows.loc[20, "issued_at"] = hours[10]
    found = EB._bands(rows).set_index("forecast_id")
    assert found.loc[0, "earlier_errors"] == 0 and np.isnan(found.loc[0, "margin"])
    # hours 0 to 9 have the errors 29 to 20, and the tenth smallest of them is the largest
    assert tuple(found.loc[20, ["earlier_errors", "margin"]]) == (10, 29.0)
    # without its own error of 0 the others are 1 to 29, of which the 27th counts
    assert tuple(found.loc[29, ["earlier_errors", "margin"]]) == (29, 27.0)
