"""Jobs over all readings spread them over more tasks as the table grows, with the same results."""

import pytest

from wattwise.operators import readings as R
from wattwise.plans import meters as M


@pytest.fixture
def root(spark, tmp_path):
    # made-up readings: 3 meters, 100 hours each; every tenth hour is corrected, every twentieth row is repeated
    rows = spark.sql("""
        WITH r AS (SELECT id, id % 3 AS meter_id, id DIV 3 AS hour FROM range(300)),
        c AS (SELECT *, 1.5D AS power_load FROM r UNION ALL SELECT id + 1000, meter_id, hour, 2.5D FROM r WHERE hour % 10 = 0),
        t AS (SELECT *, timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, CAST(hour AS INT)) AS time FROM c)
        SELECT id AS reading_id, meter_id, 7L AS zone_id, date_format(time, 'yyyy-MM-dd HH:mm:ss') AS reading_time, power_load,
          CAST(NULL AS STRING) AS status, time + make_dt_interval(0, CAST(id DIV 1000 AS INT)) AS received_at FROM t""")
    rows.unionByName(rows.where("reading_id % 20 = 0")).write.parquet(f"{tmp_path}/meter_readings.parquet")
    return str(tmp_path)


def spread(df, tasks):
    return f", {tasks}), REPARTITION_BY_NUM" in df._jdf.queryExecution().toString()


def test_quality_report(spark, root, monkeypatch):
    monkeypatch.setattr(R, "READINGS_PER_TASK", 30)
    report = M.meter_quality_report(spark, root)
    assert spread(report, R.tasks_for(M.meter_readings(spark, root))) and R.tasks_for(M.meter_readings(spark, root)) > 10
    assert [(r.meter_id, r.readings, r.valid_hours, r.missing_hours) for r in report.orderBy("meter_id").collect()] == [(m, 110, 100, 0) for m in range(3)]
    assert sum(r.repeated_rows for r in report.collect()) == 15 + sum((1000 + i) % 20 == 0 for i in range(300) if i // 3 % 10 == 0)


def test_conflicting_readings(spark, root, monkeypatch):
    monkeypatch.setattr(R, "READINGS_PER_TASK", 30)
    found = M.conflicting_readings(spark, root)
    assert spread(found, R.tasks_for(M.meter_readings(spark, root)))
    rows = found.collect()
    assert len(rows) == 30
    assert {(r.n_values, r.n_readings, r.min_load, r.max_load, r.latest_load) for r in rows} == {(2, 2, 1.5, 2.5, 2.5)}
