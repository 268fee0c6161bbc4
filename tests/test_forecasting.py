"""Zone forecasters: folds, ties, stored models, backtests and streams.  All readings here are made up."""

import tempfile
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattwise.plans import forecasting as FC
from wattwise.plans import streams
from wattwise.plans.zones import future_features, zone_totals
from wattwise.sources.tables import METER_READINGS_SCHEMA

CUTOFF = "2024-01-15 00:00:00"


def readings(spark, first, last, correction=0.0):
    """Hourly loads of one meter in each of two zones."""
    rows = []
    for zone in (1, 2):
        for h in range(first, last):
            at = datetime(2024, 1, 1) + timedelta(hours=h)
            load = zone * (5 + np.sin(h / 24 * 2 * np.pi) + h % 7 / 10) + correction
            rows.append((zone * 10_000 + h + int(correction * 1000), zone, zone, at.strftime("%Y-%m-%d %H:%M:%S"), float(load), None, at + timedelta(hours=1 + 48 * bool(correction))))
    return spark.createDataFrame(rows, METER_READINGS_SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="forecasting-")
    readings(spark, 0, 400).write.parquet(f"{folder}/meter_readings.parquet/a")
    readings(spark, 330, 440, correction=0.5).write.parquet(f"{folder}/meter_readings.parquet/b")
    return folder


@pytest.fixture(scope="module")
def whole(spark, root):
    """The same readings as one table."""
    folder = tempfile.mkdtemp(prefix="forecasting-")
    spark.read.schema(METER_READINGS_SCHEMA).parquet(f"{root}/meter_readings.parquet/*").write.parquet(f"{folder}/meter_readings.parquet")
    return folder


def test_ties_go_to_the_listed_order(spark):
    """Rate slowest, then depth, rounds and subsample: the first of equal settings wins, even between others."""
    order = FC.grid_order()
    assert order[:3] == [(0.01, 3, 50, 0.8), (0.01, 3, 50, 1.0), (0.01, 3, 100, 0.8)] and order[8][1] == 5 and order[24][0] == 0.1
    tied = {(0.1, 5, 200, 1.0), (0.1, 7, 50, 0.8), (0.2, 3, 50, 0.8)}
    rows = [(1, r, d, n, s, fold, 1.0 if (r, d, n, s) in tied else 2.0) for r, d, n, s in order for fold in (1, 2)]
    best = FC.choose_best(spark.createDataFrame(rows, "zone_id long, learning_rate double, max_depth int, n_estimators int, subsample double, fold int, rmse double")).first()
    assert (best.learning_rate, best.max_depth, best.n_estimators, best.subsample, best.cv_rmse) == (0.1, 5, 200, 1.0, 1.0)


def test_folds_test_later_rows_only(spark, whole):
    rows = FC.ZoneRows(FC.training_rows(spark, whole, None))
    n = {r.zone_id: r.n for r in rows.folds.groupBy("zone_id").agg(F.sum("n").alias("n")).collect()}
    for r in rows.folds.collect():
        assert r.n == (n[r.zone_id] // 6 if r.fold else n[r.zone_id] - 5 * (n[r.zone_id] // 6))
    first = {(r.series, r.held): r.start[0] for r in rows.first_predictions([1, 5]).collect()}
    loads = FC.training_rows(spark, whole, None).where("zone_id = 1").orderBy("time").toPandas()["total_load"]
    t = len(loads) // 6
    assert np.isclose(first[1, 1], loads[: len(loads) - 5 * t].mean()) and np.isclose(first[1, 5], loads[: len(loads) - t].mean())


def test_fixed_fit_and_stored_models(spark, whole):
    for r in FC.zone_load_regressor_fit(spark, whole).collect():
        assert r.rows == 392 and r.train_rmse < r.baseline_rmse / 5
    both = FC.model_save_load_roundtrip(spark, whole, CUTOFF).collect()
    assert len(both) == 2 * (440 - 14 * 24) and all(r.y_pred_saved == r.y_pred_loaded for r in both)


def test_tuned_models_backtest_and_stream(spark, root, whole, monkeypatch):
    for name, values in {"GRID_RATES": (0.1,), "GRID_DEPTH": (3,), "GRID_ROUNDS": (10, 20), "GRID_SUBSAMPLE": (0.8, 1.0)}.items():
        monkeypatch.setattr(FC, name, values)
    chosen = FC.train_zone_forecaster(spark, whole, CUTOFF).collect()
    assert {(r.zone_id, r.rows) for r in chosen} == {(1, 14 * 24 - 48), (2, 14 * 24 - 48)} and all(r.n_estimators == 20 for r in chosen)
    paths = FC.trained_forecasters(spark, whole, CUTOFF)
    ranks = FC.forecaster_feature_importance(spark, whole, cutoff=CUTOFF).toPandas()
    assert np.allclose(ranks.groupby("zone_id")["importance"].sum(), 1) and (ranks.sort_values("rank").groupby("zone_id")["importance"].diff().dropna() <= 0).all()
    tested = FC.backtest(spark, whole, paths["models"], tempfile.mkdtemp(prefix="backtest-") + "/out", CUTOFF)
    want = {(r.zone_id, r.time): (r.y_true, r.y_pred) for r in spark.read.parquet(tested["predictions"]).collect()}
    assert set(want) == {(r.zone_id, r.time) for r in future_features(zone_totals(spark, whole), CUTOFF).collect()}
    for r in spark.read.parquet(tested["metrics"]).collect():
        y, p = np.array([v for (zone, _), v in want.items() if zone == r.zone_id]).T
        assert np.allclose([r.mae, r.rmse, r.mape, r.r2], [abs(y - p).mean(), ((y - p) ** 2).mean() ** 0.5, 100 * abs((y - p) / y).mean(), 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()])
    # a stream that stops after the first file resumes with the second one
    models, out = spark.read.parquet(paths["models"]), tempfile.mkdtemp(prefix="stream-")
    source = tempfile.mkdtemp(prefix="source-")
    spark.read.schema(METER_READINGS_SCHEMA).parquet(f"{root}/meter_readings.parquet/a").write.parquet(f"{source}/a")
    first = streams.score_stream(spark, f"{source}/*/*.parquet", models, out, CUTOFF).count()
    spark.read.schema(METER_READINGS_SCHEMA).parquet(f"{root}/meter_readings.parquet/b").write.parquet(f"{source}/b")
    found = {(r.zone_id, r.time): (r.y_true, r.y_pred) for r in streams.score_stream(spark, f"{source}/*/*.parquet", models, out, CUTOFF).collect()}
    assert 0 < first < len(found) and found.keys() == want.keys()
    assert np.allclose([found[k] for k in want], list(want.values()))
