"""Searches break ties by their own order, however the folds' scores arrive."""

from itertools import permutations

from pyspark.sql import functions as F

from wattwise.operators.metrics import fold_mean
from wattwise.plans.forecasting import choose_best, grid_order


def test_equal_folds_give_equal_means(spark):
    scores = [0.1, 0.7, 0.3, 0.2, 0.6]
    rows = [(n, x) for n, order in enumerate(permutations(scores)) for x in order]
    means = spark.createDataFrame(rows, "setting int, score double").groupBy("setting").agg(fold_mean("score").alias("m"))
    assert means.agg(F.count_distinct("m")).first()[0] == 1
    assert means.first().m == sum(sorted(scores)) / 5


def test_tied_settings_choose_the_first(spark):
    scores = [0.1, 0.7, 0.3, 0.2, 0.6]
    grid = list(grid_order())
    rows = [(1, rounds, rate, depth, part, fold, scores[(fold + k) % 5]) for k, (rate, depth, rounds, part) in enumerate(grid) for fold in range(5)]
    df = spark.createDataFrame(rows, "zone_id long, n_estimators int, learning_rate double, max_depth int, subsample double, fold int, rmse double")
    best = choose_best(df).first()
    assert (best.learning_rate, best.max_depth, best.n_estimators, best.subsample) == grid[0]
