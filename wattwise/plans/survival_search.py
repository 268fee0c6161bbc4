"""Tuned trees and forests for passenger survival."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators import metrics as MET
from wattwise.operators import search as SE
from wattwise.operators import split as SP
from wattwise.operators import transform as TR
from wattwise.operators.tree_search import FOREST_ALPHAS, FOREST_SIZES, TREE_ALPHAS, TreeModels
from wattwise.plans.tabular import PASSENGER_FEATURES, passenger_features, passengers
from wattwise.session import checkpoint_dir, ship_package, work_dir
from wattwise.sources import write_table

LABEL = "survived"


def _tuned(spark: SparkSession, root: str, name: str, models: Callable[[TR.StandardizerModel], TreeModels], test_fraction: float,
           folds: int, seed: int) -> DataFrame:
    """Search all settings, refit the best on all training rows and score the test rows with the saved model.

    Writes the search's scores, the model, accuracy, binary precision, recall
    and F1, the confusion matrix and the test AUC.
    """
    checkpoint_dir(spark)
    ship_package(spark)
    out = work_dir(spark, name)
    df = SP.stratified_split(passengers(spark, root), LABEL, ["passenger_id"], test_fraction, seed).checkpoint()
    train_raw = df.where(F.col("split") == "train")
    prepared = lambda rows: passenger_features(rows, fit_rows=train_raw).select("passenger_id", *PASSENGER_FEATURES, LABEL)
    train = prepared(train_raw)
    scaler = TR.Standardizer(PASSENGER_FEATURES).fit(train)
    train = SP.stratified_folds(scaler.transform(train), LABEL, ["passenger_id"], folds, seed).checkpoint()
    kind, setting, _ = SE.choose([models(scaler)], train, f"{out}/search")
    kind.save(train, setting, f"{out}/model")
    scored = kind.score(prepared(df.where(F.col("split") == "test")), f"{out}/model")
    write_table(scored.select("passenger_id", LABEL, (F.col("probability") > 0.5).cast("int").alias("predicted"), "probability"), f"{out}/predictions")
    result = spark.read.parquet(f"{out}/predictions")
    g = result.withColumn("_g", F.lit(1))
    write_table(MET.accuracy(g, ["_g"], LABEL, "predicted"), f"{out}/accuracy")
    write_table(MET.binary_prf(g, ["_g"], F.lit(1), LABEL, "predicted"), f"{out}/binary_prf")
    write_table(MET.confusion_matrix(g, ["_g"], LABEL, "predicted"), f"{out}/confusion_matrix")
    write_table(MET.roc_auc(g.withColumn("_pos", F.col(LABEL) == 1), ["_g"], "probability", "_pos"), f"{out}/test_auc")
    return result


def survival_tree_classifier(spark: SparkSession, root: str, test_fraction: float = 0.3, folds: int = 5,
                             seed: int = 42) -> DataFrame:
    """Survival of the test passengers by the best of 360 pruned decision trees."""
    models = lambda scaler: TreeModels("tree", PASSENGER_FEATURES, LABEL, scaler, TREE_ALPHAS, folds=folds, seed=seed)
    return _tuned(spark, root, "survival-tree", models, test_fraction, folds, seed)


def survival_forest_classifier(spark: SparkSession, root: str, test_fraction: float = 0.3, folds: int = 5,
                               seed: int = 42) -> DataFrame:
    """Survival of the test passengers by the best of 1,728 random forests."""
    # a forest looks at floor(sqrt(3)) = 1 random feature per split
    models = lambda scaler: TreeModels("forest", PASSENGER_FEATURES, LABEL, scaler, FOREST_ALPHAS, FOREST_SIZES, candidates=1, folds=folds, seed=seed)
    return _tuned(spark, root, "survival-forest", models, test_fraction, folds, seed)
