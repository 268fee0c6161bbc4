"""Per-zone load forecasters: fit, tune over expanding time folds, store,
score (one-step backtest) and explain.

All zones' models boost together (see ``wattwise.operators.boosting``), each
on the hours of its zone.  They are stored as a table of tree nodes with
thresholds, so that scoring needs no training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.operators import boosting as B
from wattwise.operators.explore import regression_metrics
from wattwise.operators.joins import broadcast_if_small
from wattwise.operators.metrics import fold_mean
from wattwise.operators.series import FEATURES, require_columns
from wattwise.plans.zones import DEFAULT_CUTOFF, future_features, zone_features, zone_totals
from wattwise.session import checkpoint_dir, ship_package, work_dir
from wattwise.sources import write_table

TARGET = "total_load"
RULE = B.NewtonSquared()
BINS = 32
FOLDS = 5
# The search grid in its listed order: the rate varies slowest, the subsample fastest.  The first setting wins ties.
GRID_RATES = (0.01, 0.1, 0.2)
GRID_DEPTH = (3, 5, 7)
GRID_ROUNDS = (50, 100, 150, 200)
GRID_SUBSAMPLE = (0.8, 1.0)
FIXED = {"learning_rate": 0.1, "max_depth": 5, "n_estimators": 100, "subsample": 1.0}
SETTING = list(FIXED)
#: Tables with a few rows per zone up to this many rows are broadcast.
SMALL = 100_000


def grid_order() -> list[tuple]:
    """(rate, depth, rounds, subsample) of every candidate in its listed order."""
    return list(product(GRID_RATES, GRID_DEPTH, GRID_ROUNDS, GRID_SUBSAMPLE))


def training_rows(spark: SparkSession, root: str, cutoff: str | None = DEFAULT_CUTOFF) -> DataFrame:
    ship_package(spark)
    feats = zone_features(zone_totals(spark, root))
    if cutoff is not None:
        feats = feats.where(F.col("time") < F.lit(cutoff).cast("timestamp_ntz"))
    return feats.select("zone_id", "time", TARGET, *FEATURES)


# ---------------------------------------------------------------- fitting

class ZoneRows:
    """Training rows packed by zone, with the features cut at each zone's own quantiles.

    ``fold`` 0 is the earliest part of a zone's rows; each of the others is tested by models of all earlier rows.
    """

    def __init__(self, train: DataFrame):
        require_columns(train, "zone_id", "time", TARGET)
        ordered, zone = Window.partitionBy("zone_id").orderBy("time"), Window.partitionBy("zone_id")
        n, position = F.count("*").over(zone), F.row_number().over(ordered) - 1
        part = F.floor(n / (FOLDS + 1))
        fold = F.when((part > 0) & (position >= n - FOLDS * part), 1 + F.floor((position - n + FOLDS * part) / part)).otherwise(0)
        rows = train.withColumn("fold", fold.cast("int")).checkpoint()
        probs = F.array(*[F.lit(k / BINS) for k in range(1, BINS)])
        edges = rows.groupBy("zone_id").agg(*[F.array_distinct(F.percentile_approx(F.col(c).cast("double"), probs)).alias(f"e_{c}") for c in FEATURES])
        self.edges = edges.checkpoint()

        def bin_of(c: str) -> Column:
            return F.size(F.filter(f"e_{c}", lambda e: e < F.col(c)))

        binned = rows.join(broadcast_if_small(self.edges, SMALL), "zone_id").select(
            F.col("zone_id").alias("series"), F.xxhash64("time").alias("id"), "fold", F.col(TARGET).alias("y"), F.array(*map(bin_of, FEATURES)).alias("bins"))
        self.folds = rows.groupBy("zone_id", "fold").agg(F.sum(TARGET).alias("sum"), F.count("*").alias("n")).checkpoint()
        longest = self.folds.groupBy("zone_id").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0
        self.blocks = B.pack(binned, longest).checkpoint()

    def first_predictions(self, held: Sequence[int]) -> DataFrame:
        """The mean target of the rows that each model learns from, by zone and held-out fold."""
        each = self.folds.select("*", F.explode(F.array(*map(F.lit, held))).alias("held")).where("fold < held")
        return each.groupBy(F.col("zone_id").alias("series"), "held").agg(F.array(F.sum("sum") / F.sum("n")).alias("start"))

    def boosting(self, settings: DataFrame, held: Sequence[int], keep_trees: bool = True) -> B.Boosting:
        """One model per zone, setting (``series``, ``model``, ``learning_rate``, ``max_depth``, ``subsample``) and held-out fold."""
        models = settings.join(self.first_predictions(held), "series").withColumn("model", F.col("model") * (FOLDS + 1) + F.col("held") % B.ALL_ROWS)
        models = models.withColumnsRenamed({"learning_rate": "rate", "max_depth": "depth"}).withColumn("expanding", F.lit(True))
        units = self.blocks.join(broadcast_if_small(models, SMALL), "series")
        return B.Boosting(B.spread_units(units, units.count()), RULE, len(FEATURES), BINS, keep_trees)

    def fitted(self, chosen: DataFrame) -> tuple[DataFrame, B.Boosting]:
        """Fit each zone's chosen setting (``zone_id`` and ``SETTING``) to all its rows; returns the node table."""
        settings = chosen.select(F.col("zone_id").alias("series"), F.lit(0).alias("model"), *SETTING)
        most = settings.agg(F.max("n_estimators")).first()[0] or 0
        run = self.boosting(settings, [B.ALL_ROWS])
        trees = run.advance(most).withColumnRenamed("series", "zone_id").drop("model")
        start = self.first_predictions([B.ALL_ROWS]).select(F.col("series").alias("zone_id"), F.col("start")[0].alias("base_score"))
        trees = trees.join(broadcast_if_small(chosen.select("zone_id", *SETTING).join(start, "zone_id"), SMALL), "zone_id").where("round < n_estimators")
        trees = trees.join(broadcast_if_small(self.edges, SMALL), "zone_id")
        edges = F.get(F.array(*(f"e_{c}" for c in FEATURES)), F.col("feature"))
        threshold = F.when(F.col("feature") >= 0, F.get(edges, F.col("cut")))
        return trees.select("zone_id", *SETTING, "base_score", "round", "tree", "node", "feature", threshold.alias("threshold"), "gain", "value"), run


def with_setting(rows: DataFrame, setting: dict = FIXED) -> DataFrame:
    """The same setting for every zone of some rows."""
    return rows.select("zone_id").distinct().select("zone_id", *(F.lit(v).alias(k) for k, v in setting.items()))


def score_with_models(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Predict each row with its zone's model: ``zone_id``, ``time``, ``y_true`` and ``y_pred``.  Rows of zones without a model are dropped."""

    def score(pdf: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        out = pdf[["zone_id", "time", "y_true"]]
        if pdf.empty or trees.empty:
            return out.head(0).assign(y_pred=pd.Series([], dtype=float))
        model = B.Ensemble(trees.assign(cut=trees["threshold"]), RULE, [trees["base_score"].iloc[0]])
        return out.assign(y_pred=model.predict(pdf[list(FEATURES)].to_numpy(float).T)[0])

    rows = rows.select("zone_id", "time", F.col(TARGET).alias("y_true"), *FEATURES)
    return rows.groupBy("zone_id").cogroup(nodes.groupBy("zone_id")).applyInPandas(score, "zone_id long, time timestamp_ntz, y_true double, y_pred double")


def zone_load_regressor_fit(spark: SparkSession, root: str) -> DataFrame:
    """In-sample error of a fixed-parameter ensemble per zone vs a constant model."""
    checkpoint_dir(spark)
    rows = ZoneRows(training_rows(spark, root, cutoff=None))
    _, run = rows.fitted(with_setting(rows.folds))
    return run.predictions(held_out=False).groupBy(F.col("series").alias("zone_id")).agg(
        F.count("*").alias("rows"), F.sqrt(F.avg((F.col("y") - F.col("prediction")[0]) ** 2)).alias("train_rmse"), F.stddev_pop("y").alias("baseline_rmse"))


# ---------------------------------------------------------------- tuning

def fold_scores(rows: ZoneRows, out: str) -> DataFrame:
    """RMSE of every candidate on every expanding fold of every zone, written below ``out``.

    Smaller round counts are steps of the same ensembles.
    """
    spark = rows.blocks.sparkSession
    fits = list(product(GRID_RATES, GRID_DEPTH, GRID_SUBSAMPLE))
    each = F.explode(F.array(*(F.struct(F.lit(k).alias("model"), F.lit(r).alias("learning_rate"), F.lit(d).alias("max_depth"), F.lit(s).alias("subsample"))
                               for k, (r, d, s) in enumerate(fits)))).alias("m")
    settings = rows.folds.select(F.col("zone_id").alias("series")).distinct().select("series", each).select("series", "m.*")
    search = rows.boosting(settings, range(1, FOLDS + 1), keep_trees=False)
    names = F.array(*(F.struct(F.lit(r).alias("learning_rate"), F.lit(d).alias("max_depth"), F.lit(s).alias("subsample")) for r, d, s in fits))
    for rounds in GRID_ROUNDS:
        search.advance(rounds)
        rmse = search.predictions().groupBy("series", "model").agg(F.sqrt(F.avg((F.col("y") - F.col("prediction")[0]) ** 2)).alias("rmse"))
        setting = F.get(names, F.floor(F.col("model") / (FOLDS + 1)).cast("int")).alias("s")
        scored = rmse.select(F.col("series").alias("zone_id"), setting, (F.col("model") % (FOLDS + 1)).alias("fold"), "rmse")
        write_table(scored.select("zone_id", "s.*", F.lit(rounds).alias("n_estimators"), "fold", "rmse"), f"{out}/rounds={rounds}")
    return spark.read.parquet(*(f"{out}/rounds={rounds}" for rounds in GRID_ROUNDS))


def choose_best(scores: DataFrame) -> DataFrame:
    """Lowest mean fold RMSE per zone; the earlier grid entry wins ties."""
    listed = scores.sparkSession.createDataFrame([(*s, i) for i, s in enumerate(grid_order())],
                                                 "learning_rate double, max_depth int, n_estimators int, subsample double, place int")
    means = scores.groupBy("zone_id", *SETTING).agg(fold_mean("rmse").alias("cv_rmse")).join(F.broadcast(listed), SETTING)
    best = F.min(F.struct("cv_rmse", "place", *SETTING)).alias("b")
    return means.groupBy("zone_id").agg(best).select("zone_id", *(f"b.{c}" for c in SETTING), "b.cv_rmse")


def importances(nodes: DataFrame, k: int = 10) -> DataFrame:
    """Mean split gain per feature, normalised to sum to 1 per zone, top ``k``."""
    names = F.array(*[F.lit(f) for f in FEATURES])
    splits = nodes.where(F.col("feature") >= 0).groupBy("zone_id", "feature").agg(F.avg("gain").alias("g"))
    all_feats = nodes.select("zone_id").distinct().select(
        "zone_id", F.posexplode(names).alias("feature", "name"))
    full = all_feats.join(splits, on=["zone_id", "feature"], how="left").fillna(0.0, subset=["g"])
    w = Window.partitionBy("zone_id")
    total = F.sum("g").over(w)
    ranked = full.select("zone_id", "name", F.when(total > 0, F.col("g") / total).otherwise(0.0).alias("importance"))
    wr = Window.partitionBy("zone_id").orderBy(F.desc("importance"), F.asc("name"))
    return ranked.select("zone_id", F.row_number().over(wr).cast("int").alias("rank"),
                         F.col("name").alias("feature"), "importance").where(F.col("rank") <= k)


def train_forecasters(spark: SparkSession, root: str, out_dir: str, cutoff: str = DEFAULT_CUTOFF) -> dict:
    """Tune, refit and store per-zone forecasters; write fold scores,
    chosen parameters, models and importances under ``out_dir``.

    A zone with too few rows for the folds gets the first setting of the grid, without a score.
    """
    checkpoint_dir(spark)
    train = training_rows(spark, root, cutoff)
    require_columns(train, "time", TARGET)
    paths = {n: f"{out_dir.rstrip('/')}/{n}" for n in ("fold_scores", "chosen", "models", "importances")}
    rows = ZoneRows(train)
    counts = rows.folds.groupBy("zone_id").agg(F.sum("n").alias("rows"))
    best = counts.join(choose_best(fold_scores(rows, paths["fold_scores"])), "zone_id", "left")
    first = dict(zip(("learning_rate", "max_depth", "n_estimators", "subsample"), grid_order()[0], strict=True))
    write_table(best.fillna(first), paths["chosen"])
    write_table(rows.fitted(spark.read.parquet(paths["chosen"]))[0], paths["models"])
    write_table(importances(spark.read.parquet(paths["models"])), paths["importances"])
    return paths


_TRAINED_ATTR = "_wattwise_forecasters"


def trained_forecasters(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> dict:
    """Paths of the forecasters trained on ``root`` in this application,
    training them on first use (a registry of fitted models per input)."""
    sc = spark.sparkContext
    registry = getattr(sc, _TRAINED_ATTR, None)
    if registry is None:
        registry = {}
        setattr(sc, _TRAINED_ATTR, registry)
    key = (root.rstrip("/"), cutoff)
    if key not in registry:
        registry[key] = train_forecasters(spark, root, work_dir(spark, "forecasters"), cutoff)
    return registry[key]


def train_zone_forecaster(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The setting chosen for each zone, its mean error over the folds and the zone's training rows."""
    paths = trained_forecasters(spark, root, cutoff)
    return spark.read.parquet(paths["chosen"]).select(
        "zone_id", F.col("n_estimators").cast("int"), "learning_rate", F.col("max_depth").cast("int"),
        "subsample", "cv_rmse", F.col("rows").cast("long"))


# ---------------------------------------------------------------- scoring

def backtest(spark: SparkSession, root: str, model_path: str, out_dir: str, cutoff: str = DEFAULT_CUTOFF) -> dict:
    """One-step backtest from ``cutoff`` with stored models; writes predictions and metrics."""
    ship_package(spark)
    future = future_features(zone_totals(spark, root), cutoff)
    paths = {"predictions": f"{out_dir.rstrip('/')}/predictions", "metrics": f"{out_dir.rstrip('/')}/metrics"}
    write_table(score_with_models(future, spark.read.parquet(model_path)), paths["predictions"])
    written = spark.read.parquet(paths["predictions"])
    write_table(regression_metrics(written, "y_true", "y_pred", keys=["zone_id"]), paths["metrics"])
    return paths


def backtest_zone_forecaster(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each zone's hours from the cutoff on, with the load and its forecast an hour ahead."""
    models = trained_forecasters(spark, root, cutoff)["models"]
    return spark.read.parquet(backtest(spark, root, models, work_dir(spark, "backtest"), cutoff)["predictions"])


def forecaster_feature_importance(spark: SparkSession, root: str, k: int = 10,
                                  cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The features that each zone's forecaster gains most from."""
    models = trained_forecasters(spark, root, cutoff)["models"]
    return importances(spark.read.parquet(models), k)


def model_save_load_roundtrip(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Fit per-zone models, score, store, read back in a new session and score again."""
    checkpoint_dir(spark)
    path = f"{work_dir(spark, 'models')}/models"
    rows = ZoneRows(training_rows(spark, root, cutoff))
    # The fitted node table is kept, so that it is scored before it is written.
    nodes = rows.fitted(with_setting(rows.folds))[0].checkpoint()
    future = future_features(zone_totals(spark, root), cutoff).checkpoint()
    before = score_with_models(future, nodes).withColumnRenamed("y_pred", "y_pred_saved")
    write_table(nodes, path)
    # A new session reads the stored models only.
    after = score_with_models(future, spark.newSession().read.parquet(path)).withColumnRenamed("y_pred", "y_pred_loaded")
    return before.join(after, on=["zone_id", "time"]).select("zone_id", "time", "y_pred_saved", "y_pred_loaded")
