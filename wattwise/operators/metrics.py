"""Evaluation of classifiers, computed as grouped aggregates.

Every function takes a scored DataFrame and the key columns that identify
one evaluation (for example task and run) and returns a small DataFrame.
Precision, recall and F1 share one per-class aggregate; a zero denominator
gives 0.  Classes of an evaluation are the union of its labels and
predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.operators.ordered import prefix_sums, range_bucket, range_bucket_col


def fold_mean(score: str) -> Column:
    """Mean of a score over the folds of one setting, added in ascending order.

    Settings with equal scores get exactly equal means, whatever order their
    rows arrive in, so a search can break ties by its own rule.
    """
    held = F.sort_array(F.collect_list(score))
    return F.try_divide(F.aggregate(held, F.lit(0.0), lambda total, x: total + x), F.size(held))


def _div0(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def per_class_counts(df: DataFrame, keys: Sequence[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Per evaluation and class: support (true count), predicted count, correct count."""
    scored = df.where(F.col(pred).isNotNull())
    cells = scored.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col(label).alias("class"), F.lit(1).alias("t"), F.lit(0).alias("p"),
                         (F.col(label) == F.col(pred)).cast("int").alias("c")),
                F.struct(F.col(pred).alias("class"), F.lit(0).alias("t"), F.lit(1).alias("p"), F.lit(0).alias("c")),
            )
        ).alias("_x"),
    )
    return cells.groupBy(*keys, F.col("_x.class").alias("class")).agg(
        F.sum("_x.t").cast("long").alias("support"),
        F.sum("_x.p").cast("long").alias("predicted"),
        F.sum("_x.c").cast("long").alias("correct"),
    )


def per_class_prf(counts: DataFrame) -> DataFrame:
    p = _div0(F.col("correct").cast("double"), F.col("predicted").cast("double"))
    r = _div0(F.col("correct").cast("double"), F.col("support").cast("double"))
    out = counts.withColumn("precision", p).withColumn("recall", r)
    return out.withColumn(
        "f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def averaged_prf(df: DataFrame, keys: Sequence[str], average: str, label: str = "label",
                 pred: str = "prediction") -> DataFrame:
    """Macro (plain mean over classes) or weighted (by support) precision, recall, F1."""
    pc = per_class_prf(per_class_counts(df, keys, label, pred))
    if average == "macro":
        aggs = [F.avg(m).alias(m) for m in ("precision", "recall", "f1")] + [F.count(F.lit(1)).alias("classes")]
    elif average == "weighted":
        aggs = [(F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(m) for m in ("precision", "recall", "f1")]
    else:
        raise ValueError("average must be 'macro' or 'weighted'")
    return pc.groupBy(*keys).agg(*aggs)


def binary_prf(df: DataFrame, keys: Sequence[str], positive: Column, label: str = "label",
               pred: str = "prediction") -> DataFrame:
    """tp, fp, fn and precision, recall, F1 of the positive class.

    ``positive`` is a column holding each row's positive class value, so
    evaluations with different positive classes share one pass.
    """
    scored = df.where(F.col(pred).isNotNull())
    is_l = F.col(label) == positive
    is_p = F.col(pred) == positive
    agg = scored.groupBy(*keys).agg(
        F.count(F.when(is_l & is_p, 1)).alias("tp"),
        F.count(F.when(~is_l & is_p, 1)).alias("fp"),
        F.count(F.when(is_l & ~is_p, 1)).alias("fn"),
    )
    p = _div0(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    r = _div0(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    return (
        agg.withColumn("precision", p)
        .withColumn("recall", r)
        .withColumn("f1", _div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    )


def accuracy(df: DataFrame, keys: Sequence[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """rows, scored (non-null prediction), correct and accuracy (null when nothing scored)."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(pred).alias("scored"),
        F.count(F.when(F.col(label) == F.col(pred), 1)).alias("correct"),
    )
    return agg.withColumn("accuracy", F.when(F.col("scored") > 0, F.col("correct") / F.col("scored")))


def confusion_matrix(df: DataFrame, keys: Sequence[str], label: str = "label", pred: str = "prediction") -> DataFrame:
    """Actual-by-predicted counts over the union of classes, zero cells kept.

    The zero cells come from pairing each evaluation's class list with
    itself: K x K rows per evaluation, independent of the row count.
    """
    keys = list(keys)
    scored = df.where(F.col(pred).isNotNull())
    counts = scored.groupBy(*keys, F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    classes = per_class_counts(df, keys, label, pred).select(*keys, "class")
    grid = classes.withColumnRenamed("class", "actual").join(
        classes.withColumnRenamed("class", "predicted"), on=keys
    )
    return grid.join(counts, on=[*keys, "actual", "predicted"], how="left").select(
        *keys, "actual", "predicted", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def classification_report(df: DataFrame, keys: Sequence[str], label: str = "label",
                          pred: str = "prediction") -> DataFrame:
    """Per-class rows plus 'accuracy', 'macro avg' and 'weighted avg' rows."""
    keys = list(keys)
    pc = per_class_prf(per_class_counts(df, keys, label, pred))
    per_class = pc.select(*keys, F.col("class").cast("string").alias("item"), "precision", "recall", "f1", "support")
    summary = pc.groupBy(*keys).agg(
        F.sum("support").alias("n"),
        F.sum("correct").alias("correct"),
        *[F.avg(m).alias(f"macro_{m}") for m in ("precision", "recall", "f1")],
        *[F.sum(F.col(m) * F.col("support")).alias(f"w_{m}") for m in ("precision", "recall", "f1")],
    )
    acc = F.col("correct") / F.col("n")
    rows = summary.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("item"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("macro avg").alias("item"), F.col("macro_precision").alias("precision"),
                         F.col("macro_recall").alias("recall"), F.col("macro_f1").alias("f1"),
                         F.col("n").alias("support")),
                F.struct(F.lit("weighted avg").alias("item"), (F.col("w_precision") / F.col("n")).alias("precision"),
                         (F.col("w_recall") / F.col("n")).alias("recall"), (F.col("w_f1") / F.col("n")).alias("f1"),
                         F.col("n").alias("support")),
            )
        ).alias("_r"),
    ).select(*keys, "_r.item", "_r.precision", "_r.recall", "_r.f1", F.col("_r.support").cast("long").alias("support"))
    return per_class.unionByName(rows)


def roc_auc(df: DataFrame, keys: Sequence[str], score: str, is_positive: str, buckets: int = 1024) -> DataFrame:
    """Exact ROC AUC per evaluation: the share of (positive, negative) pairs in
    which the positive scores higher, ties counting one half.

    Returns positives, negatives and auc (null when either count is 0).
    """
    pos = F.col(is_positive).cast("int")
    return roc_auc_of_counts(df.select(*keys, score, pos.alias("pos"), (1 - pos).alias("neg")), keys, score, buckets)


def roc_auc_of_counts(df: DataFrame, keys: Sequence[str], score: str, buckets: int = 1024) -> DataFrame:
    """``roc_auc`` of rows that stand for ``pos`` positive and ``neg`` negative ones.

    Rows are first reduced to one row per distinct score; the count of
    negatives below each score is then a running sum split into score-range
    buckets (see ``prefix_sums``), so no evaluation is sorted in one task.
    """
    keys = list(keys)
    per_score = df.groupBy(*keys, score).agg(F.sum("pos").cast("long").alias("pos"), F.sum("neg").cast("long").alias("neg"))
    ranged = range_bucket(per_score, keys, score, buckets)
    summed = prefix_sums(ranged, keys, range_bucket_col(score, buckets), [score], ["neg"])
    contrib = F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)
    agg = summed.groupBy(*keys).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(contrib).alias("_u"),
    )
    return agg.select(
        *keys, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def ordered_pairs(score: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> float:
    """How many pairs of a positive and a negative row score the positive one higher, ties counting one half.

    Each score stands for ``pos`` positive and ``neg`` negative rows.
    """
    order = np.argsort(score)
    starts = np.flatnonzero(np.diff(score[order], prepend=-np.inf))
    pos, neg = np.add.reduceat(pos[order], starts), np.add.reduceat(neg[order], starts)
    return float(pos @ (np.cumsum(neg) - neg * 0.5))


def log_loss(df: DataFrame, keys: Sequence[str], p_true: Column, eps: float = 1e-15) -> DataFrame:
    """Mean of -ln(p) with p the probability given to the true class, clipped."""
    p = F.least(F.greatest(p_true, F.lit(eps)), F.lit(1 - eps))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.avg(-F.log(p)).alias("log_loss"))
