"""Evaluation of classifier outputs made elsewhere (the ``class_scores`` table).

One row of ``class_scores`` is one scored row of one run of one task, with
the true label, the predicted class (sometimes missing) and a probability
array with one entry per class of the task in ascending class order.
Every job reports per (task, run_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.operators import metrics as MET
from wattwise.sources import read_table

# The classes of each task, ascending; entry i of a probability array
# belongs to the i-th class.
TASK_CLASSES = {
    "species": [0, 1, 2],
    "tumor": [2, 4],
    "survival": [0, 1],
    "quality": [3, 4, 5, 6, 7, 8],
}
# The positive class of each binary task.
POSITIVE_CLASS = {"tumor": 4, "survival": 1}

RUN = ["task", "run_id"]


def class_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "class_scores")


def _classes_of(task: Column) -> Column:
    m = F.create_map(*[x for t, cs in TASK_CLASSES.items() for x in (F.lit(t), F.array(*[F.lit(c) for c in cs]))])
    return m[task]


def _positive_of(task: Column) -> Column:
    m = F.create_map(*[x for t, c in POSITIVE_CLASS.items() for x in (F.lit(t), F.lit(c))])
    return m[task]


def _binary(df: DataFrame) -> DataFrame:
    return df.where(F.col("task").isin(*POSITIVE_CLASS))


def _sql_classes() -> str:
    rows = ", ".join(f"('{t}', {c}, {i + 1})" for t, cs in TASK_CLASSES.items() for i, c in enumerate(cs))
    return f"classes(task, cls, idx) AS (VALUES {rows})"


def _sql_positive() -> str:
    rows = ", ".join(f"('{t}', {c})" for t, c in POSITIVE_CLASS.items())
    return f"positive(task, pos_cls) AS (VALUES {rows})"


def class_probability_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per score and class with that class's probability."""
    df = class_scores(spark, root)
    return (
        df.select("score_id", "task", "run_id", "label", "prediction",
                  F.posexplode("probability").alias("_i", "probability"))
        .withColumn("class", F.try_element_at(_classes_of(F.col("task")), F.col("_i") + 1))
        .where(F.col("class").isNotNull())
        .select("score_id", "task", "run_id", "label", "prediction", F.col("class").cast("int").alias("class"),
                "probability", (F.col("class") == F.col("label")).alias("is_label"))
    )


CLASS_PROBABILITY_ROWS_SQL = f"""
WITH {_sql_classes()}
SELECT s.score_id, s.task, s.run_id, s.label, s.prediction, c.cls AS class, s.probability[c.idx] AS probability,
  c.cls = s.label AS is_label
FROM class_scores s JOIN classes c ON c.task = s.task AND c.idx <= len(s.probability)
"""


def positive_class_probability(spark: SparkSession, root: str) -> DataFrame:
    """Second probability entry (the positive class) of binary-task scores."""
    df = _binary(class_scores(spark, root))
    return df.select(
        "score_id", "task", "run_id", "label", "prediction",
        F.try_element_at("probability", F.lit(2)).alias("positive_probability"),
        (F.col("label") == _positive_of(F.col("task"))).alias("is_positive"),
    )


POSITIVE_CLASS_PROBABILITY_SQL = f"""
WITH {_sql_positive()}
SELECT score_id, s.task, run_id, label, prediction, probability[2] AS positive_probability, label = pos_cls AS is_positive
FROM class_scores s JOIN positive p ON p.task = s.task
"""


def score_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return MET.accuracy(class_scores(spark, root), RUN)


SCORE_ACCURACY_SQL = """
SELECT task, run_id, count(*) AS rows, count(prediction) AS scored,
  count(*) FILTER (WHERE prediction = label) AS correct,
  CASE WHEN count(prediction) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(prediction) END AS accuracy
FROM class_scores GROUP BY ALL
"""

# Per-class counts over rows with a prediction, shared by the reference SQL
# of several jobs below.
PER_CLASS_SQL = """
cells AS (
  SELECT task, run_id, label AS class, 1 AS t, 0 AS p, CASE WHEN label = prediction THEN 1 ELSE 0 END AS c
  FROM class_scores WHERE prediction IS NOT NULL
  UNION ALL SELECT task, run_id, prediction, 0, 1, 0 FROM class_scores WHERE prediction IS NOT NULL
),
pc0 AS (SELECT task, run_id, class, sum(t) AS support, sum(p) AS predicted, sum(c) AS correct FROM cells GROUP BY ALL),
pc1 AS (SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS precision,
  CASE WHEN support > 0 THEN correct / support ELSE 0 END AS recall FROM pc0),
pc AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
  FROM pc1)"""


def score_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return MET.confusion_matrix(class_scores(spark, root), RUN)


SCORE_CONFUSION_MATRIX_SQL = f"""
WITH {PER_CLASS_SQL},
cnt AS (SELECT task, run_id, label AS actual, prediction AS predicted, count(*) AS rows
  FROM class_scores WHERE prediction IS NOT NULL GROUP BY ALL)
SELECT a.task, a.run_id, a.class AS actual, b.class AS predicted, coalesce(cnt.rows, 0) AS rows
FROM pc a JOIN pc b ON a.task = b.task AND a.run_id = b.run_id
LEFT JOIN cnt ON cnt.task = a.task AND cnt.run_id = a.run_id AND cnt.actual = a.class AND cnt.predicted = b.class
"""


def score_prf_binary(spark: SparkSession, root: str) -> DataFrame:
    df = _binary(class_scores(spark, root))
    return MET.binary_prf(df, RUN, _positive_of(F.col("task")))


SCORE_PRF_BINARY_SQL = f"""
WITH {_sql_positive()},
b AS (
  SELECT s.task, run_id, count(*) FILTER (WHERE label = pos_cls AND prediction = pos_cls) AS tp,
    count(*) FILTER (WHERE label <> pos_cls AND prediction = pos_cls) AS fp,
    count(*) FILTER (WHERE label = pos_cls AND prediction <> pos_cls) AS fn
  FROM class_scores s JOIN positive p ON p.task = s.task WHERE prediction IS NOT NULL GROUP BY ALL
),
c AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM b)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM c
"""


def score_prf_macro(spark: SparkSession, root: str) -> DataFrame:
    return MET.averaged_prf(class_scores(spark, root), RUN, "macro").select(
        *RUN, "classes", "precision", "recall", "f1"
    )


SCORE_PRF_MACRO_SQL = f"""
WITH {PER_CLASS_SQL}
SELECT task, run_id, count(*) AS classes, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1
FROM pc GROUP BY ALL
"""


def score_prf_weighted(spark: SparkSession, root: str) -> DataFrame:
    return MET.averaged_prf(class_scores(spark, root), RUN, "weighted")


SCORE_PRF_WEIGHTED_SQL = f"""
WITH {PER_CLASS_SQL}
SELECT task, run_id, sum(precision * support) / sum(support) AS precision,
  sum(recall * support) / sum(support) AS recall, sum(f1 * support) / sum(support) AS f1
FROM pc GROUP BY ALL
"""


def score_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return MET.classification_report(class_scores(spark, root), RUN)


SCORE_CLASSIFICATION_REPORT_SQL = f"""
WITH {PER_CLASS_SQL},
s AS (SELECT task, run_id, sum(support) AS n, sum(correct) / sum(support) AS acc,
  avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
  sum(precision * support) / sum(support) AS wp, sum(recall * support) / sum(support) AS wr,
  sum(f1 * support) / sum(support) AS wf FROM pc GROUP BY ALL)
SELECT task, run_id, CAST(class AS VARCHAR) AS item, precision, recall, f1, support FROM pc
UNION ALL SELECT task, run_id, 'accuracy', acc, acc, acc, n FROM s
UNION ALL SELECT task, run_id, 'macro avg', mp, mr, mf, n FROM s
UNION ALL SELECT task, run_id, 'weighted avg', wp, wr, wf, n FROM s
"""


def score_run_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Runs ranked within each task by accuracy, then macro F1, then run id."""
    df = class_scores(spark, root)
    pc = MET.per_class_prf(MET.per_class_counts(df, RUN))
    board = pc.groupBy(*RUN).agg(
        F.sum("support").alias("rows"),
        (F.sum("correct") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )
    w = Window.partitionBy("task").orderBy(F.desc("accuracy"), F.desc("macro_f1"), F.asc("run_id"))
    return board.select(*RUN, F.col("rows").cast("long").alias("rows"), "accuracy", "macro_f1", "weighted_f1",
                        F.row_number().over(w).cast("int").alias("rank"))


SCORE_RUN_LEADERBOARD_SQL = f"""
WITH {PER_CLASS_SQL},
b AS (SELECT task, run_id, sum(support) AS rows, sum(correct) / sum(support) AS accuracy, avg(f1) AS macro_f1,
  sum(f1 * support) / sum(support) AS weighted_f1 FROM pc GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY task ORDER BY accuracy DESC, macro_f1 DESC, run_id) AS INTEGER) AS rank
FROM b
"""


def score_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the positive-class probability per binary run."""
    df = _binary(class_scores(spark, root)).select(
        *RUN,
        F.try_element_at("probability", F.lit(2)).alias("score"),
        (F.col("label") == _positive_of(F.col("task"))).alias("is_pos"),
    )
    return MET.roc_auc(df, RUN, "score", "is_pos")


def _auc_sql(source: str, keys: str) -> str:
    return f"""
s AS (SELECT {keys}, score, sum(pos) AS pos, sum(1 - pos) AS neg FROM ({source}) GROUP BY ALL),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY score
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM s),
auc AS (SELECT {keys}, sum(pos) AS positives, sum(neg) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
  FROM c GROUP BY ALL)"""


SCORE_ROC_AUC_SQL = f"""
WITH {_sql_positive()},
{_auc_sql("SELECT s.task, run_id, probability[2] AS score, CASE WHEN label = pos_cls THEN 1 ELSE 0 END AS pos FROM class_scores s JOIN positive p ON p.task = s.task", "task, run_id")}
SELECT * FROM auc
"""


def score_hard_label_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the hard prediction (1 for the positive class, else 0)."""
    pos = _positive_of(F.col("task"))
    df = _binary(class_scores(spark, root)).where(F.col("prediction").isNotNull()).select(
        *RUN, (F.col("prediction") == pos).cast("double").alias("score"), (F.col("label") == pos).alias("is_pos")
    )
    return MET.roc_auc(df, RUN, "score", "is_pos").select(*RUN, F.col("auc").alias("hard_auc"))


SCORE_HARD_LABEL_AUC_SQL = f"""
WITH {_sql_positive()},
{_auc_sql("SELECT s.task, run_id, CASE WHEN prediction = pos_cls THEN 1.0 ELSE 0.0 END AS score, CASE WHEN label = pos_cls THEN 1 ELSE 0 END AS pos FROM class_scores s JOIN positive p ON p.task = s.task WHERE prediction IS NOT NULL", "task, run_id")}
SELECT task, run_id, auc AS hard_auc FROM auc
"""


def score_ovr_auc(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest AUC per class, then macro and support-weighted means."""
    df = class_scores(spark, root)
    per_class = df.select(
        *RUN, "label", F.posexplode(_classes_of(F.col("task"))).alias("_i", "class"), "probability"
    ).select(
        *RUN, "class", F.try_element_at("probability", F.col("_i") + 1).alias("score"),
        (F.col("label") == F.col("class")).alias("is_pos"),
    )
    auc = MET.roc_auc(per_class, [*RUN, "class"], "score", "is_pos")
    support = F.sum(F.when(F.col("auc").isNotNull(), F.col("positives")))
    return auc.groupBy(*RUN).agg(
        F.count("auc").alias("classes"),
        F.avg("auc").alias("auc_macro"),
        F.try_divide(F.sum(F.col("auc") * F.col("positives")), support).alias("auc_weighted"),
    )


SCORE_OVR_AUC_SQL = f"""
WITH {_sql_classes()},
{_auc_sql("SELECT s.task, run_id, cls, probability[idx] AS score, CASE WHEN label = cls THEN 1 ELSE 0 END AS pos FROM class_scores s JOIN classes c ON c.task = s.task", "task, run_id, cls")}
SELECT task, run_id, count(auc) AS classes, avg(auc) AS auc_macro,
  sum(auc * positives) / sum(positives) FILTER (auc IS NOT NULL) AS auc_weighted
FROM auc GROUP BY ALL
"""


def score_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean multiclass log loss of the probability given to the true class."""
    df = class_scores(spark, root)
    idx = F.array_position(_classes_of(F.col("task")), F.col("label"))
    p_true = F.when(idx > 0, F.try_element_at("probability", idx.cast("int")))
    return MET.log_loss(df, RUN, p_true)


SCORE_LOG_LOSS_SQL = f"""
WITH {_sql_classes()}
SELECT s.task, run_id, count(*) AS rows,
  avg(-ln(least(greatest(probability[idx], 1e-15), 1 - 1e-15))) AS log_loss
FROM class_scores s JOIN classes c ON c.task = s.task AND c.cls = s.label GROUP BY ALL
"""
