import pytest

from wattwise.plans import scores as SC
from tests.compare import assert_same

CASES = [
    (SC.class_probability_rows, SC.CLASS_PROBABILITY_ROWS_SQL),
    (SC.positive_class_probability, SC.POSITIVE_CLASS_PROBABILITY_SQL),
    (SC.score_accuracy, SC.SCORE_ACCURACY_SQL),
    (SC.score_confusion_matrix, SC.SCORE_CONFUSION_MATRIX_SQL),
    (SC.score_prf_binary, SC.SCORE_PRF_BINARY_SQL),
    (SC.score_prf_macro, SC.SCORE_PRF_MACRO_SQL),
    (SC.score_prf_weighted, SC.SCORE_PRF_WEIGHTED_SQL),
    (SC.score_classification_report, SC.SCORE_CLASSIFICATION_REPORT_SQL),
    (SC.score_run_leaderboard, SC.SCORE_RUN_LEADERBOARD_SQL),
    (SC.score_roc_auc, SC.SCORE_ROC_AUC_SQL),
    (SC.score_hard_label_auc, SC.SCORE_HARD_LABEL_AUC_SQL),
    (SC.score_ovr_auc, SC.SCORE_OVR_AUC_SQL),
    (SC.score_log_loss, SC.SCORE_LOG_LOSS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_small, odd_root, fn, sql, which):
    root = sf_small if which == "sf" else odd_root
    assert_same(fn(spark, root), root, sql)
