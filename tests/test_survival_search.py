import numpy as np
import pandas as pd
import pytest
from wattwise.plans import survival_search as SS


@pytest.mark.parametrize("job", [SS.survival_tree_classifier, SS.survival_forest_classifier])
def test_tuned_classifiers_keep_their_laws(spark, odd_root, job):
    df = job(spark, odd_root).toPandas()
    assert df.probability.between(0, 1).all()
    assert ((df.probability > 0.5).astype(int) == df.predicted).all()
    share = df.survived.mean()
    assert (df.predicted == df.survived).mean() >= max(share, 1 - share)
