import numpy as np
import pandas as pd
from wattwise.plans import survival as SV
from tests.compare import assert_same


def test_best_stump_matches_reference_sql(spark, sf_small, odd_root):
    for root in (sf_small, odd_root):
        assert_same(SV.survival_best_stump(spark, root), root, SV.SURVIVAL_BEST_STUMP_SQL)


def test_tree_fit_laws(spark, sf_small):
    df = SV.survival_tree_fit(spark, sf_small).toPandas()
    assert df.leaf.nunique() <= 32
    for _, g in df.groupby("leaf"):
        assert g.probability.nunique() == 1
        assert abs(g.probability.iloc[0] - g.survived.mean()) < 1e-12
    assert ((df.probability > 0.5).astype(int) == df.predicted).all()
    stump = SV.survival_best_stump(spark, sf_small).toPandas().iloc[0]
    n = stump.left_rows + stump.right_rows
    stump_acc = (max(stump.left_rate, 1 - stump.left_rate) * stump.left_rows
                 + max(stump.right_rate, 1 - stump.right_rate) * stump.right_rows) / n
    assert (df.predicted == df.survived).mean() >= stump_acc - 1e-12


def test_forest_same_whatever_partitioning(spark, sf_small):
    a = SV.survival_forest_fit(spark, sf_small, n_trees=5, max_depth=3).toPandas().sort_values("passenger_id")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = SV.survival_forest_fit(spark, sf_small, n_trees=5, max_depth=3).toPandas().sort_values("passenger_id")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert np.allclose(a.probability.to_numpy(), b.probability.to_numpy())
    assert a.probability.between(0, 1).all()


def test_prune_path_is_monotone():
    # a made-up depth-2 tree: root splits, left child splits again
    nodes = pd.DataFrame({"node": [0, 1, 2, 3, 4], "n": [10.0, 6, 4, 3, 3], "pos": [5.0, 2, 3, 0, 2],
                          "feature": [0, 1, None, None, None]})
    path = SV.prune_path(nodes)
    assert path.ccp_alpha.is_monotonic_increasing
    assert path.leaves.iloc[0] == 3 and path.leaves.iloc[-1] == 1
