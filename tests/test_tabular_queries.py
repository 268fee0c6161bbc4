import pytest

from wattwise.plans import tabular as TB
from wattwise.operators import transform as TR
from tests.compare import assert_same, duck

CASES = [
    (TB.tumor_samples_clean, TB.TUMOR_SAMPLES_CLEAN_SQL),
    (TB.tumor_sample_dedupe, TB.TUMOR_SAMPLE_DEDUPE_SQL),
    (TB.tumor_stratified_split, TB.TUMOR_STRATIFIED_SPLIT_SQL),
    (TB.passenger_feature_select, TB.PASSENGER_FEATURE_SELECT_SQL),
    (TB.passenger_profile, TB.PASSENGER_PROFILE_SQL),
    (TB.passenger_age_impute, TB.PASSENGER_AGE_IMPUTE_SQL),
    (TB.passenger_sex_dummies, TB.PASSENGER_SEX_DUMMIES_SQL),
    (TB.passenger_stratified_split, TB.PASSENGER_STRATIFIED_SPLIT_SQL),
    (TB.quality_label_index, TB.QUALITY_LABEL_INDEX_SQL),
    (TB.wine_standardize, TB.WINE_STANDARDIZE_SQL),
    (TB.wine_features_except, TB.WINE_FEATURES_EXCEPT_SQL),
    (TB.wine_stratified_folds, TB.WINE_STRATIFIED_FOLDS_SQL),
    (TB.flower_standardize, TB.FLOWER_STANDARDIZE_SQL),
    (TB.flower_pair_grid, TB.FLOWER_PAIR_GRID_SQL),
    (TB.flower_class_density, TB.FLOWER_CLASS_DENSITY_SQL),
    (TB.label_class_counts, TB.LABEL_CLASS_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_small, odd_root, fn, sql, which):
    root = sf_small if which == "sf" else odd_root
    assert_same(fn(spark, root), root, sql)


def test_median_of_even_count_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    assert TR.exact_quantile(df, "x", 0.5) == 2.5
    assert TR.exact_quantile(df, "x", 0.0) == 1.0
    assert TR.exact_quantile(df, "x", 1.0) == 10.0


def test_folds_balanced_per_class(spark, odd_root):
    out = TB.wine_stratified_folds(spark, odd_root).groupBy("quality", "fold").count().toPandas()
    for _, g in out.groupby("quality"):
        assert g["count"].max() - g["count"].min() <= 1


def test_quantile_bins_laws(spark, odd_root):
    out = TB.wine_feature_quantile_bins(spark, odd_root).toPandas()
    n = duck(odd_root, "SELECT count(*) AS n FROM wine_samples")["n"][0]
    for feat, g in out.groupby("feature"):
        assert g["rows"].sum() == n
        uppers = g.sort_values("bin")["upper"].dropna().tolist()
        assert uppers == sorted(set(uppers))


def test_bare_nuclei_text_fails_job(spark):
    # made-up sample with a non-numeric score
    df = spark.createDataFrame([(1, "x")], "sample_code long, bare_nuclei string")
    with pytest.raises(Exception):
        df.select(TR.strict_double("bare_nuclei")).collect()
