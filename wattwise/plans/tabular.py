"""Preparation and exploration of the labelled tables: tumor samples,
passengers, wine samples and flowers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwise.operators import split as SP
from wattwise.operators import transform as TR
from wattwise.operators.explore import profile
from wattwise.sources import read_table

TUMOR_SCORES = [
    "clump_thickness",
    "cell_size_uniformity",
    "cell_shape_uniformity",
    "marginal_adhesion",
    "epithelial_cell_size",
    "bare_nuclei",
    "bland_chromatin",
    "normal_nucleoli",
    "mitoses",
]
WINE_FEATURES = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]
FLOWER_FEATURES = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]
PASSENGER_FEATURES = ["pclass", "age", "sex_male"]


# ---------------------------------------------------------------- tumor samples

def clean_tumor_samples(raw: DataFrame) -> DataFrame:
    """'?' becomes missing, incomplete rows are dropped, scores become double."""
    cleaned = TR.drop_incomplete(TR.sentinels_to_null(raw, ("?",)))
    return cleaned.select(
        "sample_code", *[TR.strict_double(c) for c in TUMOR_SCORES], F.col("class").cast("int").alias("class")
    )


def tumor_samples_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_tumor_samples(read_table(spark, root, "tumor_samples"))


TUMOR_SAMPLES_CLEAN_SQL = f"""
SELECT sample_code, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in TUMOR_SCORES)}, class
FROM tumor_samples WHERE bare_nuclei <> '?' AND {" AND ".join(f"{c} IS NOT NULL" for c in TUMOR_SCORES + ["class", "sample_code"])}
"""


def number_tumor_samples(clean: DataFrame) -> DataFrame:
    """Add ``occurrence`` (1, 2, ... within a sample code, in score order) and
    ``copies`` (rows of the code equal in every column)."""
    order = [*TUMOR_SCORES, "class"]
    w = Window.partitionBy("sample_code").orderBy(*order)
    same = Window.partitionBy("sample_code", *order)
    return clean.select(
        "sample_code",
        F.row_number().over(w).cast("int").alias("occurrence"),
        *order,
        F.count(F.lit(1)).over(same).alias("copies"),
    )


def tumor_sample_dedupe(spark: SparkSession, root: str) -> DataFrame:
    return number_tumor_samples(tumor_samples_clean(spark, root))


TUMOR_SAMPLE_DEDUPE_SQL = f"""
WITH c AS ({TUMOR_SAMPLES_CLEAN_SQL})
SELECT sample_code, CAST(row_number() OVER (PARTITION BY sample_code ORDER BY {", ".join(TUMOR_SCORES)}, class) AS INTEGER)
  AS occurrence, {", ".join(TUMOR_SCORES)}, class,
  count(*) OVER (PARTITION BY sample_code, {", ".join(TUMOR_SCORES)}, class) AS copies
FROM c
"""


def tumor_stratified_split(spark: SparkSession, root: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    numbered = tumor_sample_dedupe(spark, root)
    out = SP.stratified_split(numbered, "class", ["sample_code", "occurrence"], test_fraction, seed)
    return out.select("sample_code", "occurrence", "class", "split")


TUMOR_STRATIFIED_SPLIT_SQL = (
    "WITH d AS (" + TUMOR_SAMPLE_DEDUPE_SQL + "), s AS ("
    + SP.split_sql("d", "class", "sample_code, occurrence", "sample_code, occurrence", 1, 5, 42)
    + ") SELECT sample_code, occurrence, class, split FROM s"
)


# ---------------------------------------------------------------- passengers

def passengers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "passengers")


def passenger_feature_select(spark: SparkSession, root: str) -> DataFrame:
    return passengers(spark, root).select("passenger_id", "pclass", "sex", "age", "survived")


PASSENGER_FEATURE_SELECT_SQL = "SELECT passenger_id, pclass, sex, age, survived FROM passengers"


def passenger_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile(passengers(spark, root))


def passenger_age_impute(spark: SparkSession, root: str, fit_rows: DataFrame | None = None) -> DataFrame:
    """Missing ages filled with the exact median age of ``fit_rows`` (default: all)."""
    df = passengers(spark, root)
    model = TR.MedianImputer(["age"]).fit(fit_rows if fit_rows is not None else df)
    return model.transform(df.select("passenger_id", "age"), flag_suffix="_missing").select(
        "passenger_id", "age", "age_missing"
    )


PASSENGER_AGE_IMPUTE_SQL = """
SELECT passenger_id, coalesce(age, (SELECT median(age) FROM passengers)) AS age, age IS NULL AS age_missing
FROM passengers
"""


def passenger_sex_dummies(spark: SparkSession, root: str) -> DataFrame:
    """Male indicator from sex after trimming and lower-casing, whichever values occur."""
    male = F.coalesce((TR.normalized_text("sex") == F.lit("male")).cast("int"), F.lit(0))
    return passengers(spark, root).select("passenger_id", "pclass", "age", male.alias("sex_male"), "survived")


PASSENGER_SEX_DUMMIES_SQL = """
SELECT passenger_id, pclass, age,
  CASE WHEN lower(regexp_replace(sex, '^\\s+|\\s+$', '', 'g')) = 'male' THEN 1 ELSE 0 END AS sex_male, survived
FROM passengers
"""


def passenger_features(df: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    """pclass, median-filled age and the male indicator, fitted on ``fit_rows``."""
    fit_rows = fit_rows if fit_rows is not None else df
    ages = TR.MedianImputer(["age"]).fit(fit_rows)
    male = (TR.normalized_text("sex") == F.lit("male")).cast("int")
    return ages.transform(df).withColumn("sex_male", F.coalesce(male, F.lit(0))).withColumn(
        "age", F.col("age").cast("double")
    ).withColumn("pclass", F.col("pclass").cast("double"))


def passenger_stratified_split(spark: SparkSession, root: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    df = passengers(spark, root)
    return SP.stratified_split(df, "survived", ["passenger_id"], test_fraction, seed).select(
        "passenger_id", "survived", "split"
    )


PASSENGER_STRATIFIED_SPLIT_SQL = (
    "WITH s AS (" + SP.split_sql("passengers", "survived", "passenger_id", "passenger_id", 3, 10, 42)
    + ") SELECT passenger_id, survived, split FROM s"
)


# ---------------------------------------------------------------- wine samples

def wine_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wine_samples")


def quality_label_index(spark: SparkSession, root: str) -> DataFrame:
    df = wine_samples(spark, root)
    return TR.LabelIndexer("quality").fit(df).transform(df).select("sample_id", "quality", "quality_index")


QUALITY_LABEL_INDEX_SQL = """
SELECT sample_id, quality, CAST(dense_rank() OVER (ORDER BY quality) - 1 AS INTEGER) AS quality_index FROM wine_samples
"""


def wine_standardize(spark: SparkSession, root: str, fit_rows: DataFrame | None = None) -> DataFrame:
    df = wine_samples(spark, root)
    model = TR.Standardizer(WINE_FEATURES).fit(fit_rows if fit_rows is not None else df)
    return model.transform(df.select("sample_id", *WINE_FEATURES, "quality"))


def _standardize_sql(table: str, key: str, feats: list[str], label: str) -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
                      for c in feats)
    cols = ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in feats)
    return f"SELECT {key}, {cols}, {label} FROM {table}, (SELECT {stats} FROM {table})"


WINE_STANDARDIZE_SQL = _standardize_sql("wine_samples", "sample_id", WINE_FEATURES, "quality")


def wine_features_except(spark: SparkSession, root: str, exclude=("sample_id", "quality")) -> DataFrame:
    """Every column but the id and the label, in table order, as one array."""
    df = wine_samples(spark, root)
    feats = [c for c in df.columns if c not in exclude]
    return TR.feature_array(df, feats).select(
        "sample_id", "features", F.size("features").cast("int").alias("feature_count"), "quality"
    )


WINE_FEATURES_EXCEPT_SQL = f"""
SELECT sample_id, [{", ".join(f"CAST({c} AS DOUBLE)" for c in WINE_FEATURES)}] AS features,
  {len(WINE_FEATURES)} AS feature_count, quality FROM wine_samples
"""


def wine_stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    df = wine_samples(spark, root)
    return SP.stratified_folds(df, "quality", ["sample_id"], k, seed).select("sample_id", "quality", "fold")


WINE_STRATIFIED_FOLDS_SQL = """
SELECT sample_id, quality,
  CAST((row_number() OVER (PARTITION BY quality ORDER BY md5(concat_ws(':', '42', sample_id)), sample_id) - 1) % 5
  AS INTEGER) AS fold
FROM wine_samples
"""


def wine_feature_quantile_bins(spark: SparkSession, root: str, bins: int = 32, accuracy: int = 10000) -> DataFrame:
    """Each feature cut at approximate j/bins quantiles (repeated edges merged).

    The edges come from one quantile sketch per feature; rows are then
    counted per (feature, bin) in a single grouped aggregate.
    """
    df = wine_samples(spark, root)
    probs = F.array(*[F.lit(j / bins) for j in range(1, bins)])
    edges = df.agg(
        *[F.array_sort(F.array_distinct(F.percentile_approx(c, probs, accuracy))).alias(c) for c in WINE_FEATURES]
    )
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                            for c in WINE_FEATURES])).alias("_v")
    ).select("_v.feature", "_v.x")
    edge_rows = edges.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("edges")) for c in WINE_FEATURES]))
        .alias("_e")
    ).select("_e.feature", "_e.edges")
    binned = long.join(F.broadcast(edge_rows), on="feature").withColumn(
        "bin", F.size(F.filter("edges", lambda e: e < F.col("x"))).cast("int")
    )
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = edge_rows.select("feature", "edges", F.posexplode(
        F.concat("edges", F.array(F.lit(None).cast("double")))).alias("bin", "upper"))
    return grid.join(counts, on=["feature", "bin"], how="left").select(
        "feature", F.col("bin").cast("int").alias("bin"), "upper",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


# ---------------------------------------------------------------- flowers

def flowers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flowers")


def flower_standardize(spark: SparkSession, root: str, fit_rows: DataFrame | None = None) -> DataFrame:
    df = flowers(spark, root)
    model = TR.Standardizer(FLOWER_FEATURES).fit(fit_rows if fit_rows is not None else df)
    return model.transform(df.select("flower_id", *FLOWER_FEATURES, "species"))


FLOWER_STANDARDIZE_SQL = _standardize_sql("flowers", "flower_id", FLOWER_FEATURES, "species")


def flower_pair_grid(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Joint binned counts of each pair of measurements per species."""
    df = flowers(spark, root)
    b = df.agg(*[x for c in FLOWER_FEATURES for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))])
    joined = df.crossJoin(F.broadcast(b))

    def bin_of(c):
        lo, hi = F.col(f"lo_{c}"), F.col(f"hi_{c}")
        return F.when(hi == lo, F.lit(0)).otherwise(
            F.least(F.floor((F.col(c) - lo) / ((hi - lo) / bins)), F.lit(bins - 1))
        ).cast("int")

    pairs = [(a, c) for i, a in enumerate(FLOWER_FEATURES) for c in FLOWER_FEATURES[i + 1:]]
    cells = joined.select(
        "species",
        F.explode(F.array(*[F.struct(F.lit(a).alias("x_col"), F.lit(c).alias("y_col"), bin_of(a).alias("bin_x"),
                                     bin_of(c).alias("bin_y")) for a, c in pairs])).alias("_p"),
    )
    return cells.groupBy("_p.x_col", "_p.y_col", "species", "_p.bin_x", "_p.bin_y").agg(
        F.count(F.lit(1)).alias("rows")
    )


def _pair_grid_sql() -> str:
    def b(c):
        return (f"CAST(CASE WHEN max_{c} = min_{c} THEN 0 ELSE least(floor(({c} - min_{c}) / ((max_{c} - min_{c}) / 10)), 9) END"
                f" AS INTEGER)")

    stats = ", ".join(f"min({c}) AS min_{c}, max({c}) AS max_{c}" for c in FLOWER_FEATURES)
    parts = []
    for i, a in enumerate(FLOWER_FEATURES):
        for c in FLOWER_FEATURES[i + 1:]:
            parts.append(f"SELECT '{a}' AS x_col, '{c}' AS y_col, species, {b(a)} AS bin_x, {b(c)} AS bin_y FROM t")
    return f"WITH t AS (SELECT * FROM flowers, (SELECT {stats} FROM flowers)) " \
           f"SELECT x_col, y_col, species, bin_x, bin_y, count(*) AS rows FROM ({' UNION ALL '.join(parts)}) GROUP BY ALL"


FLOWER_PAIR_GRID_SQL = _pair_grid_sql()


def flower_class_density(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per measurement and species on a shared grid.

    Bandwidth h = sample std * n_s^(-1/5) (Scott's rule), scaled by the
    species' share.  Values are first reduced to distinct (feature, species,
    value) with counts, so the grid is evaluated once per distinct value.
    """
    df = flowers(spark, root)
    long = df.select(
        "species",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"))
                            for c in FLOWER_FEATURES])).alias("_x"),
    ).select("_x.feature", "species", "_x.v")
    n_total = F.sum("n_s").over(Window.partitionBy("feature"))
    per_species = long.groupBy("feature", "species").agg(
        F.count(F.lit(1)).alias("n_s"), F.stddev_samp("v").alias("sd")
    ).withColumn("n", n_total).where((F.col("n_s") >= 2) & (F.col("sd") > 0))
    per_species = per_species.withColumn("h", F.col("sd") * F.pow(F.col("n_s"), F.lit(-0.2)))
    ranges = long.groupBy("feature").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    grid = ranges.select(
        "feature", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "lo", "hi"
    ).select("feature", F.col("point").cast("int").alias("point"),
             (F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("x"))
    distinct_vals = long.groupBy("feature", "species", "v").agg(F.count(F.lit(1)).alias("c"))
    kern = (
        distinct_vals.join(F.broadcast(per_species.select("feature", "species", "h")), on=["feature", "species"])
        .join(F.broadcast(grid), on="feature")
        .withColumn("_z", (F.col("x") - F.col("v")) / F.col("h"))
        .groupBy("feature", "species", "point", "x")
        .agg(F.sum(F.col("c") * F.exp(-0.5 * F.col("_z") * F.col("_z"))).alias("_s"))
    )
    return kern.join(per_species, on=["feature", "species"]).select(
        "feature", F.col("species").cast("int").alias("species"), "point", "x",
        (F.col("n_s") / F.col("n") / (F.col("n_s") * F.col("h")) * F.col("_s") / F.lit(math.sqrt(2 * math.pi)))
        .alias("density"),
    )


def _density_sql() -> str:
    longs = " UNION ALL ".join(f"SELECT '{c}' AS feature, species, CAST({c} AS DOUBLE) AS v FROM flowers"
                               for c in FLOWER_FEATURES)
    return f"""
WITH l AS ({longs}),
s AS (SELECT feature, species, count(*) AS n_s, stddev_samp(v) AS sd FROM l GROUP BY ALL),
s2 AS (SELECT *, sum(n_s) OVER (PARTITION BY feature) AS n, sd * pow(n_s, -0.2) AS h FROM s),
r AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM l GROUP BY ALL),
g AS (SELECT feature, CAST(p AS INTEGER) AS point, lo + p * (hi - lo) / 99 AS x FROM r, range(0, 100) t(p))
SELECT s2.feature, s2.species, g.point, g.x,
  n_s / n / (n_s * h) * sum(exp(-0.5 * ((g.x - l.v) / h) ^ 2)) / sqrt(2 * pi()) AS density
FROM s2 JOIN g ON g.feature = s2.feature JOIN l ON l.feature = s2.feature AND l.species = s2.species
WHERE n_s >= 2 AND sd > 0
GROUP BY s2.feature, s2.species, g.point, g.x, n_s, n, h
"""


FLOWER_CLASS_DENSITY_SQL = _density_sql()


# ---------------------------------------------------------------- all labelled tables

LABEL_SOURCES = (
    ("tumor_samples", "class"),
    ("flowers", "species"),
    ("passengers", "survived"),
    ("wine_samples", "quality"),
)


def label_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share per label value, and distinct classes, per labelled table."""
    parts = [
        read_table(spark, root, t).groupBy(F.col(c).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("source", F.lit(t))
        for t, c in LABEL_SOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("source")
    return out.select(
        "source", "label", "rows", (F.col("rows") / F.sum("rows").over(w)).alias("share"),
        F.count(F.lit(1)).over(w).alias("classes"),
    )


LABEL_CLASS_COUNTS_SQL = """
WITH c AS (
  SELECT 'tumor_samples' AS source, class AS label, count(*) AS rows FROM tumor_samples GROUP BY ALL
  UNION ALL SELECT 'flowers', species, count(*) FROM flowers GROUP BY ALL
  UNION ALL SELECT 'passengers', survived, count(*) FROM passengers GROUP BY ALL
  UNION ALL SELECT 'wine_samples', quality, count(*) FROM wine_samples GROUP BY ALL
)
SELECT source, label, rows, rows / sum(rows) OVER (PARTITION BY source) AS share,
  count(*) OVER (PARTITION BY source) AS classes FROM c
"""


PASSENGER_COLUMNS = (
    ("passenger_id", "bigint"),
    ("pclass", "int"),
    ("sex", "string"),
    ("age", "double"),
    ("sib_sp", "int"),
    ("parch", "int"),
    ("fare", "double"),
    ("embarked", "string"),
    ("cabin", "string"),
    ("survived", "int"),
)


def _profile_sql() -> str:
    parts = []
    for c, t in PASSENGER_COLUMNS:
        v = f"CASE WHEN NOT isnan({c}) THEN {c} END" if t == "double" else c
        parts.append(f"SELECT '{c}' AS \"column\", '{t}' AS type, count(*) AS rows, count({v}) AS non_null, "
                     f"count(DISTINCT {v}) AS distinct_values FROM passengers")
    return " UNION ALL ".join(parts)


PASSENGER_PROFILE_SQL = _profile_sql()
