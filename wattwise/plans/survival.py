"""Passenger survival trees: the best single split, a fitted tree, a forest
and the cost-complexity pruning path.

Features are pclass, age with nulls filled by the exact median age, and a
0/1 male indicator from the trimmed, lower-cased sex (null gives 0).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators import trees as TR
from wattwise.plans.tabular import PASSENGER_FEATURES, passenger_features, passengers
from wattwise.session import checkpoint_dir, ship_package

LABEL = "survived"


def passenger_rows(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_dir(spark)
    return passenger_features(passengers(spark, root)).select("passenger_id", *PASSENGER_FEATURES, LABEL)


def survival_best_stump(spark: SparkSession, root: str) -> DataFrame:
    """The single Gini split of largest gain (ties: feature order, then the
    smaller threshold), with the row count and survival share of each side."""
    rows = passenger_rows(spark, root).withColumn("_t", F.lit(0))
    nodes = TR.grow(rows, ["_t"], TR.TreeSpec(PASSENGER_FEATURES, LABEL, max_depth=1))
    root_node = nodes.where(F.col("node") == 0)
    left = nodes.where(F.col("node") == 1).select(F.col("n").alias("ln"), F.col("pos").alias("lp"))
    right = nodes.where(F.col("node") == 2).select(F.col("n").alias("rn"), F.col("pos").alias("rp"))
    names = F.array(*[F.lit(c) for c in PASSENGER_FEATURES])
    return root_node.where(F.col("feature").isNotNull()).crossJoin(left).crossJoin(right).select(
        F.element_at(names, F.col("feature") + 1).alias("feature"),
        "threshold", "gain",
        F.col("ln").cast("long").alias("left_rows"), F.col("rn").cast("long").alias("right_rows"),
        (F.col("lp") / F.col("ln")).alias("left_rate"), (F.col("rp") / F.col("rn")).alias("right_rate"),
    )


SURVIVAL_BEST_STUMP_SQL = """
WITH p AS (
  SELECT CAST(pclass AS DOUBLE) AS pclass, coalesce(age, (SELECT median(age) FROM passengers)) AS age,
    CASE WHEN lower(regexp_replace(sex, '^\\s+|\\s+$', '', 'g')) = 'male' THEN 1.0 ELSE 0.0 END AS sex_male, survived
  FROM passengers
),
l AS (SELECT 0 AS f, 'pclass' AS feature, pclass AS v, survived FROM p
  UNION ALL SELECT 1, 'age', age, survived FROM p UNION ALL SELECT 2, 'sex_male', sex_male, survived FROM p),
tot AS (SELECT count(*) AS n, sum(survived) AS pos FROM p),
d AS (SELECT f, feature, v, count(*) AS nv, sum(survived) AS pv FROM l GROUP BY ALL),
c AS (SELECT f, feature, v, lead(v) OVER w AS v_next, sum(nv) OVER w1 AS nl, sum(pv) OVER w1 AS pl FROM d
  WINDOW w AS (PARTITION BY f ORDER BY v), w1 AS (PARTITION BY f ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
g AS (
  SELECT feature, f, (v + v_next) / 2 AS threshold, nl, n - nl AS nr, pl, pos - pl AS pr,
    (1 - (pos / n) ^ 2 - (1 - pos / n) ^ 2)
    - nl / n * (1 - (pl / nl) ^ 2 - (1 - pl / nl) ^ 2)
    - (n - nl) / n * (1 - ((pos - pl) / (n - nl)) ^ 2 - (1 - (pos - pl) / (n - nl)) ^ 2) AS gain
  FROM c, tot WHERE v_next IS NOT NULL
)
SELECT feature, threshold, gain, CAST(nl AS BIGINT) AS left_rows, CAST(nr AS BIGINT) AS right_rows,
  pl / nl AS left_rate, pr / nr AS right_rate
FROM g WHERE gain > 1e-12 ORDER BY gain DESC, f, threshold LIMIT 1
"""


def survival_tree_fit(spark: SparkSession, root: str, max_depth: int = 5) -> DataFrame:
    """One Gini tree on all passengers; every passenger with its leaf and the
    leaf's survival share."""
    rows = passenger_rows(spark, root)
    cells = TR.combined(rows, [], PASSENGER_FEATURES, LABEL).withColumn("tree", F.lit(0)).checkpoint()
    nodes = TR.grow_combined(cells, ["tree"], TR.TreeSpec(PASSENGER_FEATURES, LABEL, max_depth=max_depth))
    leaves = TR.leaf_of(cells, nodes, ["tree"], PASSENGER_FEATURES, max_depth).select("tree", "node", *PASSENGER_FEATURES)
    shares = nodes.select("tree", "node", (F.col("pos") / F.col("n")).alias("probability"))
    scored = leaves.join(shares, on=["tree", "node"]).checkpoint()
    return TR.with_cell_values(rows, scored, PASSENGER_FEATURES).select(
        "passenger_id", LABEL, F.col("node").cast("int").alias("leaf"), "probability",
        (F.col("probability") > 0.5).cast("int").alias("predicted"))


def survival_forest_fit(spark: SparkSession, root: str, n_trees: int = 100, max_depth: int = 5,
                        seed: int = 42) -> DataFrame:
    """A bootstrap forest with one random candidate feature per split; the
    probability is the mean of the trees' leaf survival shares."""
    ship_package(spark)
    rows = passenger_rows(spark, root)
    cells = TR.combined(rows, [], PASSENGER_FEATURES, LABEL).checkpoint()
    sample = TR.bootstrap(cells, [], PASSENGER_FEATURES, n_trees, seed)
    spec = TR.TreeSpec(PASSENGER_FEATURES, LABEL, max_depth=max_depth, features_per_split=1, seed=seed)
    nodes = TR.grow_combined(sample, ["tree"], spec)
    per_tree = cells.select(*PASSENGER_FEATURES, F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
    leaves = TR.leaf_of(per_tree, nodes, ["tree"], PASSENGER_FEATURES, max_depth)
    shares = nodes.select("tree", "node", (F.col("pos") / F.col("n")).alias("share"))
    scored = leaves.join(shares, on=["tree", "node"]).groupBy(*PASSENGER_FEATURES).agg(F.avg("share").alias("probability"))
    return TR.with_cell_values(rows, scored.checkpoint(), PASSENGER_FEATURES).select(
        "passenger_id", LABEL, "probability", (F.col("probability") > 0.5).cast("int").alias("predicted"))


PRUNE_SCHEMA = "step int, ccp_alpha double, pruned_node int, leaves int, impurity double"


def prune_path(nodes_pdf: pd.DataFrame) -> pd.DataFrame:
    """The steps of weakest-link pruning of one Gini tree; step 0 is the full tree.

    ``ccp_alpha`` is the smallest alpha at which ``pruned_node`` has collapsed;
    ``leaves`` and ``impurity`` describe what is left.
    """
    nodes = TR.node_table(nodes_pdf)
    internal = {k for k, x in nodes.items() if x.split}
    out, alpha, pruned = [], 0.0, None
    for link, node, leaves, impurity in TR.weakest_links(nodes, internal, "gini"):
        out.append((len(out), alpha, pruned, leaves, impurity))
        alpha, pruned = max(alpha, link), node
    out.append((len(out), alpha, pruned, 1, TR.node_impurity(nodes[0].n, nodes[0].pos, "gini")))
    return pd.DataFrame(out, columns=["step", "ccp_alpha", "pruned_node", "leaves", "impurity"])


def survival_tree_prune_path(spark: SparkSession, root: str, max_depth: int = 5) -> DataFrame:
    """Alphas at which the subtrees of a depth-limited Gini tree collapse.

    The node table of each tree is small (at most 2^(depth+1) - 1 rows), so
    the path is computed per tree in a grouped pandas function.
    """
    ship_package(spark)
    rows = passenger_rows(spark, root).withColumn("_t", F.lit(0))
    nodes = TR.grow(rows, ["_t"], TR.TreeSpec(PASSENGER_FEATURES, LABEL, max_depth=max_depth))
    return nodes.groupBy("_t").applyInPandas(prune_path, PRUNE_SCHEMA)
