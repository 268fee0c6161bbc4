"""Near-duplicate embeddings by tiled comparison in principal-component order.

Equal vectors collapse to one, with their number.  The rest are rotated to
their principal components and cut into tiles along the first one.  Every
pair of tiles that may hold a link is one task's work:

* Tiles too far apart on the first component are never compared.
* Within a pair of tiles the products are summed over a few leading
  components at a time.  What the remaining components can add is at most the
  product of the two vectors' suffix norms, so a pair is dropped as soon as
  its sum plus that bound is below the threshold.
* What is left is confirmed on the original numbers in double precision.

A task returns how many vectors each vector links to and a few links that keep
its groups connected, never all pairs.  The number of tile pairs can grow with
the square of the number of distinct vectors; their rows are never joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.components import components
from wattwise.llm.texts import stored

COSINE = 0.9
#: Distinct vectors in a tile, about.
TILE = 8192
#: Components summed between two checks of the bound.
STEP = 12
#: Rows of a tile compared at a time.
SLAB = 512
#: Added to bounds, so that rounding never drops a link.
SLACK = 1e-6


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def principal_components(vectors: DataFrame) -> np.ndarray:
    """The principal axes of unit vectors, strongest first, from second moments summed by Spark.

    Only a square matrix of the vectors' dimension reaches the driver.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector").to_pandas())
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    sums = vectors.mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    size = int(len(sums) ** 0.5)
    return np.linalg.eigh(sums.sort_values("place")["value"].to_numpy().reshape(size, size))[1][:, ::-1]


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, cosine: float = COSINE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of two sets of vectors whose cosine reaches the threshold, a slab of the left ones at a time."""
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
    turned = [x @ axes for x in unit]
    suffix = [np.sqrt(np.maximum(np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1], 0)) for x in turned]
    size = axes.shape[0]
    for start in range(0, len(left), SLAB):
        rows, columns = np.arange(start, min(start + SLAB, len(left))), np.arange(len(right))
        total = np.zeros((len(rows), len(columns)))
        for at in range(0, size, STEP):
            total += turned[0][rows, at : at + STEP] @ turned[1][columns, at : at + STEP].T
            if at + STEP >= size:
                break
            open_pairs = total + np.outer(suffix[0][rows, at + STEP], suffix[1][columns, at + STEP]) >= cosine - SLACK
            if not open_pairs.any():
                total = total[:0]
                break
            in_rows, in_columns = open_pairs.any(axis=1), open_pairs.any(axis=0)
            rows, columns, total = rows[in_rows], columns[in_columns], total[np.ix_(in_rows, in_columns)]
        i, j = np.nonzero(total >= cosine - SLACK)
        if len(i):
            i, j = rows[i], columns[j]
            exact = np.concatenate([np.einsum("ij,ij->i", unit[0][i[k : k + 65536]], unit[1][j[k : k + 65536]]) for k in range(0, len(i), 65536)])
            yield i[exact >= cosine], j[exact >= cosine]


def merged_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give both ends of every pair the same label: the smallest label of their group."""
    while len(i):
        one, other = labels[i], labels[j]
        apart = one != other
        i, j, one, other = i[apart], j[apart], one[apart], other[apart]
        parent = np.arange(len(labels))
        np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        labels = parent[labels]
    return labels


def _tile_links(axes: np.ndarray, cosine: float):
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """For each linked vector of a pair of tiles: how many rows it links to there, and a link into its group."""
        first, second = key
        left = rows[rows["tile"] == first]
        right = left if first == second else rows[rows["tile"] == second]
        shift = 0 if first == second else len(left)
        both = left if first == second else pd.concat([left, right])
        copies, counts, labels = both["copies"].to_numpy(), np.zeros(len(both), np.int64), np.arange(len(both))
        if len(left) and len(right):
            for i, j in linked_pairs(_matrix(left["vector"]), _matrix(right["vector"]), axes, cosine):
                if first == second:
                    i, j = i[i < j], j[i < j]
                j = j + shift
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
                labels = merged_labels(labels, i, j)
        hit, ids = counts > 0, both["first"].to_numpy()
        return pd.DataFrame({"key": both["key"].to_numpy()[hit], "links": counts[hit], "a": ids[hit], "b": ids[labels[hit]]})

    return compare


def _tiled(vectors: DataFrame, axis: np.ndarray, cosine: float) -> DataFrame:
    """Each vector once for every pair of tiles it takes part in: ``tile`` is its own, ``low`` and ``high`` are the pair.

    Tiles are ranges of the angle to the first axis, and two vectors are at
    least as far apart as these angles are.  A range that holds too many
    vectors is split by hash.
    """
    dot = F.aggregate(F.zip_with("vector", F.array(*map(F.lit, axis.tolist())), lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = stored(vectors.withColumn("angle", F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot / norm)))), "angles")
    ranges = -(-rows.count() // TILE)
    cuts = rows.agg(F.percentile_approx("angle", F.array(*(F.lit(k / ranges) for k in range(1, ranges))), F.lit(10_000))).first()[0] if ranges > 1 else []
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("angle"))) if cuts else F.lit(0)
    rows = rows.withColumn("range", place)
    held = rows.groupBy("range").agg(F.min("angle"), F.max("angle"), F.count("*")).orderBy("range").collect()
    bounds, base, parts = [], {}, {}
    for number, low, high, count in held:
        base[number], parts[number] = len(bounds), -(-count // (2 * TILE))
        bounds += [(low, high)] * parts[number]
    reach = float(np.arccos(cosine)) + SLACK
    last = [max(t for t in range(s, len(bounds)) if bounds[t][0] - bounds[s][1] <= reach) for s in range(len(bounds))]
    first = [min(r for r in range(s + 1) if last[r] >= s) for s in range(len(bounds))]
    of = lambda values, at: F.get(F.array(*map(F.lit, values)), at)
    spread = lambda table: [table.get(k, 1) for k in range(max(table) + 1)]
    tile = of(spread(base), F.col("range")) + F.pmod(F.xxhash64("vector"), of(spread(parts), F.col("range")).cast("long")).cast("int")
    rows = rows.withColumn("tile", tile)
    other = F.explode(F.sequence(of(first, F.col("tile")), of(last, F.col("tile")))).alias("other")
    rows = rows.select("key", "first", "copies", "vector", "tile", other)
    return rows.select("key", "first", "copies", "vector", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))


def link_embeddings(vectors: DataFrame, cosine: float = COSINE, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links`` (other rows with a cosine of at least ``cosine``),
    ``component_id`` (the smallest id it can reach, its own included) and ``kept`` (whether it is that id).

    * Vectors that are null, empty, zero or hold null or non-finite numbers
      link with nothing, and neither do vectors without an id.
    * Vectors of different lengths do not link.
    * Rows that repeat an id count as separate vectors of one group.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.coalesce(finite & F.exists(vector_column, lambda x: x != 0), F.lit(False)) & F.col(id_column).isNotNull()
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(usable, F.col(vector_column).cast("array<double>")).alias("vector"))
    same = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    same = stored(same.withColumn("key", F.monotonically_increasing_id()), "distinct-vectors")
    found = None
    for (size,) in same.select(F.size("vector")).distinct().collect():
        own = same.where(F.size("vector") == size)
        axes = principal_components(own)
        pairs = _tiled(own, axes[:, 0], cosine).groupBy("low", "high")
        links = pairs.applyInPandas(_tile_links(axes, cosine), "key long, links long, a long, b long")
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    more = found.groupBy("key").agg(F.sum("links").alias("more"))
    classes = same.join(more, "key", "left").select(F.col("vector").alias("held"), "first", (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"))
    counted = rows.join(classes, F.col("vector") == F.col("held"), "left")
    counted = stored(counted.select("id", "first", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")), "vector-counts")
    repeats = counted.where("first <> id").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = components(found.select("a", "b").unionByName(repeats))
    component = F.coalesce("component", "id")
    return counted.join(groups, counted["id"] == groups["node"], "left").select(
        F.col("id").alias(id_column), "n_links", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
