"""Whitened embeddings: principal components scaled to unit variance.

Numbers are first rounded down to whole 256ths, so that counts and sums are
exact whatever the order of addition.  The axes come from each distinct vector
once, so copies do not pull them.  Centred rows form a distributed matrix of
blocks; its transposed product with itself gives the scatter, of which the
driver decomposes one square of the vectors' dimension.  A second product
projects all rows.  Blocks move between machines, never whole columns or
the whole matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.texts import stored

COMPONENTS = 4
SCALE = 256
#: Rows in a block of the distributed matrix.
ROWS = 2048
#: Blocks of one matrix product that one task sums up.
BLOCKS_A_TASK = 16
#: A component with less than this share of the variance is rounding noise.
FLAT = 1e-13
#: Whole numbers up to here fit a long; larger ones are taken as this.
LARGEST = float(2**62)


def rounded(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and whole-number vectors; rows whose vector is null, empty or not finite are left out."""
    vector = vectors[vector_column]
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * SCALE))))
    return vectors.where(finite & (F.size(vector) > 0)).select(vectors[id_column].cast("long").alias("id"), whole.alias("x"))


def count_and_sums(distinct: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                # halves of 32 bits cannot overflow when summed
                high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
                columns = [np.arange(x.shape[1]), high, low, np.full(x.shape[1], len(x))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "high", "low", "rows"])

    wide = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low", "rows")]
    sums = distinct.mapInArrow(partial, "place long, high long, low long, rows long").groupBy("place").agg(*wide).orderBy("place").collect()
    return int(sums[0]["rows"]), [(int(r["high"]) << 32) + int(r["low"]) for r in sums]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred_blocks(count: int, sums: list[int]):
    mean = np.array([float(Decimal(s) / count) for s in sums])
    whole = np.array([s // count for s in sums], dtype=np.int64)
    rest = np.array([s % count for s in sums], dtype=np.int64)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            while size >= ROWS:
                rows = pd.concat(held)
                yield block(rows[:ROWS])
                held, size = [rows[ROWS:]], size - ROWS
        if size:
            yield block(pd.concat(held))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(rows["x"].to_numpy())
        # centred as (x - whole) - rest / count, which keeps small differences of large numbers
        centred = (x - whole).astype(np.float64) - rest / count
        if np.square(np.abs(x - mean) * count).sum(axis=1).max() < LARGEST:
            deviations = np.square(count * (x - whole) - rest).sum(axis=1).tolist()
        else:
            exact = [sum((count * int(v) - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
            deviations = [v if v < 2**63 else None for v in exact]
        padded = np.zeros((ROWS, x.shape[1]))
        padded[: len(x)] = centred
        ids = [None if pd.isna(i) else int(i) for i in rows["id"]]
        return pd.DataFrame({"ids": [ids], "deviations": [deviations], "cells": [padded.ravel(order="F").tobytes()]})

    return blocks


def centred_matrix(rows: DataFrame, count: int, sums: list[int], name: str) -> tuple[DataFrame, np.ndarray, BlockMatrix]:
    """Number the centred rows block by block.

    Returns the blocks with the ids of their rows, the blocks' keys in order
    and the distributed matrix.  One key for ``ROWS`` rows reaches the driver.  Rows
    that fill up a partition's last block are zero and add nothing to sums.
    """
    blocks = rows.mapInPandas(_centred_blocks(count, sums), "ids array<long>, deviations array<long>, cells binary")
    blocks = stored(blocks.withColumn("key", F.monotonically_increasing_id()), name)
    keys = np.sort(blocks.select("key").toPandas()["key"].to_numpy())
    size = len(sums)

    def cells(row) -> tuple[tuple[int, int], DenseMatrix]:
        return (int(np.searchsorted(keys, row["key"])), 0), DenseMatrix(ROWS, size, np.frombuffer(row["cells"]))

    matrix = BlockMatrix(blocks.select("key", "cells").rdd.map(cells), ROWS, size, len(keys) * ROWS, size)
    # a product reads its blocks several times, and handing them over from Python costs more than the product
    return blocks, keys, matrix.persist(StorageLevel.MEMORY_AND_DISK)


def scatter(matrix: BlockMatrix, blocks: int) -> np.ndarray:
    """The transposed product of a matrix with itself, summed over groups of blocks in parallel."""
    turned = matrix.transpose()
    # the Python method lacks the number of groups, without which one task would get all blocks
    groups = -(-blocks // BLOCKS_A_TASK)
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _whitened(rows: DataFrame, components: int) -> DataFrame | None:
    """Whiten vectors of one length."""
    distinct = stored(rows.select(F.lit(None).cast("long").alias("id"), "x").distinct(), "distinct-vectors")
    count, sums = count_and_sums(distinct)
    _, keys, fitted = centred_matrix(distinct, count, sums, "fitted-blocks")
    covariance = scatter(fitted, len(keys)) / count
    variance, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    total = float(np.trace(covariance))
    order = [k for k in np.argsort(-variance)[:components] if variance[k] > FLAT * total]
    if not order:
        return None
    turn = axes[:, order] / np.sqrt(variance[order])
    error = float(np.abs(turn.T @ covariance @ turn - np.eye(len(order))).max())
    explained = [float(variance[k]) / total for k in order]

    blocks, keys, matrix = centred_matrix(rows, count, sums, "all-blocks")
    context = rows.sparkSession.sparkContext
    factor = BlockMatrix(context.parallelize([((0, 0), DenseMatrix(len(sums), len(order), turn.ravel(order="F")))], 1), len(sums), len(order))
    projected = matrix.multiply(factor).blocks.map(lambda b: (int(keys[b[0][0]]), b[1].toArray().tolist()))
    values = rows.sparkSession.createDataFrame(projected, "key long, whitened array<array<double>>")
    each = blocks.select("key", "ids", "deviations").join(values, "key")
    held = F.arrays_zip("ids", "deviations", F.slice("whitened", F.lit(1), F.size("ids")).alias("whitened"))
    each = each.select(F.explode(held).alias("r")).select("r.*")
    of = F.posexplode(F.arrays_zip("whitened", F.array(*map(F.lit, explained)).alias("explained"))).alias("place", "c")
    return each.select("ids", "deviations", of).select(
        F.col("ids").alias("id"), (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"),
        F.col("deviations").alias("deviation"), "c.whitened", "c.explained", F.lit(error).alias("identity_error"),
    )


def whiten_embeddings(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and principal component: its id, the ``component`` (from 1, strongest first) and

    * ``n``, the number of distinct vectors that the axes come from;
    * ``deviation``, n squared times the vector's squared distance from their mean, in whole 256ths
      (null if it does not fit a long);
    * ``whitened``, the vector's place on the component, in standard deviations;
    * ``explained``, the component's share of the variance;
    * ``identity_error``, how far the whitened covariance is from the identity.

    Vectors that are null, empty or hold null or non-finite numbers have no rows.  Repeated rows and null ids are kept.  Vectors
    of different lengths are whitened apart.  Components without variance (fewer distinct vectors than components, or all
    on a line) are left out, so an empty table or a single distinct vector gives no rows.
    """
    rows = stored(rounded(vectors, id_column, vector_column), "rounded-vectors")
    found = None
    for (size,) in rows.select(F.size("x").alias("size")).distinct().orderBy("size").collect():
        part = _whitened(rows.where(F.size("x") == size), components)
        if part is not None:
            found = part if found is None else found.unionByName(part)
    if found is None:
        schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        found = vectors.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("id", id_column)
