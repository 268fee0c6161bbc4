"""Pack tokenized documents into training sequences of fixed capacity.

Only documents longer than a sequence are cut.  The pieces are packed by
hierarchical best fit: groups of pieces are packed on their own, longest piece
first and each into the fullest sequence that still takes it.  Nearly full
sequences are done.  The others go on as single items, and groups of them are
merged and packed again, until one group is left or nothing merges any more.
A group has a fixed largest size, so no task grows with the input.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattwise.llm.texts import slices, stored
from wattwise.llm.word_ids import word_ids

CAPACITY = 2048
END = 0
#: Items packed together in one task.
GROUP = 100_000
#: A sequence with at most this many free places is done.
NEARLY = 8


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize documents, end each with id 0 and cut those longer than a sequence.

    Returns one row per piece: the document's id, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit).  A null or empty text is one piece holding only the end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                texts = encode([text or "" for text in part.column("text").to_pylist()])
                for key, held in zip(part.column("id").to_pylist(), texts, strict=True):
                    ids = held + end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((key, k, at // 4, len(own) // 4, own))
                kinds = (part.column("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each item, longest first, into the fullest bin that takes it: its bin's number and its offset there.

    Bins are kept by free space; one bit per amount of free space tells which amounts occur.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    occurs = count = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = occurs >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            chosen = free[space].pop()
            if not free[space]:
                occurs ^= 1 << space
        else:
            space, chosen = capacity, count
            count += 1
        bins[i], offsets[i] = chosen, capacity - space
        if space > size:
            free[space - size].append(chosen)
            occurs |= 1 << (space - size)
    return bins, offsets


def _packer(capacity: int, level: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        item, first = np.unique(rows["item"].to_numpy(), return_inverse=True)
        sizes = np.bincount(first, rows["length"].to_numpy(), len(item)).astype(np.int64)
        bins, offsets = best_fit(sizes, capacity)
        fill = np.bincount(bins, sizes)
        number = (level << 56) | (int(key[0]) << 28)
        return rows.assign(
            item=number + bins[first], offset=rows["offset"].to_numpy() + offsets[first], done=(fill >= capacity - NEARLY)[bins[first]]
        )

    return packed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    The rows of a sequence fill it without gaps from offset 0.  All other
    columns are returned as they are.  Equal rows are packed one by one.
    """
    own = "length"
    rest = [c for c in pieces.columns if c != own]
    rows = pieces.select(F.struct(*rest).alias("row"), F.col(own).cast("long"), F.monotonically_increasing_id().alias("item"), F.lit(0).cast("long").alias("offset"), F.lit(False).alias("done"))
    rows = stored(rows.select(F.to_json("row", {"ignoreNullFields": "false"}).alias("row"), "length", "item", "offset", "done"), "pieces")
    schema, finished, level = rows.schema, None, 0
    items = rows.count()
    while True:
        level += 1
        groups = max(1, -(-items // GROUP))
        deal = F.pmod(F.xxhash64(F.lit(level), "item"), F.lit(groups)).alias("deal")
        rows = stored(rows.groupBy(deal).applyInPandas(_packer(capacity, level), schema), f"packed-{level}")
        ready = rows.where("done")
        finished = ready if finished is None else finished.unionByName(ready)
        rows = rows.where("not done")
        left = rows.select("item").distinct().count()
        if groups == 1 or left > 0.99 * items:
            break
        items = left
    kinds = T.StructType([pieces.schema[c] for c in rest])
    packed = finished.unionByName(rows).select(F.from_json("row", kinds).alias("row"), "length", F.col("item").alias("sequence_id"), "offset")
    return packed.select(*(F.col("row")[c].alias(c) if c != own else F.col(own) for c in pieces.columns), "sequence_id", "offset")


def default_tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
