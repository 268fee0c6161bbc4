"""What the text operators share: words, hashes of words, slices of Arrow
batches and intermediate tables.

A word is a run of characters other than the space and U+0009 to U+000D.
Comparisons ignore the case of A-Z only, so bytes of UTF-8 text can be
lower-cased and split without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.session import work_dir

BREAK = r"[\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back.

    The files cut the lineage: a lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_array(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAK), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, however often the body names it."""
    return F.transform(F.array(value), body).getItem(0)


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of the column, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that near values give unrelated ones."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.full(1 << bits, _BASE, dtype=np.uint64))


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and where each row begins and ends in them."""
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] if ends[0] < ends[-1] else np.empty(0, np.uint8)
    return raw, ends - ends[0]


def may_have_long_words(column: pa.Array, size: int) -> np.ndarray:
    """Whether each row may have a word of at least ``size`` bytes: never false if it has one."""
    raw, ends = _bytes(pc.fill_null(column, ""))
    breaks = np.concatenate([[-1], np.flatnonzero(_SPACE[raw]), [len(raw)]])
    long = np.flatnonzero(np.diff(breaks) > size)
    counts = np.zeros(len(ends), np.int64)
    np.add.at(counts, np.searchsorted(ends, breaks[long] + 1, side="right") - 1, 1)
    np.add.at(counts, np.searchsorted(ends, breaks[long + 1], side="left"), -1)
    return np.cumsum(counts)[:-1] > 0


def hashed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-cased words of a text column, and where each row's words begin.

    Row i has the hashes ``bounds[i]`` to ``bounds[i + 1]``.
    """
    raw, ends = _bytes(pc.fill_null(column, ""))
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = ends[:-1][ends[:-1] < len(raw)]
    first[rows] = inside[rows]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, ends)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    skip = starts[0]
    raw, inside, starts = raw[skip:], inside[skip:], starts - skip
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    powers = _powers(max(12, int(place.max()).bit_length()))
    terms = (_LOWER[raw] + np.uint64(1)) * powers[place]
    terms[~inside] = 0
    return mixed(np.add.reduceat(terms, starts)), bounds
