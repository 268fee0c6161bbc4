"""Periodic runs of words: stretches of a text that repeat themselves at once.

Suffixes of a text that begin alike form classes, which are united in order
of decreasing common prefix, as Kruskal's algorithm unites trees.  Each class
keeps the positions of its suffixes in order.  When two positions become
neighbours at a common prefix of ``l`` words and lie ``q <= l`` words apart,
the ``l + q`` words from the first one on repeat with period ``q``; no smaller
period fits, as its position would lie between them.  So every run is met
once, at its first word.

A text is one row's work, and its memory grows with its words.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattwise.llm.texts import slices

#: A run has at least this many words, and repeats its period at least this often.
WORDS, REPEATS = 6, 4
#: Two positions of a run share at least this many words.
SHARED = WORDS - 1

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOUND = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def repeats_itself(ids: np.ndarray) -> bool:
    """Whether some ``SHARED`` words in a row may occur twice: never false if they do."""
    if len(ids) < WORDS:
        return False
    windows = np.zeros(len(ids) - SHARED + 1, np.uint64)
    for k in range(SHARED):
        windows = windows * _BASE + ids[k : len(windows) + k].astype(np.uint64)
    windows.sort()
    return bool((windows[1:] == windows[:-1]).any())


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in sorted order, and the place of each suffix in it (by prefix doubling)."""
    count, width = len(ids), 1
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(count, np.int64)
        after[: count - width] = rank[width:] + 1
        distinct, rank = np.unique(rank * (count + 1) + after, return_inverse=True)
        if len(distinct) == count:
            order = np.empty(count, np.int64)
            order[rank] = np.arange(count)
            return order, rank
        width *= 2


def common_prefixes(words: list[int], order: list[int], rank: list[int]) -> list[int]:
    """For each place in the order, how many words its suffix shares with the one before (Kasai et al., 2001)."""
    shared, held = [0] * len(order), 0
    words = [*words, -1]
    for i, place in enumerate(rank):
        if place:
            j = order[place - 1]
            while words[i + held] == words[j + held]:
                held += 1
            shared[place] = held
            held -= held > 0
        else:
            held = 0
    return shared


def periodic_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Every run of a text as (start, length, period), by start and then period.

    ``ids`` has one number per word, from 0; equal words have equal numbers.
    """
    if not repeats_itself(ids):
        return []
    order, rank = (x.tolist() for x in sorted_suffixes(ids))
    words = ids.tolist()
    shared = np.array(common_prefixes(words, order, rank))
    places = np.flatnonzero(shared >= SHARED)
    places = places[np.argsort(-shared[places], kind="stable")]
    classes = [[i] for i in range(len(words))]
    runs = []
    for place, level in zip(places.tolist(), shared[places].tolist(), strict=True):
        large, small = classes[order[place - 1]], classes[order[place]]
        if len(large) < len(small):
            large, small = small, large
        for position in small:
            insort(large, position)
        for position in small:
            at = bisect_left(large, position)
            for i, j in zip(large[max(at - 1, 0) : at + 1], large[max(at, 1) : at + 2], strict=False):
                period = j - i
                new = classes[i] is not classes[j]
                if new and period + level >= max(WORDS, REPEATS * period) and (i == 0 or words[i - 1] != words[j - 1]):
                    runs.append((i, period + level, period))
        for position in small:
            classes[position] = large
    return sorted(set(runs), key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def _text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found, collapsed = [], []
            for text in part.column("text").cast(pa.binary()).to_pylist():
                # bytes are split at the space and U+0009 to U+000D, and nowhere else
                words = (text or b"").split()
                number = {word: k for k, word in enumerate(dict.fromkeys(words))}
                runs = periodic_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                collapsed.append(b" ".join(without_repeats(words, runs)))
            columns = [part.column("id"), pa.array(found, _FOUND), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "runs", "collapsed"])


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, its ``runs`` and its ``collapsed`` text.

    * A run is a stretch of consecutive words with smallest period ``q`` (words
      ``q`` apart are identical), of at least 6 words and four periods, that no
      neighbouring word extends.  ``runs`` has its ``start`` (number of its first word, from 0),
      ``length`` and ``period`` in words, by start and then period.
    * ``collapsed`` has all words but those that a run holds after its first
      period, joined by one space.
    * Null and empty texts have no runs and an empty text.  Repeated rows and
      null ids are handled like others; further columns are left out.
    """
    ids = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    found = rows.mapInArrow(_text_runs, f"id {ids}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)
