"""Score texts by their probability under a language model trained on the same collection.

A share of the documents, chosen by a hash of their ids, is held out of all training.

* The base model knows how often each word occurs.  Frequent words are looked
  up in a table of fixed size inside the tasks; the others are joined with
  their counts, so no task needs the whole vocabulary.
* The main model is the causal attention model of ``attention``, over subword
  ids of the lower-cased words.  All training documents give the frequencies
  it starts from, and all train its weights in every round: each task trains
  on its own part, and the weights are averaged after the round.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm import attention as A
from wattwise.llm.texts import hashed_words, slices, stored
from wattwise.llm.word_ids import KnownWords, cut

#: Words whose counts every task holds.
COMMON = 200_000
#: Tokens that one task trains on, and the least number of such tasks.
PART = 1_000_000
TRAINERS = 2
#: The step size of each round of training.
RATES = [0.01, 0.005, 0.002]
#: How the vocabulary file splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _subwords(path: str) -> tuple[Callable[[list[str]], list[bytes]], int]:
    """A function from texts to the packed 16-bit ids of their words, and the free id that ends a text."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    starts = np.zeros(len(ranks), bool)
    starts[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def encode(words: list[bytes]) -> list[bytes]:
        """The ids of each word behind a blank; a token that begins with the blank begins a word."""
        ids = np.array(encoding.encode_ordinary(" " + b" ".join(words).decode()), np.uint16)
        return cut(ids, np.flatnonzero(starts[ids])[1:])

    known = KnownWords(encode)
    return lambda texts: [b"".join(ids) for ids in known.of([t.encode().lower().split() for t in texts])], len(ranks)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of hashed words, given out whenever a million distinct ones are held."""
    held, counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(counts)], names=["word", "n"])

    for batch in batches:
        for part in slices(batch, "text", 16 << 20):
            words, n = np.unique(hashed_words(part.column("text"))[0], return_counts=True)
            held, place = np.unique(np.concatenate([held, words]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(held)).astype(np.int64)
            if len(held) > 1_000_000:
                yield out()
                held, counts = held[:0], counts[:0]
    yield out()


def _encoded(rows: DataFrame, counts: DataFrame, vocabulary: str) -> DataFrame:
    """Each row's subword ids, its number of words, what common words add to its base score, and its other words."""
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    words = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    table = rows.sparkSession.sparkContext.broadcast((words[order], common["n"].to_numpy()[order]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, end = _subwords(vocabulary)
        last = np.array([end], np.uint16).tobytes()
        known, n = table.value
        value = np.append(np.log10(n + 1.0), 0)
        for batch in batches:
            for part in slices(batch, "text"):
                text = pc.fill_null(part.column("text"), "")
                hashes, bounds = hashed_words(text)
                place = np.searchsorted(known, hashes)
                place[place == len(known)] = 0
                hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
                sums = np.append(0, np.cumsum(np.where(hit, value[place], 0)))
                hits = np.append(0, np.cumsum(hit))
                rest = pa.ListArray.from_arrays(pa.array(bounds - hits[bounds], pa.int32()), pa.array(hashes[~hit].view(np.int64)))
                ids = pa.array([x + last for x in subwords(text.to_pylist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), part.column("held_out"), ids, pa.array(np.diff(bounds)), pa.array(np.diff(hits[bounds])), pa.array(np.diff(sums[bounds])), rest],
                    names=["row", "id", "held_out", "ids", "n_words", "n_common", "common_score", "rest"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"row long, id {kind}, held_out boolean, ids binary, n_words long, n_common long, common_score double, rest array<long>")


def _id_counts(encoded: DataFrame, size: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.uint16), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    sums = encoded.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size, np.int64)
    total[sums["token"].to_numpy()] = sums["n"].to_numpy()
    return total


def _sequences(column: pa.Array, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ids of texts end to end, the symbols before and at each place, and the texts' lengths."""
    held = column.to_pylist()
    lengths = np.array([len(x) // 2 for x in held], np.int64)
    ids = np.frombuffer(b"".join(held), np.uint16)
    targets = symbols[ids]
    inputs = np.append(targets[-1:], targets[:-1])
    return ids, inputs, targets, lengths


def _summed(parts: pa.Table) -> pa.Table:
    """The steps of some trainers and the sum of their weights, each times its steps."""
    parts = parts.sort_by("part")
    total = sum(n * np.frombuffer(w, np.float32).astype(np.float64) for n, w in zip(parts["steps"].to_pylist(), parts["weights"].to_pylist(), strict=True))
    return pa.table({"part": parts["part"][:1], "steps": [sum(parts["steps"].to_pylist())], "total": pa.array([total.tobytes()], pa.binary())})


def _train(texts: DataFrame, weights: A.Weights, symbols: np.ndarray, rate: float) -> A.Weights:
    """One round: every part of the texts trains its own weights, and the average counts by steps.

    Sums of about as many trainers as there are sums reach the driver, so it
    holds the square root of their number.
    """
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, draw = A.Trainer(shared.value, rate), np.random.default_rng(3)
        for batch in batches:
            for part in slices(batch, "ids", 1 << 20):
                _, inputs, targets, lengths = _sequences(part.column("ids"), symbols)
                places, scored, _ = A.windows(lengths)
                order = draw.permutation(len(places))
                for at in range(0, len(order), A.BATCH):
                    chosen = order[at : at + A.BATCH]
                    trainer.step(inputs[places[chosen]], targets[places[chosen]], scored[chosen])
        flat = np.concatenate([v.ravel() for v in trainer.weights.values()])
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([trainer.steps]), pa.array([flat.tobytes()], pa.binary())], names=["part", "steps", "weights"])

    groups = math.isqrt(texts.rdd.getNumPartitions()) + 1
    parts = texts.mapInArrow(run, "part long, steps long, weights binary").where("steps > 0")
    sums = parts.groupBy(F.col("part") % groups).applyInArrow(_summed, "part long, steps long, total binary").collect()
    if not sums:
        return weights
    total = sum(np.frombuffer(s["total"], np.float64) for s in sorted(sums, key=lambda s: s["part"]))
    flat = (total / sum(s["steps"] for s in sums)).astype(np.float32)
    ends = np.cumsum([v.size for v in weights.values()])[:-1]
    return {k: x.reshape(v.shape) for (k, v), x in zip(weights.items(), np.split(flat, ends), strict=True)}


def _scored(encoded: DataFrame, weights: A.Weights, symbols: np.ndarray, rare: np.ndarray) -> DataFrame:
    """The log10 probability of each row; ``rare`` has what an id adds to the probability of the shared symbol."""
    shared = encoded.sparkSession.sparkContext.broadcast((weights, symbols, rare))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, own, more = shared.value
        for batch in batches:
            for part in slices(batch, "ids", 1 << 20):
                ids, inputs, targets, lengths = _sequences(part.column("ids"), own)
                inputs[np.append(0, np.cumsum(lengths))[:-1]] = own[-1]
                places, scored, text = A.windows(lengths)
                total = np.zeros(len(lengths))
                for at in range(0, len(places), 256):
                    p, s = places[at : at + 256], scored[at : at + 256]
                    found = A.log_probabilities(w, inputs[p], targets[p], s) + more[ids[p[s]]]
                    total += np.bincount(np.repeat(text[at : at + 256], s.sum(axis=1)), found, len(lengths))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(total / np.log(10))], names=["row", "score"])

    return encoded.select("row", "ids").mapInArrow(score, "row long, score double")


def score_texts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its base score and its model score, both log10 probabilities of the whole text.

    Tokens are the lower-cased words and one end.  Returns the id, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` and ``score``.  A null or empty text is only an end; a null
    id is not held out; repeated rows are scored, and trained on, each by itself.
    """
    held = F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), held.alias("held_out"))
    training = rows.where("not held_out")
    counts = stored(training.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()

    encoded = stored(_encoded(rows.withColumn("row", F.monotonically_increasing_id()), counts, vocabulary), "encoded")
    learning = encoded.where("not held_out")
    ends = learning.count()
    tokens, distinct = totals["n"] + ends, totals["words"] + (ends > 0)

    size = _subwords(vocabulary)[1] + 1
    frequency = _id_counts(learning, size)
    own = np.append(np.argsort(-frequency[:-1], kind="stable")[: A.OTHER - 1], size - 1)
    symbols = np.full(size, A.OTHER)
    symbols[own] = np.arange(len(own))
    rest = np.where(symbols == A.OTHER, frequency + 1, 0)
    rare = np.log(np.where(rest > 0, rest / rest.sum(), 1))
    weights = A.initial(np.bincount(symbols, frequency, A.SYMBOLS))
    trainers = max(TRAINERS, -(-int(frequency.sum()) // PART))
    dealt = stored(learning.select("ids").repartition(trainers), "training")
    for rate in RATES:
        weights = _train(dealt.coalesce(trainers), weights, symbols, rate)

    other = encoded.select("row", F.explode("rest").alias("word")).join(counts, "word").groupBy("row")
    other = other.agg(F.count("*").alias("n_other"), F.sum(F.log10(F.col("n") + 1.0)).alias("other_score"))
    scores = stored(_scored(encoded, weights, symbols, rare), "scores")
    joined = encoded.select("row", "id", "held_out", "n_words", "n_common", "common_score").join(other, "row", "left").join(scores, "row")
    n_tokens = F.col("n_words") + 1
    base = F.col("common_score") + F.coalesce("other_score", F.lit(0.0)) + F.log10(F.lit(ends + 1.0)) - n_tokens * F.log10(F.lit(float(tokens + distinct + 1)))
    return joined.select(
        F.col("id").alias(id_column), "held_out", n_tokens.alias("n_tokens"),
        (F.col("n_common") + F.coalesce("n_other", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )
