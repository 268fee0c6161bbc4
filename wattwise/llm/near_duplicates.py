"""Near-duplicate documents by an LSH forest over MinHash signatures.

The set of a document is its distinct runs of five words; two documents are
linked when their sets have a Jaccard similarity of 0.75 or more.

1. One pass over the texts gives each document 80 MinHash values and a hash of
   its whole set.  Equal sets collapse to their smallest id.
2. Each of 20 trees sorts the documents by its own sequence of MinHash values.
   Documents with a long common prefix stand next to each other, so each is
   compared with its nearest neighbours in that order.  The depth adapts by
   itself: in a sparse region three common values are enough, in a crowded
   one only the longest prefixes stay near.
3. Candidates are confirmed on their full sets: first each document against
   the smallest one of its group of close candidates, then every candidate
   pair with a document that the first comparison has not linked.
4. In a crowded region a document has more rows with its prefix than
   neighbours.  There each document is compared with the one that has the most
   links, and then every document still apart from the largest group with all
   others.  This last search is dealt out in tiles of bounded size.

A pair at the threshold shares three values in at least one tree with a
probability above 0.9999.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.components import components
from wattwise.llm.texts import hashed_words, mixed, slices, stored

SHINGLE = 5
PERCENT = 75
TREES = 20
STEP = 4
FUNCTIONS = TREES * STEP
DEPTH = 8
PREFIX = 3
CLOSE = 6
NEIGHBOURS = 6
#: Shingles on one side of a tile, on average.
TILE = 300_000

_SEEDS = mixed(np.arange(1, FUNCTIONS + 1, dtype=np.uint64))
_ORDER = mixed(np.arange(101, 101 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and where each text's set begins."""
    words, bounds = hashed_words(column)
    count = np.diff(bounds)
    runs = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        runs[: len(words) - k] += words[k:] * _ORDER[k]
    sets = []
    for start, n in zip(bounds[:-1], count, strict=True):
        if n >= SHINGLE:
            own = np.sort(mixed(runs[start : start + n - SHINGLE + 1]))
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif n:
            whole = (words[start : start + n] * _ORDER[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mixed(np.array([whole])))
        else:
            sets.append(words[:0])
    sizes = np.array([len(x) for x in sets], np.int64)
    return np.concatenate(sets) if sets else words[:0], np.append(0, np.cumsum(sizes))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, bounds = shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sizes), FUNCTIONS), ">u4")
            whole = np.zeros(len(sizes), np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                whole[full] = np.add.reduceat(mixed(values ^ np.uint64(0xA5A5A5A5)), starts)
                for k, seed in enumerate(_SEEDS):
                    least = np.minimum.reduceat((values ^ seed) * (seed | np.uint64(1)), starts)
                    signature[full, k] = least >> np.uint64(32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("print"), pa.array(sizes), pa.array(whole.view(np.int64)), pa.array([x.tobytes() for x in signature], pa.binary())],
                names=["id", "print", "n_shingles", "whole", "signature"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows at most NEIGHBOURS places apart whose first PREFIX values agree, from rows in sorted order.

    ``close`` tells whether the first CLOSE values agree as well, and ``next``
    whether the rows of a close pair are adjacent: those pairs alone connect
    what all close pairs connect.
    """
    ids, keys = np.empty(0, np.int64), np.empty((0, CLOSE + 1), np.uint32)
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("values").to_pylist()), np.uint32).reshape(-1, DEPTH)[:, :CLOSE]
        tree = batch.column("tree").to_numpy().astype(np.uint32)
        seen = len(ids)
        ids = np.concatenate([ids, batch.column("id").to_numpy()])
        keys = np.concatenate([keys, np.column_stack([tree, values])])
        found = []
        for k in range(1, NEIGHBOURS + 1):
            later = np.arange(max(seen, k), len(ids))
            same = keys[later] == keys[later - k]
            near = same[:, : PREFIX + 1].all(axis=1) & (ids[later] != ids[later - k])
            close = same.all(axis=1)
            found.append(np.stack([ids[later], ids[later - k], close, close & (k == 1)])[:, near])
        high, low, close, adjacent = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.maximum(high, low)), pa.array(np.minimum(high, low)), pa.array(close.astype(bool)), pa.array(adjacent.astype(bool))],
            names=["a", "b", "close", "next"],
        )
        ids, keys = ids[-NEIGHBOURS:], keys[-NEIGHBOURS:]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values, bounds = shingle_sets(part.column("text"))
            held = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("id"), held], names=["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    one = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    both = one.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    sizes = F.size("x") + F.size("y")
    return both.where((100 + PERCENT) * common >= PERCENT * sizes).select("a", "b")


def _apart(candidates: DataFrame, members: DataFrame, links: DataFrame) -> DataFrame:
    """The candidate pairs that links to hubs have not brought together.

    Close candidates share a hub, so they are together if both are linked to it.
    """
    close, others = candidates.where("close"), candidates.where("not close")
    strays = stored(members.join(links.select(F.col("a").alias("id")), "id", "left_anti"), "strays")
    pairs = [close.join(strays.withColumnRenamed("id", end), end, "left_semi").select("a", "b") for end in ("a", "b")]
    for end in ("a", "b"):
        hubs = links.select(F.col("a").alias(end), F.col("b").alias(f"hub_{end}"))
        others = others.join(hubs, end, "left")
    differ = others.where(F.coalesce("hub_a", "a") != F.coalesce("hub_b", "b")).select("a", "b")
    return pairs[0].unionByName(pairs[1]).unionByName(differ).distinct()


def _crowded(classes: DataFrame) -> DataFrame:
    """The documents of each ``run``, rows of a tree with the same first PREFIX values, that is longer than the neighbours reach."""
    key = lambda t: F.xxhash64(t, F.substring("signature", t * 4 * STEP + 1, F.lit(4 * PREFIX)))
    runs = classes.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), key)).alias("run"))
    return runs.join(runs.groupBy("run").count().where(F.col("count") > NEIGHBOURS + 1).select("run"), "run")


def _hub_pairs(crowded: DataFrame, links: DataFrame) -> DataFrame:
    """Each document of a run with the one that has the most links."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    hubs = crowded.join(degrees, "id").groupBy("run").agg(F.max(F.struct("degree", "id"))["id"].alias("b"))
    pairs = crowded.withColumnRenamed("id", "a").join(hubs, "run").where("a <> b").select("a", "b").distinct()
    return pairs.join(links.select("a", "b").union(links.select("b", "a")), ["a", "b"], "left_anti")


def _tile_links(tile: pa.Table) -> pa.Table:
    """Links from each stray of a tile to one similar document of every other group."""
    tile = tile.combine_chunks()
    held = tile.column("shingles").combine_chunks()
    sizes = np.diff(held.offsets.to_numpy())
    values, place = np.unique(held.flatten().to_numpy(), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    left = tile.column("stray").to_numpy()
    ids, groups = tile.column("id").to_numpy(), tile.column("component").to_numpy()
    others = np.flatnonzero(~left)
    theirs, begins = place[np.repeat(~left, sizes)], np.append(0, np.cumsum(sizes[others]))[:-1]
    marks, found = np.zeros(len(values), bool), [np.empty((2, 0), np.int64)]
    for i in np.flatnonzero(left) if len(others) else ():
        own = place[starts[i] : starts[i + 1]]
        marks[own] = True
        common = np.add.reduceat(marks[theirs], begins, dtype=np.int64)
        marks[own] = False
        like = others[((100 + PERCENT) * common >= PERCENT * (sizes[i] + sizes[others])) & (groups[others] != groups[i])]
        reached = ids[like[np.unique(groups[like], return_index=True)[1]]]
        found.append(np.stack([np.full(len(reached), ids[i]), reached]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": a, "b": b})


def _stray_links(crowded: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between documents of a run that are in different groups so far.

    Strays are outside the largest group of their run.  Each is compared with
    all documents of the run, so no pair of two groups is left out.
    """
    labels = components(links).withColumnRenamed("node", "id")
    sizes = sets.select("id", F.size("shingles").alias("size"))
    rows = crowded.join(sizes, "id").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rows = stored(rows, "crowded-groups")
    groups = rows.groupBy("run", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    runs = groups.groupBy("run").agg(F.max(F.struct("n", "size", "component")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("groups"))
    tiles = lambda size: F.ceil(size / TILE).cast("int")
    runs = runs.where("groups > 1").select("run", F.col("main.component").alias("main"), tiles(F.col("size")).alias("across"), tiles(F.col("size") - F.col("main.size")).alias("down"))
    rows = rows.join(runs, "run")
    salt = lambda n: F.pmod(F.xxhash64("id", "run"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    right = rows.select("run", "id", "component", F.lit(False).alias("stray"), salt("across").alias("column"), every("down").alias("row"))
    left = rows.where("component <> main").select("run", "id", "component", F.lit(True).alias("stray"), every("across").alias("column"), salt("down").alias("row"))
    dealt = left.unionByName(right).join(sets, "id")
    return dealt.groupBy("run", "column", "row").applyInArrow(_tile_links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns one row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id it can reach, its own included) and
    ``kept`` (whether it is that smallest id).

    * A null, empty or blank text has an empty set and is linked with nothing.
    * Fewer than five words count as one run.
    * Rows that repeat an id count as one document and share its group.
    * A row without an id is linked with nothing: its group is null and it is kept.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    known = rows.withColumn("print", F.xxhash64("text"))
    signed = stored(
        known.mapInArrow(_signatures, "id long, print long, n_shingles long, whole long, signature binary"), "signatures"
    )
    first = F.min(F.struct("id", "print", "signature")).alias("first")
    classes = signed.where("n_shingles > 0 and id is not null").groupBy("whole").agg(first)
    classes = stored(classes.select("whole", "first.*"), "classes")

    wide = F.concat("signature", F.substring("signature", 1, 4 * (DEPTH - STEP)))
    values = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.substring(wide, t * 4 * STEP + 1, F.lit(4 * DEPTH)))
    trees = classes.select("id", F.posexplode(values).alias("tree", "values"))
    ordered = trees.repartitionByRange("tree", "values", "id").sortWithinPartitions("tree", "values", "id")
    pairs = ordered.mapInArrow(_neighbours, "a long, b long, close boolean, next boolean")
    candidates = stored(pairs.groupBy("a", "b").agg(F.bool_or("close").alias("close"), F.bool_or("next").alias("next")), "candidates")

    groups = components(candidates.where("next"))
    crowded = stored(_crowded(classes), "crowded")
    members = candidates.select(F.explode(F.array("a", "b")).alias("id"))
    members = members.unionByName(crowded.select("id")).distinct()
    texts = classes.join(members, "id").select("id", "print").distinct()
    sets = stored(known.join(texts, ["id", "print"]).dropDuplicates(["id", "print"]).select("id", "text").mapInArrow(_sets, "id long, shingles array<long>"), "sets")
    hub = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    links = stored(_confirmed(hub, sets), "hub-links")
    links = stored(links.unionByName(_confirmed(_apart(candidates, members, links), sets)), "near-links")
    links = stored(links.unionByName(_confirmed(_hub_pairs(crowded, links), sets)), "crowded-links")
    links = links.unionByName(_stray_links(crowded, links, sets))

    same = signed.where("n_shingles > 0 and id is not null").join(classes.select("whole", F.col("id").alias("first")), "whole")
    repeats = same.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links.unionByName(repeats))
    component = F.coalesce("component", "id")
    return signed.join(found, signed["id"] == found["node"], "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each group of near-duplicates.

    One row stays of an id that is repeated; rows without an id all stay.
    """
    groups = near_duplicates(docs, id_column, text_column)
    kept = groups.where(F.col("kept") & F.col(id_column).isNotNull()).select(id_column).distinct()
    single = docs.join(kept, id_column, "left_semi").dropDuplicates([id_column])
    return single.unionByName(docs.where(F.col(id_column).isNull()))
