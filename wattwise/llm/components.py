"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the long columns ``a`` and ``b``, in any order and number.
    Returns one row ``(node, component)`` for each node that has a link to
    another one; null ends and links from a node to itself are left out.

    Each round first hangs the larger neighbours of every node on its
    smallest neighbour, then the smaller ones.  Paths at least halve, so the
    number of rounds follows the logarithm of the longest path.  Only pairs of
    numbers are shuffled; a node with very many links is spread by the
    partial aggregation and by Spark's handling of skewed joins.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = stored(pairs.where("a <> b").distinct(), "links")
    seen = None
    while True:
        ends = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
        pairs = _hang(ends, "b > a").where("a <> b").distinct()
        pairs = stored(_hang(pairs, "true", own=True).where("a <> b").distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = pairs.select(F.col("b").alias("a")).distinct().select("a", F.col("a").alias("b"))
    return pairs.unionByName(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))


def _hang(ends: DataFrame, which: str, own: bool = False) -> DataFrame:
    """Link the chosen neighbours of each node, and with ``own`` the node itself, to the smallest of them all."""
    least = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = ends.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))) if own else moved
