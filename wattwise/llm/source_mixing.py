"""Mix sources to target weights by Poisson replication.

Every source has a repetition rate: its target share of the mixture divided
by the share it has.  A document is repeated a random number of times with
that mean, drawn from the Poisson distribution by inverting it at a hash of
the seed and the document.  The draw needs no order, no counter and no second
pass, and a rerun gives the same mixture.  The copies are then shuffled over
all partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.llm.texts import let, stored

#: Larger rates are drawn as the sum of several draws with at most this mean.
LARGEST_MEAN = 8.0
#: The chance of more copies than this in one draw is below 2**-53, the step of the uniform number.
LARGEST_DRAW = 52


def tempered_weights(docs: DataFrame, power: float = 0.7, source_column: str = "source") -> DataFrame:
    """Target weights ``(source, weight)`` in proportion to a power of each source's number of documents.

    A power below 1 raises small sources and lowers large ones.
    """
    counts = docs.groupBy(F.col(source_column).alias("source")).agg(F.count("*").alias("n"))
    return counts.select("source", F.pow("n", F.lit(power)).alias("weight"))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) from the upper 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def poisson_draw(mean: Column, *key: Column) -> Column:
    """A Poisson number with the given mean, fixed by the key."""
    draws = F.greatest(F.ceil(mean / LARGEST_MEAN), F.lit(1)).cast("int")

    def inverted(x: Column) -> Column:
        terms = [F.exp(-x["mean"]) * F.pow(x["mean"], F.lit(k)) / float(math.factorial(k)) for k in range(LARGEST_DRAW)]
        steps = F.aggregate(
            F.array(*terms),
            F.struct(F.lit(0.0).alias("below"), F.lit(0).alias("n")),
            lambda a, p: F.struct((a["below"] + p).alias("below"), (a["n"] + (a["below"] + p <= x["u"]).cast("int")).alias("n")),
        )
        return steps["n"]

    one = lambda i: let(F.struct((mean / draws).alias("mean"), _uniform(*key, i).alias("u")), inverted)
    return F.aggregate(F.transform(F.sequence(F.lit(1), draws), one), F.lit(0), lambda a, n: a + n)


def mix_sources(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 17, id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """Repeat and shuffle documents so that each source has its target share.

    ``weights`` has ``source`` and ``weight``; the weights are put in
    proportion to each other over the sources that occur.  The mixture has
    about ``size`` times as many documents as the input.  Returns the columns
    of ``docs``, one row per copy.

    * Documents without a source form a source of their own.
    * A source with no weight, or a null, negative or zero one, is left out.
    * Rows that repeat an id are drawn together, and a null id counts as one id.
    """
    counts = stored(docs.groupBy(F.col(source_column).alias("source")).agg(F.count("*").alias("n")), "source-counts")
    wanted = weights.where("weight > 0").groupBy("source").agg(F.max("weight").alias("weight"))
    known = stored(counts.join(wanted, counts["source"].eqNullSafe(wanted["source"])).select(counts["source"], "n", "weight"), "source-weights")
    rows, weight = counts.agg(F.sum("n")).first()[0], known.agg(F.sum("weight")).first()[0]
    rates = known.select("source", (F.lit(size * (rows or 0)) * F.col("weight") / F.lit(weight) / F.col("n")).alias("rate"))

    drawn = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(source_column).alias("of"))
    drawn = drawn.join(rates, F.col("of").eqNullSafe(F.col("source")))
    times = poisson_draw(F.col("rate"), F.lit(seed), F.col("id"))
    copies = drawn.select("row", "id", F.explode(F.sequence(F.lit(0), times)).alias("copy")).where("copy > 0")
    place = copies.withColumn("place", F.xxhash64(F.lit(seed), F.lit("place"), "id", "copy"))
    return place.repartition("place").sortWithinPartitions("place").select("row.*")
