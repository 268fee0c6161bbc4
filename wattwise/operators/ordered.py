"""Running sums in a global order without funnelling a group into one task.

A window ``partitionBy(key).orderBy(x)`` puts a whole key in one task; a hot
key then becomes one long sort.  ``prefix_sums`` splits each key into
buckets that are monotone in the order (``bucket`` must never decrease as
the order column grows), sums each bucket, turns those small bucket totals
into offsets, and adds them to running sums computed inside each bucket.
The sort work is spread over keys x buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    values: Sequence[str],
    inclusive: bool = False,
) -> DataFrame:
    """Add ``<value>_before`` columns: the sum of ``value`` over the rows of
    the same key that come earlier in ``order`` (and this row too when
    ``inclusive``).  ``order`` must be a strict order within a key."""
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", *[F.coalesce(F.sum(f"_tot_{v}").over(wb), F.lit(0)).alias(f"_off_{v}") for v in values]
    )
    end = 0 if inclusive else -1
    wl = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = b.select(*b.columns, *[F.coalesce(F.sum(v).over(wl), F.lit(0)).alias(f"_loc_{v}") for v in values])
    # the rows lie as this join needs them; Spark might otherwise broadcast them instead of the offsets
    joined = local.join(offsets.hint("merge"), on=[*keys, "_bucket"])
    return joined.select(
        *df.columns, *[(F.col(f"_off_{v}") + F.col(f"_loc_{v}")).alias(f"{v}_before") for v in values]
    )


def range_bucket(df: DataFrame, keys: Sequence[str], value: str, buckets: int = 1024) -> DataFrame:
    """Attach ``_lo``/``_hi`` (per-key min and max of ``value``) so that
    ``range_bucket_col`` can cut each key's range into equal-width buckets."""
    bounds = df.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return df.join(bounds, on=list(keys)) if keys else df.crossJoin(bounds)


def range_bucket_col(value: str, buckets: int = 1024) -> Column:
    span = F.col("_hi") - F.col("_lo")
    return F.when(span > 0, F.least(F.floor((F.col(value) - F.col("_lo")) / span * buckets), F.lit(buckets - 1))).otherwise(
        F.lit(0)
    ).cast("int")
