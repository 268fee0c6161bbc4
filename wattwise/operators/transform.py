"""Fitted feature transformers and small cleaning steps.

Each transformer is fitted on some rows and applied to others.  A fitted
transformer holds only per-column statistics (a handful of numbers per
column), gathered by one aggregate, so applying it is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators.ordered import prefix_sums, range_bucket, range_bucket_col
from wattwise.sources import write_table


# ---------------------------------------------------------------- cleaning

def sentinels_to_null(df: DataFrame, values: Sequence[str] = ("?",), cols: Sequence[str] | None = None) -> DataFrame:
    """Whole string cells equal to a sentinel become null."""
    string_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    targets = [c for c in (cols or string_cols) if c in string_cols]
    return df.select(
        *[F.when(F.col(c).isin(*values), F.lit(None)).otherwise(F.col(c)).alias(c) if c in targets else F.col(c)
          for c in df.columns]
    )


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.na.drop("any", subset=list(cols) if cols else None)


def strict_double(c: str) -> Column:
    """Cast to double; text that is not a number fails the job instead of
    silently becoming null."""
    parsed = F.col(c).try_cast("double")
    return F.when(F.col(c).isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"not a number in column {c}: "), F.col(c).cast("string")))
    ).cast("double").alias(c)


def cast_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[strict_double(c) if c in cols else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- exact order statistics

def exact_quantile(df: DataFrame, col: str, p: float) -> float | None:
    """Exact p-quantile with linear interpolation at position p*(n-1).

    Values are reduced to distinct values with counts, the count of values
    below each distinct value is a bucketed running sum, and only the (at
    most two) distinct values covering the wanted ranks reach the driver.
    NaN is treated as missing.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    n = counts.agg(F.sum("c")).first()[0]
    if not n:
        return None
    pos = Fraction(str(p)) * (n - 1)
    lo_rank, hi_rank = pos.numerator // pos.denominator, -((-pos.numerator) // pos.denominator)
    ranged = range_bucket(counts.withColumn("_k", F.lit(1)), ["_k"], "v")
    pref = prefix_sums(ranged, ["_k"], range_bucket_col("v"), ["v"], ["c"])
    hits = pref.where(
        ((F.col("c_before") <= lo_rank) & (F.col("c_before") + F.col("c") > lo_rank))
        | ((F.col("c_before") <= hi_rank) & (F.col("c_before") + F.col("c") > hi_rank))
    ).select("v", "c_before", "c").collect()

    def at(rank):
        for r in hits:
            if r["c_before"] <= rank < r["c_before"] + r["c"]:
                return r["v"]
        raise RuntimeError("rank not found")

    lo, hi = at(lo_rank), at(hi_rank)
    frac = float(pos - lo_rank)
    return lo + (hi - lo) * frac


@dataclass
class MedianImputer:
    """Fill nulls with the exact median (mean of the middle two for an even count)."""

    cols: Sequence[str]

    def fit(self, df: DataFrame) -> "MedianImputerModel":
        return MedianImputerModel({c: exact_quantile(df, c, 0.5) for c in self.cols})


@dataclass
class MedianImputerModel:
    medians: dict

    def transform(self, df: DataFrame, flag_suffix: str | None = None) -> DataFrame:
        out = df
        for c, m in self.medians.items():
            if flag_suffix:
                out = out.withColumn(f"{c}{flag_suffix}", F.col(c).isNull())
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(m).cast(df.schema[c].dataType)))
        return out


# ---------------------------------------------------------------- standardising

@dataclass
class Standardizer:
    """(x - mean) / population std, fitted on the given rows; std 0 becomes 1."""

    cols: Sequence[str]

    def fit(self, df: DataFrame) -> "StandardizerModel":
        aggs = []
        for c in self.cols:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        stats = {}
        for c in self.cols:
            s = row[f"s_{c}"]
            stats[c] = (row[f"m_{c}"], s if s not in (None, 0.0) else 1.0)
        return StandardizerModel(stats)


@dataclass
class StandardizerModel:
    stats: dict

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[((F.col(c) - F.lit(self.stats[c][0])) / F.lit(self.stats[c][1])).alias(c) if c in self.stats
              else F.col(c) for c in df.columns]
        )


def save_scaling(spark: SparkSession, scaler: StandardizerModel, path: str) -> None:
    write_table(spark.createDataFrame([(c, float(m), float(s)) for c, (m, s) in scaler.stats.items()], "feature string, mean double, deviation double"), path)


def load_scaling(spark: SparkSession, path: str) -> StandardizerModel:
    return StandardizerModel({r["feature"]: (r["mean"], r["deviation"]) for r in spark.read.parquet(path).collect()})


# ---------------------------------------------------------------- categorical

def normalized_text(c: str) -> Column:
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


@dataclass
class DummyEncoder:
    """One 0/1 column per level of a string column, named ``<col>_<level>``.

    Levels are the sorted distinct normalised values (trimmed, lower case);
    with ``drop_first`` the first level has no column; null gives all zeros.
    The number of levels is checked against ``max_levels`` before any level
    list reaches the driver.
    """

    col: str
    drop_first: bool = True
    max_levels: int = 1000

    def fit(self, df: DataFrame) -> "DummyEncoderModel":
        levels_df = df.select(normalized_text(self.col).alias("v")).where(F.col("v").isNotNull()).distinct()
        levels = [r["v"] for r in levels_df.limit(self.max_levels + 1).collect()]
        if len(levels) > self.max_levels:
            raise ValueError(f"{self.col} has more than {self.max_levels} levels")
        levels = sorted(levels)
        return DummyEncoderModel(self.col, levels[1:] if self.drop_first else levels)


@dataclass
class DummyEncoderModel:
    col: str
    levels: list

    def transform(self, df: DataFrame, keep: bool = False) -> DataFrame:
        norm = normalized_text(self.col)
        dummies = [F.coalesce((norm == F.lit(v)).cast("int"), F.lit(0)).alias(f"{self.col}_{v}") for v in self.levels]
        base = df.columns if keep else [c for c in df.columns if c != self.col]
        return df.select(*base, *dummies)


@dataclass
class LabelIndexer:
    """Sorted distinct label values become 0..K-1 (numeric order for numbers)."""

    col: str
    max_classes: int = 10000

    def fit(self, df: DataFrame) -> "LabelIndexerModel":
        vals = df.select(self.col).where(F.col(self.col).isNotNull()).distinct().limit(self.max_classes + 1).collect()
        if len(vals) > self.max_classes:
            raise ValueError(f"{self.col} has more than {self.max_classes} classes")
        return LabelIndexerModel(self.col, sorted(r[0] for r in vals))


@dataclass
class LabelIndexerModel:
    col: str
    labels: list

    def transform(self, df: DataFrame, out: str | None = None) -> DataFrame:
        m = F.create_map(*[x for i, v in enumerate(self.labels) for x in (F.lit(v), F.lit(i))])
        return df.withColumn(out or f"{self.col}_index", m[F.col(self.col)].cast("int"))

    def inverse(self, c: Column) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in self.labels]), c.cast("int") + 1)


def feature_array(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return df.withColumn(out, F.array(*[F.col(c).cast("double") for c in features]))


def expand_features(df: DataFrame, array_col: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Named columns from an array column (a feature matrix stored row-wise)."""
    return df.select(*keep, *[F.col(array_col)[i].alias(n) for i, n in enumerate(names)])


def sort_by_time(df: DataFrame, time: str, keys: Sequence[str] = ()) -> DataFrame:
    """Rows ordered by series key and time, for presentation only."""
    return df.orderBy(*keys, time)
