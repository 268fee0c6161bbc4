"""Time-series features over keyed series.

Every series (a zone, a meter) is ordered by its time column plus optional
tie-breakers.  Lags count rows, not hours: after a gap, ``lag_24`` is not the
same hour of the previous day.  Rolling statistics need a full frame; a
partial frame gives null rather than a partial mean.

All window expressions share one partitioning and ordering, so Spark sorts
each series once.  A series is one window partition; for hourly series the
partition is bounded by the hours in the covered span, not by the number of
raw rows, so a hot zone or meter cannot create an unbounded task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions.calendar import hour_cos, hour_of, hour_sin, is_workday, month_of

FEATURES = (
    "hour",
    "month",
    "is_workday",
    "hour_sin",
    "hour_cos",
    "lag_1",
    "lag_24",
    "lag_48",
    "rolling_mean_24",
    "rolling_std_24",
)


def require_columns(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")


def series_window(keys: Sequence[str], time: str, tiebreak: Sequence[str] = ()):
    return Window.partitionBy(*keys).orderBy(time, *tiebreak)


def lag_columns(value: str, w, lags: Sequence[int] = (1, 24, 48)) -> list[Column]:
    return [F.lag(value, n).over(w).alias(f"lag_{n}") for n in lags]


def rolling(value: str, w, size: int = 24, stat: str = "mean", include_current: bool = True) -> Column:
    """Rolling mean or sample standard deviation over ``size`` rows.

    With ``include_current`` the frame is this row and the ``size - 1`` rows
    before it; otherwise it is the ``size`` rows before this row.  The result
    is null until the frame holds ``size`` values.
    """
    frame = w.rowsBetween(-(size - 1), 0) if include_current else w.rowsBetween(-size, -1)
    agg = F.avg(value) if stat == "mean" else F.stddev_samp(value)
    return F.when(F.count(value).over(frame) == size, agg.over(frame))


def calendar_columns(time: str) -> list[Column]:
    return [
        hour_of(time).alias("hour"),
        month_of(time).alias("month"),
        is_workday(time).alias("is_workday"),
        hour_sin(time).alias("hour_sin"),
        hour_cos(time).alias("hour_cos"),
    ]


def forecast_features(
    df: DataFrame,
    value: str,
    time: str,
    keys: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    include_current: bool = True,
    drop_incomplete: bool = True,
) -> DataFrame:
    """Add the ten forecasting features to each row of each series.

    Rows lacking any feature (each series' first 48 rows) are dropped unless
    ``drop_incomplete`` is false.
    """
    require_columns(df, value, time, *keys)
    w = series_window(keys, time, tiebreak)
    out = df.select(
        *df.columns,
        *calendar_columns(time),
        *lag_columns(value, w),
        rolling(value, w, 24, "mean", include_current).alias("rolling_mean_24"),
        rolling(value, w, 24, "std", include_current).alias("rolling_std_24"),
    )
    if drop_incomplete:
        out = out.na.drop("any", subset=list(FEATURES))
    return out


def split_at(df: DataFrame, time: str, cutoff) -> tuple[DataFrame, DataFrame]:
    """History (time < cutoff) and future (time >= cutoff)."""
    c = F.lit(cutoff).cast("timestamp_ntz") if isinstance(cutoff, str) else F.lit(cutoff)
    return df.where(F.col(time) < c), df.where(F.col(time) >= c)


def with_history(history: DataFrame, future: DataFrame) -> DataFrame:
    """Put history and future back together so windows can see the history."""
    return history.unionByName(future)


def series_positions(df: DataFrame, time: str, keys: Sequence[str] = ()) -> DataFrame:
    """Number each series' rows 0..n-1 by time and attach the series length n."""
    w = Window.partitionBy(*keys).orderBy(time)
    return df.withColumn("position", F.row_number().over(w) - 1).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )


def time_series_folds(df: DataFrame, time: str, keys: Sequence[str] = (), k: int = 5) -> DataFrame:
    """Expanding-window folds in time order.

    With t = n // (k + 1), fold i (1..k) tests positions n-(k+1-i)t to
    n-(k-i)t-1 and trains on every earlier position.  Returns one row per
    (keys, fold, row) in that fold's train or test set with ``role``.
    """
    pos = series_positions(df, time, keys).withColumn("t", F.floor(F.col("n") / (k + 1)))
    pos = pos.where(F.col("t") > 0)
    folds = pos.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
    test_start = F.col("n") - (F.lit(k + 1) - F.col("fold")) * F.col("t")
    test_end = F.col("n") - (F.lit(k) - F.col("fold")) * F.col("t") - 1
    role = (
        F.when(F.col("position") < test_start, F.lit("train"))
        .when(F.col("position") <= test_end, F.lit("test"))
    )
    return folds.withColumn("role", role).where(F.col("role").isNotNull()).drop("t")
