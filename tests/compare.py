"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


class Approx(float):
    """A float that sorts by a coarse rounding and equals within 1e-9 relative."""

    def __eq__(self, other):
        if not isinstance(other, float):
            return False
        return abs(self - other) <= 1e-9 * max(1.0, abs(self), abs(other))

    def __ne__(self, other):
        return not self.__eq__(other)

    def __hash__(self):
        return 0

    def __str__(self):
        r = round(float(self), 4)
        return repr(0.0 if r == 0 else r)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) < 2**53 and round(v, 9) == round(v):
            return int(round(v))
        return Approx(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, bool):
        return v
    try:
        import numpy as np

        if isinstance(v, np.integer):
            return int(v)
        if isinstance(v, np.floating):
            return _norm(float(v))
        if isinstance(v, np.bool_):
            return bool(v)
    except ImportError:
        pass
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    df = df[cols].astype(object).where(pd.notna(df[cols]), None)
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, root: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duck(root, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)} expected"
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
