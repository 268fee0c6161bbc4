import numpy as np
from wattwise.operators import series as S


def test_history_and_future_make_the_whole_series(spark):
    # made-up hours around the cutoff
    df = spark.sql("SELECT timestamp_ntz'2025-01-01 00:00:00' + make_dt_interval(0, id) AS time, id FROM range(6)")
    history, future = S.split_at(df, "time", "2025-01-01 02:00:00")
    assert sorted(r.id for r in history.collect()) == [0, 1]
    assert sorted(r.id for r in S.with_history(history, future).collect()) == list(range(6))
