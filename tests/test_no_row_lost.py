"""Ingest, merge and streams keep every row, whatever stops or arrives late.  All readings here are made up."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest

from wattwise.functions.timeparse import format_time, micros_between
from wattwise.plans import meters, scores, streams, tabular
from wattwise.sources import read_table
from wattwise.sources.tables import METER_READINGS_SCHEMA
from wattwise.streaming import readings as ST


def readings(spark, days, first=0, meter=1):
    """One reading at noon of each given day of January and February 2024, received an hour later."""
    rows = []
    for k, day in enumerate(days):
        at = datetime(2024, 1, 1, 12) + timedelta(days=day)
        rows.append((first + k, meter, 7, at.strftime("%Y-%m-%d %H:%M:%S"), 1.5, None, at + timedelta(hours=1)))
    return spark.createDataFrame(rows, METER_READINGS_SCHEMA).coalesce(1)


def folder():
    return tempfile.mkdtemp(prefix="no-row-lost-")


def test_stream_keeps_rows_of_late_files(spark):
    source = folder()
    for name, days in (("a", range(40, 50)), ("b", range(10)), ("c", range(20, 30))):
        readings(spark, days, first=min(days)).write.parquet(f"{source}/{name}")
    paths = ST.ingest_stream(spark, f"{source}/*/*.parquet", folder(), files_per_trigger=1)
    assert spark.read.parquet(paths["clean"]).count() == 30


def test_second_export_of_a_month_is_merged(spark):
    target = folder()
    streams.merge_batches(spark, readings(spark, [0]), target)
    streams.merge_batches(spark, readings(spark, [0]), target)
    assert streams.merge_batches(spark, readings(spark, [1], first=5), target).read().count() == 2


def test_rerun_replaces_a_stopped_write_only(spark):
    out = folder()
    os.makedirs(f"{out}/clean_series/stopped/_temporary")
    paths = meters.ingest(readings(spark, range(4)), out)
    assert spark.read.parquet(*paths["clean"]).count() == 4
    assert meters.ingest(readings(spark, range(4)), out) == paths


def test_second_export_is_added(spark):
    out = folder()
    meters.ingest(readings(spark, range(4)), out)
    bad = readings(spark, range(5), first=10, meter=2).union(readings(spark, [9], first=20).replace("2024-01-10 12:00:00", "n/a"))
    meters.ingest(bad, out)
    paths = meters.ingest(readings(spark, range(4)), out)
    assert spark.read.parquet(*paths["clean"]).count() == 9
    assert [r.reason for r in spark.read.parquet(*paths["quarantine"]).collect()] == ["bad_time"]


def test_unreadable_commit_log_stops_the_merge(spark):
    target = folder()
    table = ST.current_table(spark, target)
    os.makedirs(f"{table.path}/_commits")
    with open(f"{table.path}/_commits/part-0.parquet", "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        ST.current_table(spark, target).read()


def test_renamed_column_is_an_error(spark):
    root = folder()
    readings(spark, range(3)).withColumnRenamed("power_load", "load_kw").write.parquet(f"{root}/meter_readings.parquet")
    with pytest.raises(ValueError, match="power_load"):
        read_table(spark, root, "meter_readings")


def test_times_do_not_depend_on_the_zone(spark):
    """New York skips the hour from 02:00 on 10 March 2024 and 9 March 2025."""
    df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:00:00' AS a, timestamp_ntz'2025-03-09 04:00:00.5' AS b, timestamp_ntz'2025-03-01 00:00:00' AS c")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(format_time("a").alias("text"), micros_between("a", "b").alias("gap"), micros_between("b", "c").alias("back")).first()
            assert row.text == "2025-03-09 02:00:00" and row.gap == 7_200_500_000
            assert row.back == -(8 * 86_400 + 4 * 3_600) * 1_000_000 - 500_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_all_male_passengers_have_the_indicator(spark):
    root = folder()
    spark.sql("SELECT 1L passenger_id, 1 pclass, 30D age, ' Male' sex, 1 survived").write.parquet(f"{root}/passengers.parquet")
    assert [r.sex_male for r in tabular.passenger_sex_dummies(spark, root).collect()] == [1]


def test_run_with_one_label_keeps_its_row(spark):
    root = folder()
    spark.sql("SELECT 1L score_id, 'tumor' task, 'r1' run_id, 1L row_ref, 2 label, 2 prediction, array(0.9D, 0.1D) probability").write.parquet(f"{root}/class_scores.parquet")
    assert [(r.classes, r.auc_macro) for r in scores.score_ovr_auc(spark, root).collect()] == [(0, None)]
