"""Incremental jobs over meter readings: batch upserts and streams."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators import readings as R
from wattwise.plans.forecasting import score_with_models, trained_forecasters
from wattwise.plans.meters import meter_readings
from wattwise.plans.readings_sql import CURRENT_READINGS_CTE, PARSED_READINGS_CTE
from wattwise.plans.zones import DEFAULT_CUTOFF, zone_features
from wattwise.session import checkpoint_dir, ship_package, work_dir
from wattwise.sources.current_table import CurrentTable
from wattwise.streaming import readings as ST


def merge_batches(spark: SparkSession, raw: DataFrame, target_dir: str, batch_by: str = "month") -> CurrentTable:
    """Upsert raw readings into the current meter-hour table in arrival
    batches (calendar months of ``received_at`` by default).  A batch is named
    by its rows: one that is committed already is skipped, so a stopped run
    resumes where it left off, and new rows for a known month are merged.

    The raw rows are parsed once and staged by batch, so each batch reads
    only its own partition.
    """
    cur = ST.current_table(spark, target_dir)
    unit = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}[batch_by]
    staged_path = f"{target_dir.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    staged = R.valid_readings(raw).select(*ST.CURRENT_COLUMNS).withColumn(
        "_batch", F.date_format("received_at", unit))
    staged.write.mode("errorifexists").partitionBy("_batch").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    content = F.sum(F.xxhash64(*ST.CURRENT_COLUMNS).cast("decimal(38,0)"))
    batches = staged.groupBy("_batch").agg(F.count("*").alias("n"), content.alias("content")).orderBy("_batch").collect()
    for b in batches:
        rows = staged.where(F.col("_batch").eqNullSafe(F.lit(b["_batch"])))
        cur.merge(rows.select(*ST.CURRENT_COLUMNS), f"{b['_batch']}-{b['n']}-{b['content']}")
    return cur


def merge_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """The current meter-hour table after merging all readings batch by batch."""
    cur = merge_batches(spark, meter_readings(spark, root), work_dir(spark, "merge"))
    return cur.read().select(*["meter_id", "time", "zone_id", "power_load", "reading_id", "received_at"])


def stream_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Streamed clean readings: one row per distinct valid reading id."""
    paths = ST.ingest_stream(spark, ST.source_path(root, "meter_readings"), work_dir(spark, "stream-ingest"))
    return spark.read.parquet(paths["clean"]).select(*ST.CLEAN_COLUMNS)


def stream_zone_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Zone hourly totals kept current by a stream of readings."""
    out = ST.zone_load_stream(spark, ST.source_path(root, "meter_readings"), work_dir(spark, "stream-zone"))
    return ST.read_zone_load(spark, out)


def score_stream(spark: SparkSession, source: str, models: DataFrame, out: str, cutoff: str = DEFAULT_CUTOFF,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Rescore zone hours from ``cutoff`` on as readings stream in; ``out`` keeps the progress and the scored hours.

    Each micro-batch revises the zone hours it touches; the zones involved
    get their features recomputed over their whole current series (bounded by
    the hours in the span) and their scored hours replaced.  Called again with the same
    folder, the stream resumes after the last finished batch.
    """
    preds = CurrentTable(spark, f"{out}/predictions", ["zone_id", "time"], ["_version"],
                         ["zone_id", "time", "y_true", "y_pred", "_version"])

    def rescore(touched: DataFrame, batch_id: str) -> None:
        totals = ST.read_zone_load(spark, out)
        zones = touched.select("zone_id").distinct()
        feats = zone_features(totals.join(zones, on="zone_id", how="left_semi")).where(
            F.col("time") >= F.lit(cutoff).cast("timestamp_ntz"))
        preds.merge(score_with_models(feats, models).withColumn("_version", F.lit(preds.committed_version() + 1)), batch_id)

    ST.zone_load_stream(spark, source, out, files_per_trigger, on_zone_change=rescore)
    final = preds.read()
    if final is None:
        return spark.createDataFrame([], "zone_id long, time timestamp_ntz, y_true double, y_pred double")
    return final.select("zone_id", "time", "y_true", "y_pred")


def stream_forecast_scoring(spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Zone hours from ``cutoff`` on, scored by the saved forecasters while the readings stream in."""
    checkpoint_dir(spark)
    ship_package(spark)
    models = spark.read.parquet(trained_forecasters(spark, root, cutoff)["models"]).cache()
    return score_stream(spark, ST.source_path(root, "meter_readings"), models, work_dir(spark, "stream-scoring"), cutoff)


# Reference SQL: the latest valid row per meter and hour.
MERGE_METER_READINGS_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT meter_id, time, zone_id, power_load, reading_id, received_at FROM current
"""

STREAM_METER_READINGS_SQL = f"""
WITH {PARSED_READINGS_CTE}
SELECT DISTINCT reading_id, meter_id, zone_id, time, power_load, received_at FROM valid
"""
