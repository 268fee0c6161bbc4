"""Streaming ingestion of meter readings and incremental zone load.

Sources are folders (or file patterns) where the raw export lands as
Parquet files.  Every job keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off; results are written so that a
replayed micro-batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators import readings as R
from wattwise.sources.current_table import CurrentTable, month_of_time
from wattwise.sources.tables import METER_READINGS_SCHEMA

CLEAN_COLUMNS = ["reading_id", "meter_id", "zone_id", "time", "power_load", "received_at"]
CURRENT_COLUMNS = ["meter_id", "time", "zone_id", "power_load", "reading_id", "received_at"]
ZONE_COLUMNS = ["zone_id", "time", "total_load", "meters"]


def source_path(root: str, name: str) -> str:
    """Streaming file sources need a folder or a pattern; a single local file
    is addressed through a one-file pattern."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if "://" not in path and os.path.isfile(path):
        return f"{root.rstrip('/')}/{name}[.]parquet"
    return path


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(METER_READINGS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def ingest_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None) -> dict:
    """Validate, quarantine and append clean readings, once per reading id.

    Files may land in any order and a row may come at any time, so there is no
    watermark: the state keeps every reading id seen, one number each.
    Runs until the source is drained and returns the output paths.
    """
    out = out_dir.rstrip("/")
    raw = read_stream(spark, source, files_per_trigger).withColumn("time", R.parse_time_col())
    valid = R.load_is_valid() & F.col("time").isNotNull()
    clean = raw.where(valid).dropDuplicates(["reading_id"]).select(*CLEAN_COLUMNS)
    bad = (
        raw.where(~valid | F.col("time").isNull())
        .withColumn("reason", R.invalid_reason("time"))
        .dropDuplicates(["reading_id"])
        .drop("time")
    )
    queries = [
        clean.writeStream.format("parquet").option("path", f"{out}/clean")
        .option("checkpointLocation", f"{out}/_checkpoints/clean").trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").option("path", f"{out}/quarantine")
        .option("checkpointLocation", f"{out}/_checkpoints/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()
    return {"clean": f"{out}/clean", "quarantine": f"{out}/quarantine"}


def current_table(spark: SparkSession, out_dir: str) -> CurrentTable:
    return CurrentTable(spark, f"{out_dir.rstrip('/')}/current", ["meter_id", "time"],
                        ["received_at", "reading_id"], CURRENT_COLUMNS)


def zone_table(spark: SparkSession, out_dir: str) -> CurrentTable:
    return CurrentTable(spark, f"{out_dir.rstrip('/')}/zone_hourly", ["zone_id", "time"], ["_version"],
                        ZONE_COLUMNS + ["_version"])


def apply_readings(spark: SparkSession, batch: DataFrame, batch_id: str, out_dir: str,
                   on_zone_change=None) -> None:
    """Merge one batch of raw readings into the current meter-hour table and
    revise the zone hours it touches.

    Each step skips a batch that it has committed before, so a batch stopped
    between two steps is finished when it is replayed.
    """
    cur = current_table(spark, out_dir)
    zones = zone_table(spark, out_dir)
    valid = R.valid_readings(batch).select(*CURRENT_COLUMNS).checkpoint()
    cur.merge(valid, batch_id)
    touched = valid.select("zone_id", "time").distinct()
    months = [r[0] for r in valid.select(month_of_time(valid)).distinct().collect()]
    current = cur.read(months)
    if current is None:
        return
    totals = (
        current.join(touched, on=["zone_id", "time"], how="left_semi")
        .groupBy("zone_id", "time")
        .agg(F.sum("power_load").alias("total_load"), F.count(F.lit(1)).alias("meters"))
        .withColumn("_version", F.lit(cur.committed_version()))
    )
    zones.merge(totals, batch_id)
    if on_zone_change is not None:
        on_zone_change(touched, batch_id)


def zone_load_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None,
                     on_zone_change=None) -> str:
    """Keep zone hourly totals current as readings stream in (upserts per
    micro-batch, late rows and corrections revise emitted hours)."""
    out = out_dir.rstrip("/")

    def each(batch: DataFrame, epoch: int) -> None:
        apply_readings(spark, batch, f"epoch-{epoch}", out, on_zone_change)

    q = (read_stream(spark, source, files_per_trigger).writeStream.foreachBatch(each)
         .option("checkpointLocation", f"{out}/_checkpoints/zone_load").trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def read_zone_load(spark: SparkSession, out_dir: str) -> DataFrame:
    t = zone_table(spark, out_dir).read()
    if t is None:
        return spark.createDataFrame([], "zone_id long, time timestamp_ntz, total_load double, meters long")
    return t.select(*ZONE_COLUMNS)
