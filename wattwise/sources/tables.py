"""Table readers.

Tables are stored as one Parquet dataset per name under a root folder.  The
raw meter export is read with an explicit schema so that a drifting export
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

METER_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("reading_time", T.StringType()),
        T.StructField("power_load", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LOAD_FORECASTS_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("target_time", T.TimestampNTZType()),
        T.StructField("y_pred", T.DoubleType()),
        T.StructField("issued_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {"meter_readings": METER_READINGS_SCHEMA, "load_forecasts": LOAD_FORECASTS_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; known raw tables use their explicit schema."""
    schema = schema or SCHEMAS.get(name)
    path = table_path(root, name)
    if schema is None:
        return spark.read.parquet(path)
    check_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def check_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail if a table lacks a column of its schema: a renamed one would otherwise read as null."""
    missing = sorted(set(schema.names) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
