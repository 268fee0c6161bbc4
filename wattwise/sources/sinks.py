"""Writers.

Writes never replace an existing folder: jobs write into fresh folders,
``write_once`` makes a rerun leave a finished table as it is, and ``add_once``
adds each part of a growing table once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folder(spark: SparkSession, path: str):
    """The file system of a path, and the path itself, as Spark sees them."""
    held = spark._jvm.org.apache.hadoop.fs.Path(path)
    return held.getFileSystem(spark._jsc.hadoopConfiguration()), held


def full_path(spark: SparkSession, path: str) -> str:
    """A path with its file system, as in ``file:/folder/table``."""
    files, held = _folder(spark, path)
    return files.makeQualified(held).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    files, held = _folder(spark, path)
    return files.exists(held)


def content_name(df: DataFrame) -> str:
    """A name that only tables with the same rows have, in whatever order."""
    content = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    rows, sums = df.agg(F.count("*"), content).first()
    return f"{rows}-{sums or 0}"


def finished_attempts(spark: SparkSession, path: str) -> list[str]:
    """The folders below ``path`` that hold a completely written table."""
    files, held = _folder(spark, path)
    if not files.exists(held):
        return []
    attempts = sorted(f"{path}/{x.getPath().getName()}" for x in files.listStatus(held) if x.isDirectory())
    return [a for a in attempts if path_exists(spark, f"{a}/_SUCCESS")]


def write_once(df: DataFrame, path: str) -> str:
    """Write a table below ``path`` unless a finished one is there; return the finished table's folder.

    Every attempt has a folder of its own.  Spark marks it when the write is
    complete, so what a stopped attempt left is never taken for the table.
    """
    finished = finished_attempts(df.sparkSession, path)
    if finished:
        return finished[0]
    attempt = f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    return attempt


def add_once(df: DataFrame, path: str, name: str) -> list[str]:
    """Add the part ``name`` to a table made of such parts, unless it is there; return the folders of all finished parts.

    Read the table with ``spark.read.parquet(*folders)``.
    """
    write_once(df, f"{path}/{name}")
    files, held = _folder(df.sparkSession, path)
    parts = sorted(x.getPath().getName() for x in files.listStatus(held) if x.isDirectory())
    return [a for part in parts for a in finished_attempts(df.sparkSession, f"{path}/{part}")[:1]]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
