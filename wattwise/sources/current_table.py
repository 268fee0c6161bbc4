"""A table holding one current row per key, updated by idempotent merges.

Rows are stored by partition (calendar month of ``time`` by default).  A
merge rewrites only the partitions its rows touch: for each, it reduces the
stored rows and the new rows with ``max(struct(order..., row))`` per key and
writes the result under a new, uniquely named version folder.  Then one
row (version, batch, partitions, folder) is appended to the ``_commits``
log.  Nothing is ever overwritten: a merge interrupted before its commit
leaves an unreferenced folder, and its rerun writes a new one.  Readers take, for every partition, the newest committed version that
wrote it, so a merge becomes visible whole or not at all.  The reduction is
idempotent and order-free: replaying a batch, or rerunning one interrupted
before its commit, leaves the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.sources.sinks import path_exists


def month_of_time(df: DataFrame) -> Column:
    return F.date_format(F.col("time"), "yyyy-MM")


class CurrentTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str],
                 columns: Sequence[str], partition: Callable[[DataFrame], Column] = month_of_time):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.columns = list(columns)
        self.partition = partition
        self._state = None

    def _load_state(self) -> tuple[int, set, dict]:
        # The commit log (one row per merge) is read once; afterwards this
        # writer keeps its copy current.
        if self._state is None:
            # Only a log that does not exist means no commits; a log that cannot be read stops the job.
            log = f"{self.path}/_commits"
            rows = self.spark.read.parquet(log).collect() if path_exists(self.spark, log) else []
            latest: dict = {}
            for r in sorted(rows, key=lambda r: r["version"]):
                for p in r["partitions"]:
                    latest[p] = r["folder"]
            self._state = (max((r["version"] for r in rows), default=0), {r["batch"] for r in rows}, latest)
        return self._state

    def committed_version(self) -> int:
        return self._load_state()[0]

    def applied_batches(self) -> set:
        return self._load_state()[1]

    def _paths(self, parts) -> list[str]:
        latest = self._load_state()[2]
        return [f"{latest[p]}/_part={p}" for p in sorted(parts) if p in latest]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame | None:
        """The current rows, or only those of the named partitions."""
        paths = self._paths(self._load_state()[2].keys() if parts is None else parts)
        if not paths:
            return None
        return self.spark.read.parquet(*paths).select(*self.columns)

    def reduce(self, rows: DataFrame) -> DataFrame:
        payload = [c for c in self.columns if c not in self.keys]
        ordered = [c for c in self.order] + [c for c in payload if c not in self.order]
        best = F.max(F.struct(*[F.col(c) for c in ordered]))
        return rows.groupBy(*self.keys).agg(best.alias("_b")).select(
            *self.keys, *[F.col(f"_b.{c}").alias(c) for c in payload])

    def merge(self, rows: DataFrame, batch: str) -> int:
        """Merge ``rows`` as batch ``batch``; a batch already committed is skipped."""
        version, applied, latest = self._load_state()
        if batch in applied:
            return version
        rows = rows.select(*self.columns).withColumn("_part", self.partition(rows))
        touched = [r[0] for r in rows.select("_part").distinct().collect()]
        if not touched:
            return version
        stored = self._paths(touched)
        combined = rows
        if stored:
            old = self.spark.read.parquet(*stored).select(*self.columns)
            combined = rows.unionByName(old.withColumn("_part", self.partition(old)))
        version += 1
        folder = f"{self.path}/v={version}-{uuid.uuid4().hex}"
        reduced = self.reduce(combined.drop("_part"))
        reduced.withColumn("_part", self.partition(reduced)).write.mode("errorifexists").partitionBy("_part") \
            .parquet(folder)
        self.spark.createDataFrame([(version, batch, touched, folder)],
                                   "version int, batch string, partitions array<string>, folder string") \
            .write.mode("append").parquet(f"{self.path}/_commits")
        latest = dict(latest)
        for p in touched:
            latest[p] = folder
        self._state = (version, applied | {batch}, latest)
        return version
