"""A table loaded from CSV exports, each file once.

Every load writes the records of all new files at once, with the path of their
file; a record that lacks fields or has a wrong value keeps its text.  The
table's own rows tell which files it has, so a stopped load leaves nothing
half done and is simply repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattwise.sources.sinks import finished_attempts, full_path

#: Quotes are doubled inside quoted fields; nothing, "" and NaN are three different values.
#: The reader puts ``nullValue`` where a field has nothing, so it must be a text that no field has.
FORMAT = {
    "header": True, "multiLine": True, "lineSep": "\n", "escape": '"', "nullValue": "\u0000nothing", "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "mode": "PERMISSIVE", "enforceSchema": False,
}
BROKEN, FILE = "_broken", "_file"


class CsvTable:
    """A table below ``path`` that grows by CSV files with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.stored = T.StructType([*schema, T.StructField(BROKEN, T.StringType()), T.StructField(FILE, T.StringType())])

    def _read(self) -> DataFrame:
        parts = finished_attempts(self.spark, self.path)
        return self.spark.read.schema(self.stored).parquet(*parts) if parts else self.spark.createDataFrame([], self.stored)

    def add(self, files: Sequence[str]) -> list[str]:
        """Load the files that the table does not have yet; returns these.

        A file is known by its path.  A header without one of the columns is an error, and nothing is loaded.
        """
        known = {r[0] for r in self._read().select(FILE).distinct().collect()}
        new = sorted({full_path(self.spark, f) for f in files} - known)
        if new:
            schema = T.StructType([*self.schema, T.StructField(BROKEN, T.StringType())])
            rows = self.spark.read.schema(schema).options(**FORMAT, columnNameOfCorruptRecord=BROKEN).csv(new)
            # Spark gives paths as URLs, in which a plus sign stands for itself
            path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
            rows.select("*", F.regexp_replace(path, "^file:/+", "file:/").alias(FILE)).write.parquet(f"{self.path}/{uuid.uuid4().hex}")
        return new

    def records(self) -> DataFrame:
        """All whole records."""
        return self._read().where(F.col(BROKEN).isNull()).select(*self.schema.names)

    def quarantine(self) -> DataFrame:
        """The broken records: their ``text`` and the path of their ``file``."""
        return self._read().where(F.col(BROKEN).isNotNull()).select(F.col(BROKEN).alias("text"), F.col(FILE).alias("file"))
