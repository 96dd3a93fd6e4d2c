"""Versioned snapshot stores for saved stock tables and metric history.

A store is a folder of immutable versions; saving adds a new version and
"latest" reads the newest one, so replacing a snapshot never deletes files
and a reader never sees a half-written table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartflow.session import shared_dir


class SnapshotStore:
    """Parquet versions under ``<root>/version=<sortable id>``."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/kartflow/snapshots/{name}").rstrip("/")

    def save(self, df: DataFrame) -> str:
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/version={version}"
        df.write.mode("errorifexists").parquet(path)
        return version

    def latest(self) -> DataFrame:
        """The newest saved version, with the columns it was saved with."""
        versions = self.spark.read.parquet(self.root).select("version").distinct()
        newest = versions.agg(F.max("version").alias("version"))
        return (
            self.spark.read.option("basePath", self.root).parquet(self.root)
            .join(F.broadcast(newest), "version", "left_semi")
            .drop("version")
        )


class HistoryStore:
    """Append-only JSON records, one folder per append."""

    def __init__(self, spark: SparkSession, name: str, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/kartflow/history/{name}").rstrip("/")

    def append(self, df: DataFrame) -> None:
        part = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        df.write.mode("errorifexists").json(f"{self.root}/append={part}")

    def read(self, schema) -> DataFrame:
        """All records ever appended.  A record that does not fit the schema and
        any storage fault raise; only a history never written to is empty."""
        try:
            return self.spark.read.schema(schema).option("mode", "FAILFAST").json(f"{self.root}/append=*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
