"""Writers for result tables and snapshot stores."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartflow.session import fresh_output


def write_table(df: DataFrame, spark: SparkSession, name: str, path: str | None = None,
                fmt: str = "parquet", partition_by=None) -> DataFrame:
    """Write a result table to a new folder and return it read back.

    ``path`` defaults to a fresh run folder under the shared checkpoint
    folder; an existing path is never overwritten (mode ``errorifexists``).
    """
    path = path or fresh_output(spark, name)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.format(fmt).schema(df.schema).load(path) if fmt != "parquet" else spark.read.parquet(path)
