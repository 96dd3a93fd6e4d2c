"""A keyed table that a stream keeps current, batch by batch.

Rows lie in parts of consecutive ids.  A batch reads and rewrites only the parts
that it has rows for, so its cost depends on the batch and not on how many came
before.  Every batch writes to folders under its own id and names the current
version of each part last; a batch replayed after a restart starts again from
what the batch before it left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows with this many consecutive ids share a part.
IDS_PER_PART = 10_000
NO_ID = -1


def part_of(id_col: str, ids_per_part: int = IDS_PER_PART) -> F.Column:
    return F.coalesce(F.call_function("div", F.col(id_col), F.lit(ids_per_part)), F.lit(NO_ID))


class PartTable:
    """The table ``name`` below ``folder``.

    ``pick`` brings rows of the table and new ones (``part`` among their columns)
    down to one row per key.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, pick: Callable[[DataFrame], DataFrame]):
        self.spark, self.rows_dir, self.versions_dir, self.pick = spark, f"{folder}/{name}", f"{folder}/{name}-versions", pick

    def _versions(self, batch_id: int) -> dict[int, int]:
        """The batch that wrote each part last, as batch ``batch_id`` left it."""
        if batch_id < 0:
            return {}
        rows = self.spark.read.schema("part long, version long").parquet(f"{self.versions_dir}/batch_id={batch_id}").collect()
        return {r["part"]: r["version"] for r in rows}

    def _read(self, versions: dict[int, int], schema) -> DataFrame:
        paths = [f"{self.rows_dir}/batch_id={version}/part={part}" for part, version in versions.items()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.rows_dir).parquet(*paths)
        return rows.select(schema.fieldNames())

    def merge(self, new: DataFrame, batch_id: int) -> DataFrame:
        """Bring a batch's rows in; returns the rewritten parts."""
        new = self.pick(new).persist()
        before = self._versions(batch_id - 1)
        touched = [r["part"] for r in new.select("part").distinct().collect()]
        old = self._read({part: before[part] for part in touched if part in before}, new.schema)
        merged = self.pick(old.unionByName(new)).repartition("part")
        merged.write.mode("overwrite").partitionBy("part").parquet(f"{self.rows_dir}/batch_id={batch_id}")
        new.unpersist()
        now = before | {part: batch_id for part in touched}
        self.spark.createDataFrame(list(now.items()), "part long, version long").coalesce(1).write.mode("overwrite").parquet(
            f"{self.versions_dir}/batch_id={batch_id}")
        return self._read({part: batch_id for part in touched}, new.schema)

    def current(self, schema) -> DataFrame:
        """The whole table as the last batch left it."""
        last = self.spark.read.parquet(self.versions_dir).agg(F.max("batch_id")).first()[0]
        return self._read(self._versions(-1 if last is None else last), schema)


class PartSums:
    """A small table of sums per part, of which each batch replaces the parts that it changed."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark, self.folder = spark, f"{folder}/{name}"

    def replace(self, sums: DataFrame, changed: DataFrame, batch_id: int) -> DataFrame:
        """``sums`` (with ``part``) for the parts in ``changed``, with those of all other parts; returns them all."""
        if batch_id > 0:
            before = self.spark.read.schema(sums.schema).parquet(f"{self.folder}/batch_id={batch_id - 1}")
            sums = before.join(F.broadcast(changed.select("part").distinct()), "part", "left_anti").unionByName(sums)
        sums.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")
        return self.spark.read.schema(sums.schema).parquet(f"{self.folder}/batch_id={batch_id}")
