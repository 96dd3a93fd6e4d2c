"""Session-level helpers: where jobs may write and how to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that land tables or keep streaming state put them below this
    folder, so every executor (and a restarted job) sees the same files.  A
    local session, whose tasks all run on this machine, may go without one and
    then gets a new temporary folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by "
        "all executors before running jobs that write tables"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder as the RDD checkpoint folder if needed."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/kartflow/{name}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable, not local)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
