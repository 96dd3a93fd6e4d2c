"""Small building blocks shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartflow.session import cut_lineage

def global_row_number(df: DataFrame, order_by: list, name: str = "rank") -> DataFrame:
    """1-based position of every row in a total order, without one-task windows.

    A window with no partition moves every row to one task.  Instead the rows
    are range-partitioned on the sort key, numbered inside each partition and
    shifted by the row count of all earlier partitions (one small row per
    partition, broadcast back).  Range bounds are sampled anew by every job, so
    the partitioned rows are written once and both steps read that result.
    ``order_by`` must be a total order.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def all_true(conds) -> Column:
    return reduce(lambda a, b: a & b, conds)


def null_safe_equal(left: DataFrame, right: DataFrame, cols, right_prefix: str) -> Column:
    return all_true([left[c].eqNullSafe(right[right_prefix + c]) for c in cols])
