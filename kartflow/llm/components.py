"""Connected components of links between ids, by repeated contraction to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartflow.sources.sinks import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (a, b): the smallest id that it reaches.

    Large-star and small-star steps alternate until nothing changes: each joins
    a node's neighbours to its smallest one, so chains shrink by halves and no
    node's neighbours are ever collected.
    """
    spark = links.sparkSession
    edges = write_table(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                        spark, "component-links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        edges = write_table(small, spark, "component-links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    stars = edges.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("id"), "component")
    return stars.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
