"""Balanced shards by longest-processing-time scheduling."""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered in this many blocks of a shard, or groups in blocks of a size, at once.
BLOCKS = 1024
LARGE_GROUPS = 1000


def schedule(sizes: list[tuple[int, int]], shards: int) -> dict[int, list[int]]:
    """Longest processing time first: each group, the largest first, goes to the least loaded shard (ties: the lowest shard).

    ``sizes`` holds distinct sizes and how many groups have them; groups of one
    size are interchangeable, so the result tells how many each shard takes.
    Many groups of one size are placed at once: each takes the next lowest of the
    loads that the shards pass through, so all below a common level are taken.
    """
    loads = [(0, shard) for shard in range(shards)]
    heapq.heapify(loads)
    taken = {}
    for size, groups in sorted(sizes, reverse=True):
        counts = taken[size] = [0] * shards
        if groups > shards:
            below = lambda level: [max(0, -((load - level) // size)) for load, _ in loads]
            low, high = 0, max(loads)[0] + size * groups
            while low < high:  # the highest level below which no more than these groups start
                middle = (low + high + 1) // 2
                low, high = (middle, high) if sum(below(middle)) <= groups else (low, middle - 1)
            placed = [(load + size * n, shard, n) for (load, shard), n in zip(loads, below(low))]
            for _, shard, n in placed:
                counts[shard] = n
                groups -= n
            loads = [(load, shard) for load, shard, _ in placed]
            heapq.heapify(loads)
        for _ in range(groups):
            load, shard = loads[0]
            heapq.heapreplace(loads, (load + size, shard))
            counts[shard] += 1
    return taken


def _numbered(rows: DataFrame, of: str, order: list[str]) -> DataFrame:
    """The rows with their ``place`` from 0 among those of equal ``of``, however many these are: by ``block``, then by ``order``."""
    by_block = rows.groupBy(of, "block").count()
    before = Window.partitionBy(of).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_block.select(of, "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(of, "block").orderBy(*order)
    return rows.withColumn("row", F.row_number().over(within)).join(offsets, [of, "block"]).withColumn(
        "place", F.col("before") + F.col("row") - 1).drop("row", "before", "block")


def shard_documents(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put documents into ``shards`` of nearly equal bytes, equal texts together.

    Returns ``doc_id, size`` (bytes of the text plus 1), ``text_crc32, shard``
    and ``slot`` (gapless from 0 in each shard), one row per row of the input.
    A null text is an empty one.

    The scheduler sees each distinct size of a group of equal texts once, with
    the number of such groups.  Groups of one size are numbered, and each shard
    takes a range of the numbers.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group"))
    groups = rows.groupBy("group").agg(F.sum("size").alias("group_size"), F.count("*").alias("n")).withColumn("block", F.pmod("group", F.lit(BLOCKS)).cast("int"))
    sizes = [(r["group_size"], r["count"]) for r in groups.groupBy("group_size").count().toLocalIterator()]
    ends = [(size, list(accumulate(counts))) for size, counts in schedule(sizes, shards).items()]
    ends = documents.sparkSession.createDataFrame(ends, "group_size long, ends array<long>")
    shard = F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard")
    placed = _numbered(groups, "group_size", ["group"]).join(ends, "group_size").select("group", "n", shard)
    # groups of over a thousandth of all rows, so fewer than a thousand, go to the rows; the others' rows are shuffled to them
    row = F.xxhash64("doc_id", "text_crc32")
    large = F.col("n") * LARGE_GROUPS > groups.agg(F.sum("n")).scalar()
    known = rows.join(F.broadcast(placed.where(large).select("group", F.col("shard").alias("known"))), "group", "left")
    known = known.withColumn("group", F.when(F.col("known").isNull(), F.col("group")).otherwise(row))
    sharded = known.join(placed.select("group", "shard"), "group", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("known", "shard").alias("shard"), F.pmod(row, F.lit(BLOCKS)).cast("int").alias("block"))
    return _numbered(sharded, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "shard", F.col("place").alias("slot"))
