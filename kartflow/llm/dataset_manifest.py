"""A tamper-evident manifest of a dataset: a tree of digests, addressed by content.

Every row is a leaf.  The leaves of a branch (a language, say) stand in the order
of their ids; each run of eight nodes has their common digest as parent, until
one node per branch is left.  The branches' nodes are joined in the same way up
to one root.  The manifest keeps, for every inner node, a record from its digest to its
children's.

A proof shows that a row belongs to the root: the digests that its own digest
was joined with on the way up.  It is found by going down from the root, taking
the child that the next digit of the leaf's rank names and keeping the others.
Requests below the same node go down together, so every node is looked up once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartflow.sources.sinks import write_table

RUN = 8


class Manifest(NamedTuple):
    """``root`` is None for a table without rows.

    ``leaves``: ``branch, rank`` and the row's ``id, leaf`` and kept columns.
    ``records``: per height above the leaves a table ``digest, children``.
    ``subroots``: ``branch, height, subroot, path``, the path from the root to the branch's own node.
    """

    root: str | None
    leaves: DataFrame
    records: list[DataFrame]
    subroots: DataFrame


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values: each as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _ranked(leaves: DataFrame) -> DataFrame:
    """The leaves (branch, id, leaf, ...) with their ``rank`` from 0 in their branch, by id and then digest, and the branch's size ``n``.

    The rows are written in order, numbered within their partition.  The ranks
    follow from the sizes of a branch's parts in earlier partitions.
    """
    spark = leaves.sparkSession
    # rows equal in id and digest are interchangeable, so any number of them can be spread over tasks
    order = ["branch", "id", "leaf", "spread"]
    ordered = leaves.withColumn("spread", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = write_table(ordered.drop("spread").select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")),
                          spark, "manifest-rows")
    branch = Window.partitionBy("branch")
    before = branch.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("branch", "part").agg(F.min("at").alias("first"), F.count("*").alias("size")).select(
        "branch", "part", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(branch).alias("n"))
    # always shuffled by both columns: no part is larger than a partition, however large the branch
    ranked = ordered.join(parts.hint("merge"), ["branch", "part"]).withColumn("rank", F.col("at") + F.col("shift"))
    return write_table(ranked.drop("part", "at", "shift"), spark, "manifest-leaves")


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The records of each height above the leaves, and ``branch, height, subroot``."""
    nodes, records = leaves.select("branch", "rank", "n", F.col("leaf").alias("digest")), []
    tops = nodes.where("n = 1").select("branch", F.lit(0).alias("height"), F.col("digest").alias("subroot"))
    while True:
        runs = nodes.where("n > 1").groupBy("branch", F.expr(f"rank div {RUN}").alias("run")).agg(
            F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("run_nodes"))
        children = F.transform("run_nodes", lambda node: node["digest"])
        parents = runs.select("branch", F.col("run").alias("rank"), F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"), children.alias("children"))
        parents = write_table(parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), leaves.sparkSession, "manifest-records")
        if parents.isEmpty():
            return records, tops
        records.append(parents.select("digest", "children"))
        tops = tops.union(parents.where("n = 1").select("branch", F.lit(len(records)), "digest"))
        nodes = parents


def _descend(starts: DataFrame, records: list[DataFrame], requests: DataFrame) -> DataFrame:
    """Each of the ``requests`` (branch, rank, asked) with the path from the root to its leaf.

    ``starts`` holds ``branch, height, digest, path``: the branches' own nodes.
    """
    asked = [requests]
    for _ in records:
        digit = (F.col("rank") % RUN).cast("int").alias("digit")
        payload = [F.col("asked")] if len(asked) == 1 else []
        asked.append(asked[-1].groupBy("branch", F.expr(f"rank div {RUN}").alias("run")).agg(
            F.collect_list(F.struct(digit, *payload)).alias("digits")).withColumnRenamed("run", "rank"))
    at_height = lambda height: starts.where(F.col("height") == height).select("branch", F.lit(0).cast("long").alias("rank"), "digest", "path")
    nodes = at_height(len(records))
    for height in range(len(records), 0, -1):
        # equal nodes have equal digests and one record
        known = records[height - 1].dropDuplicates(["digest"]).hint("merge")
        found = nodes.join(known, "digest").join(asked[height].hint("merge"), ["branch", "rank"]).select(
            "branch", "rank", "path", "children", F.inline("digits"))
        others = F.struct(F.array_join(F.slice("children", F.lit(1), F.col("digit")), "").alias("before"),
                          F.array_join(F.slice("children", F.col("digit") + 2, F.lit(RUN)), "").alias("after"))
        path = F.concat("path", F.array(others)).alias("path")
        if height == 1:
            last = found.select("branch", path, "asked")
        else:
            nodes = found.select("branch", (F.col("rank") * RUN + F.col("digit")).alias("rank"), F.get("children", F.col("digit")).alias("digest"),
                                 path).unionByName(at_height(height - 1))
    alone = at_height(0).join(requests, ["branch", "rank"]).select("branch", "path", "asked")
    return alone.unionByName(last) if records else alone


def build_manifest(rows: DataFrame, columns: list[str], id_col: str = "doc_id", branch_col: str = "lang",
                   keep: dict[str, Column] | None = None) -> Manifest:
    """The manifest of ``rows``, whose leaves cover the given ``columns``.

    A null branch is a branch of its own, before all others.  Null ids come
    first in their branch; rows with equal ids follow each other by their
    digests.  ``keep`` adds columns to the manifest's leaves.
    """
    branch = F.coalesce(F.concat(F.lit("="), F.col(branch_col).cast("string")), F.lit("")).alias("branch")
    leaves = _ranked(rows.select(branch, F.col(id_col).alias("id"), row_digest(*map(F.col, columns)).alias("leaf"),
                                 *(value.alias(name) for name, value in (keep or {}).items())))
    records, subroots = _grow(leaves)
    subroots = write_table(subroots, rows.sparkSession, "manifest-subroots")
    top_leaves = _ranked(subroots.select(F.lit("").alias("branch"), F.col("branch").alias("id"), F.col("subroot").alias("leaf"), "height"))
    top_records, top = _grow(top_leaves)
    root = top.select("subroot").first()
    start = top.select("branch", "height", F.col("subroot").alias("digest"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    requests = top_leaves.select("branch", "rank", F.struct("id", "height", "leaf").alias("asked"))
    paths = _descend(start, top_records, requests).select(
        F.col("asked.id").alias("branch"), "asked.height", F.col("asked.leaf").alias("subroot"), "path")
    return Manifest(root and root["subroot"], leaves.drop("n"), records, write_table(paths, rows.sparkSession, "manifest-subroots"))


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """``asked, subroot, proof`` of each request (branch, rank, asked: a struct that is handed through).

    ``proof`` holds, from the leaf up to the root, the digests ``before`` and
    ``after`` the node itself in its run, each as one text.
    """
    starts = manifest.subroots.withColumn("digest", F.col("subroot"))
    found = _descend(starts, manifest.records, requests).join(F.broadcast(manifest.subroots.select("branch", "subroot")), "branch")
    return found.select("asked", "subroot", F.reverse("path").alias("proof"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to: the manifest's own only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))
