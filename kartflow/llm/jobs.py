"""The operators applied to the tables of a folder: each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartflow.llm import (
    context_tree, dataset_manifest, decontamination, license_scan, quality_rating, quality_rules, secret_scan, sharding,
    similar_documents as similar, source_audit, token_trie, toxicity, url_filter,
)
from kartflow.llm.texts import limit_batches

SHARDS = 16
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context-tree code lengths of all documents; a tenth of them, by the CRC-32 of their id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    scored = context_tree.score_documents(_table(spark, tables_dir, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def grade_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity severity of all documents, learned from ``labels``."""
    documents = _table(spark, tables_dir, "documents")
    return toxicity.score_severity(documents, toxicity.fit_severity(documents, _table(spark, tables_dir, "labels")))


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    placed = sharding.shard_documents(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page's URL; the model learns from URLs that the rules decide."""
    pages = _table(spark, tables_dir, "pages")
    host, path = url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url"))
    labelled = pages.select("url", (url_filter.decide(host, path, URL_RULES)["verdict"] == "block").alias("blocked"))
    return url_filter.judge_urls(pages, URL_RULES, url_filter.fit_urls(labelled))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def detect_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of all documents."""
    rules = license_scan.phrase_rules(LICENSE_PHRASES) + license_scan.signature_rules()
    return license_scan.summarize(license_scan.scan_licenses(_table(spark, tables_dir, "documents"), rules), LICENSE_PHRASES)


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict of all documents; those labelled good and not toxic are the trusted ones."""
    documents = _table(spark, tables_dir, "documents")
    return quality_rules.judge_documents(documents, quality_rules.fit_ratio(documents, trusted(_table(spark, tables_dir, "labels"))))


def trusted(labels: DataFrame) -> DataFrame:
    return labels.where("quality = 1 and toxic = 0")


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-equal texts of every document."""
    return similar.similar_documents(_table(spark, tables_dir, "documents"))


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of all documents: 0 poor, 1 sound but toxic, 2 sound and clean."""
    documents = _table(spark, tables_dir, "documents")
    ratings = _table(spark, tables_dir, "labels").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2).alias("grade"))
    return quality_rating.rate_documents(documents, quality_rating.fit_rating(documents, ratings, 3))


def encode_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text of all documents."""
    return token_trie.digest(token_trie.encode_documents(_table(spark, tables_dir, "documents"), tokenizer_file()))


def verify_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every document against a manifest of all of them.

    A third of the documents, by the CRC-32 of their id, is presented with a
    lower-cased text; those that had capitals must not verify.
    """
    documents = _table(spark, tables_dir, "documents")
    changed = {"text": F.translate("text", CAPITALS, CAPITALS.lower())}
    presented = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0,
                       dataset_manifest.row_digest(*(changed.get(c, F.col(c)) for c in MANIFEST_COLUMNS)))
    manifest = dataset_manifest.build_manifest(documents, MANIFEST_COLUMNS, keep={"presented": presented})
    proven = dataset_manifest.prove(manifest, manifest.leaves.select("branch", "rank", F.struct("id", "leaf", "presented").alias("asked")))
    root = F.lit(manifest.root).cast("string")
    folded = dataset_manifest.fold(F.coalesce("asked.presented", "asked.leaf"), F.col("proof"))
    return proven.select(
        F.col("asked.id").alias("doc_id"), "asked.leaf", "subroot", root.alias("root"), dataset_manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_audit.audit_sources(_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in all documents."""
    documents = _table(spark, tables_dir, "documents")
    return secret_scan.summarize(secret_scan.scan_secrets(documents, secret_scan.word_ranks(documents)))
