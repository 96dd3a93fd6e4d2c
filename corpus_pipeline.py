"""From raw documents to encoded training text, in stages.

Each stage takes (spark, docs, tables_dir), where ``docs`` are the documents
that the stage before it kept, and returns a DataFrame.  ``run`` writes every
stage's result to the shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kartflow.llm import decontamination, jobs, quality_rules, similar_documents, token_trie, toxicity
from kartflow.sources.sinks import write_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic; the model learns from the labelled ones among them."""
    return toxicity.drop_toxic(docs, toxicity.fit_severity(docs, _table(spark, tables_dir, "labels")))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    ratio = quality_rules.fit_ratio(docs, jobs.trusted(_table(spark, tables_dir, "labels")))
    return quality_rules.keep_good(docs, ratio)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-equal ones."""
    return similar_documents.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaked(docs, _table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every document left."""
    return token_trie.encode_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good_quality),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), spark, name.replace(" ", "-"))
    return docs
