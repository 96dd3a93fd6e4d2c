"""Toxicity severity by cumulative-link ordinal regression on a text's words."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartflow.llm import ordinal
from kartflow.llm.texts import WordCache, keep_where, text_bytes, text_function

BUCKETS = 1 << 18
#: Labelled rows that the model is fitted on, at most.
SAMPLE_ROWS = 8000
#: A word start counts only if it goes with toxic labels by this many standard errors.
MIN_Z = 5.0
REJECT_FROM = 0.7
VERDICT = pa.struct([("p_toxic", pa.float64()), ("expected_severity", pa.float64()), ("severity", pa.int32()),
                     ("kept", pa.bool_())])
PUNCTUATION = bytes(set(range(33, 127)) - set(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))


def word_buckets(word: bytes) -> list[int]:
    """Hash buckets of a lower-cased word and of its first 4, 5 and 6 characters, which insults share across endings."""
    plain = word.translate(None, PUNCTUATION).decode("utf-8", "replace")
    if not plain:
        return []
    parts = {plain, *("^" + plain[:k] for k in (4, 5, 6) if len(plain) > k)}
    return [xxhash.xxh32_intdigest(part) % BUCKETS for part in parts]


def _features(text: bytes) -> dict[int, float]:
    return {bucket: 1.0 for word in set(text.lower().split()) for bucket in word_buckets(word)}


def _severity(grades: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Labels only say toxic or not: toxic rows with more marked words than their median become grade 2."""
    toxic = grades > 0
    return np.where(toxic, np.where(marked > np.median(marked[toxic]), 2, 1), 0) if toxic.any() else grades


def fit_severity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ordinal.OrdinalModel:
    """Learn grades 0 (clean), 1 (toxic) and 2 (severe) from ``labels`` (doc_id, toxic 0/1).

    At most ``sample_rows`` labelled documents are used.  A document labelled
    twice counts with its highest label; null labels are left out.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("grade"))
    sample = ordinal.bounded_sample(known, sample_rows, "doc_id")
    texts = documents.select("doc_id", text_bytes().alias("text")).join(F.broadcast(sample), "doc_id")
    return ordinal.fit_sample(texts, _features, 3, BUCKETS, min_z=MIN_Z, regrade=_severity, l2=1e-4)


def severity(model: ordinal.OrdinalModel, text_col: str = "text", reject_from: float = REJECT_FROM) -> Column:
    """A text's ``p_toxic`` = P(grade >= 1), ``expected_severity`` (0 to 2), most likely ``severity`` and ``kept``.

    Each distinct word start adds its weight once, so repeating an insult does
    not change the grade.  Texts with ``p_toxic`` of ``reject_from`` or more are
    not kept; null and empty texts are clean.
    """
    weights = {int(b): float(model.weights[b]) for b in np.flatnonzero(model.weights)}
    thresholds = [float(t) for t in model.thresholds]

    def start():
        buckets = WordCache(lambda word: tuple(b for b in word_buckets(word) if b in weights))

        def of_text(text: bytes):
            margin = sum(weights[b] for b in sorted({b for word in set(text.lower().split()) for b in buckets[word]}))
            buckets.trim()
            tails = [1.0, *(1 / (1 + math.exp(min(500.0, t - margin))) for t in thresholds), 0.0]
            likely = max(range(len(tails) - 1), key=lambda k: tails[k] - tails[k + 1])
            return tails[1], sum(tails[1:]), likely, tails[1] < reject_from

        return of_text

    return text_function(VERDICT, start)(text_bytes(text_col))


def score_severity(documents: DataFrame, model: ordinal.OrdinalModel, id_col: str = "doc_id", text_col: str = "text",
                   reject_from: float = REJECT_FROM) -> DataFrame:
    """One row per document: its id and the fields of ``severity``."""
    verdict = severity(model, text_col, reject_from).alias("verdict")
    return documents.select(F.col(id_col).alias("doc_id"), verdict).select("doc_id", "verdict.*")


def drop_toxic(documents: DataFrame, model: ordinal.OrdinalModel, text_col: str = "text",
               reject_from: float = REJECT_FROM) -> DataFrame:
    """The documents without the toxic ones, columns unchanged."""
    return keep_where(documents, severity(model, text_col, reject_from))
