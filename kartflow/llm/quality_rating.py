"""Text quality on an ordered scale by cumulative-link regression on hashed text."""

from __future__ import annotations

import math
import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartflow.llm import ordinal
from kartflow.llm.texts import WordCache, keep_where, text_bytes, text_function

BUCKETS = 1 << 18
#: Rated rows that the model is fitted on, at most.
SAMPLE_ROWS = 8000
#: Documents are selected from this grade up, if its tail probability reaches the cut.
SELECT_GRADE = 1
SELECT_FROM = 0.5
#: Feature values are this share of a text's words, so that length does not matter.
SCALE = 10.0
REPEATED, CAPITALS = BUCKETS - 1, BUCKETS - 2
TAIL = re.compile(rb"[^0-9a-z\x80-\xff]+$")
RATING = pa.struct([("expected_grade", pa.float64()), ("p_selected", pa.float64()), ("kept", pa.bool_())])


def word_buckets(word: bytes) -> tuple[int, ...]:
    """Buckets of the lower-cased word without trailing marks, of those marks, and of writing in capitals."""
    low = word.lower()
    tail = TAIL.search(low)
    marks = tail.group() if tail else b""
    found = [xxhash.xxh32_intdigest(b"w" + low[: len(low) - len(marks)]), xxhash.xxh32_intdigest(b"m" + marks)]
    shout = (CAPITALS,) if len(word) > 2 and low != word and word.upper() == word else ()
    return tuple(h % (BUCKETS - 2) for h in found) + shout


def _features(text: bytes) -> dict[int, float]:
    words = text.split()
    found: dict[int, float] = {}
    share = SCALE / max(1, len(words))
    for word in words:
        for bucket in word_buckets(word):
            found[bucket] = found.get(bucket, 0.0) + share
    found[REPEATED] = share * sum(map(bytes.__eq__, words, words[1:]))
    return found


def fit_rating(documents: DataFrame, ratings: DataFrame, n_grades: int, sample_rows: int = SAMPLE_ROWS) -> ordinal.OrdinalModel:
    """Learn from ``ratings`` (doc_id, grade from 0 to ``n_grades`` - 1), of which at most ``sample_rows`` are used.

    A document rated twice counts with its lowest grade; null grades are left out.
    """
    known = ratings.where("grade is not null and doc_id is not null").groupBy("doc_id").agg(
        F.min(F.col("grade").cast("int")).alias("grade"))
    sample = ordinal.bounded_sample(known, sample_rows, "doc_id")
    texts = documents.select("doc_id", text_bytes().alias("text")).join(F.broadcast(sample), "doc_id")
    return ordinal.fit_sample(texts, _features, n_grades, BUCKETS, l2=1e-4)


def rating(model: ordinal.OrdinalModel, text_col: str = "text", select_grade: int = SELECT_GRADE,
           select_from: float = SELECT_FROM) -> Column:
    """A text's ``expected_grade``, ``p_selected`` = P(grade >= ``select_grade``) and ``kept``.

    A text without words has no evidence and gets what the thresholds alone say.
    """
    weights, thresholds = model.weights, [float(t) for t in model.thresholds]

    def start():
        scores = WordCache(lambda word: float(sum(weights[b] for b in word_buckets(word))))
        repeated = float(weights[REPEATED])

        def of_text(text: bytes):
            words = text.split()
            total = math.fsum(map(scores.__getitem__, words)) + repeated * sum(map(bytes.__eq__, words, words[1:]))
            scores.trim()
            margin = total * SCALE / max(1, len(words))
            tails = [1 / (1 + math.exp(min(500.0, t - margin))) for t in thresholds]
            return sum(tails), tails[select_grade - 1], tails[select_grade - 1] >= select_from

        return of_text

    return text_function(RATING, start)(text_bytes(text_col))


def rate_documents(documents: DataFrame, model: ordinal.OrdinalModel, id_col: str = "doc_id", text_col: str = "text",
                   **selection) -> DataFrame:
    """One row per document: its id and the fields of ``rating``."""
    verdict = rating(model, text_col, **selection).alias("verdict")
    return documents.select(F.col(id_col).alias("doc_id"), verdict).select("doc_id", "verdict.*")


def select_documents(documents: DataFrame, model: ordinal.OrdinalModel, text_col: str = "text", **selection) -> DataFrame:
    """The selected documents, columns unchanged."""
    return keep_where(documents, rating(model, text_col, **selection))
