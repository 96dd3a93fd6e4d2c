"""Quality rules: counted text statistics and an n-gram log-likelihood ratio.

The ratio compares two multinomials over hashed word n-grams, one of trusted
texts and one of the whole corpus, per n-gram of the text.  Every document at or
above the threshold stays; nothing is drawn at random.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartflow.llm.texts import WordCache, keep_where, one_of, text_bytes, text_function

BUCKETS = 1 << 16
#: Weight of the raw frequencies in the target multinomial, in n-grams.
PRIOR_NGRAMS = 20_000
KEEP_FROM = -0.35
MIN_WORDS = 50
#: Documents with more than this percentage of their words in repeated 3-word windows fail.
MAX_REPEATED = 50
TAIL = re.compile(rb"[^0-9A-Za-z\x80-\xff]+$")
SPACES = b" \t\n\v\f\r"
NOT_FIRST = bytes(range(128, 192))
SYMBOLS = b"#*$%&|<>"
STATISTICS = pa.struct([(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                       + [("log_ratio", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())])


def _word_hash(word: bytes) -> int:
    """32 bits of the lower-cased word without trailing marks, then 32 bits of those marks."""
    tail = TAIL.search(word)
    marks = tail.group() if tail else b""
    return xxhash.xxh32_intdigest(word[: len(word) - len(marks)].lower()) << 32 | xxhash.xxh32_intdigest(marks, 1)


def ngram_buckets(words: list[bytes], hashes: WordCache) -> np.ndarray:
    """Hash buckets of a text's words, of their trailing marks and of its word pairs."""
    both = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    core, marks = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    pairs = core[:-1] * np.uint64(0x9E3779B1) + core[1:] * np.uint64(0x85EBCA77)
    return (np.concatenate([core, marks, pairs >> np.uint64(7)]) % np.uint64(BUCKETS)).astype(np.int64)


def count_ngrams(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each bucket occurs in all the documents: an array of fixed length, summed by Spark."""

    def count(batches):
        total, hashes = np.zeros(BUCKETS, np.int64), WordCache(_word_hash)
        for batch in batches:
            waiting = []
            for text in batch.column("text"):
                waiting.append(ngram_buckets(text.as_py().split(), hashes))
                hashes.trim()
                if sum(map(len, waiting[-64:])) > BUCKETS or len(waiting) == 64:
                    total += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
                    waiting = []
            if waiting:
                total += np.bincount(np.concatenate(waiting), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = documents.select(text_bytes(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    table = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return counts


def fit_ratio(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw frequency per bucket.

    The raw side covers every document; the target side every document whose
    ``doc_id`` is in ``trusted``.  Without trusted texts every ratio is 0.
    """
    ids = trusted.select("doc_id").where("doc_id is not null")
    maybe_trusted = one_of(ids.select(F.xxhash64(F.col("doc_id").cast("string"))))(F.xxhash64(F.col("doc_id").cast("string")))
    # only the texts that pass the filter are shuffled for the exact join, in the same way at every size
    target = count_ngrams(documents.select("doc_id", "text").where(maybe_trusted).join(ids.hint("merge"), "doc_id", "left_semi"))
    if not target.any():
        return np.zeros(BUCKETS, np.float32)
    raw = count_ngrams(documents)
    # a bucket starts from its raw frequency, so that a small target says little about rare n-grams
    prior = (raw + 1) / (raw + 1).sum()
    return np.log((target + PRIOR_NGRAMS * prior) / (target.sum() + PRIOR_NGRAMS) / prior).astype(np.float32)


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window which the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, upto = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def judge(ratio: np.ndarray, text_col: str = "text", keep_from: float = KEEP_FROM) -> Column:
    """A text's statistics and verdict.

    ``base_failed``: under 50 words, or over half of them in repeated 3-word
    windows.  ``kept``: not that, and ``log_ratio`` (the mean over the text's
    n-grams, 0 without any) is ``keep_from`` or more.
    """

    def start():
        hashes = WordCache(_word_hash)

        def of_text(text: bytes):
            words = text.split()
            repeated = _repeated_words(words)
            log_ratio = float(ratio[ngram_buckets(words, hashes)].mean(dtype=np.float64)) if words else 0.0
            hashes.trim()
            failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED * len(words)
            return (len(words), len(text.translate(None, SPACES + NOT_FIRST)), len(text) - len(text.translate(None, SYMBOLS)),
                    _duplicate_lines(text), repeated, log_ratio, failed, not failed and log_ratio >= keep_from)

        return of_text

    return text_function(STATISTICS, start)(text_bytes(text_col))


def judge_documents(documents: DataFrame, ratio: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                    keep_from: float = KEEP_FROM) -> DataFrame:
    """One row per document: its id and the fields of ``judge``.  A null text has no words and fails."""
    return documents.select(F.col(id_col).alias("doc_id"), judge(ratio, text_col, keep_from).alias("judged")).select("doc_id", "judged.*")


def keep_good(documents: DataFrame, ratio: np.ndarray, text_col: str = "text", keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that are kept, columns unchanged."""
    return keep_where(documents, judge(ratio, text_col, keep_from))
