"""Shared helpers: functions of whole texts, and bounded caches over their words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: Distinct words that a task keeps results for at a time; beyond it the cache starts anew.
CACHED_WORDS = 100_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 300_000
#: Bytes of text that a task works on at once, or one text if it is longer.
TEXTS_AT_ONCE = 4 << 20

#: Bits of a filter of numbers.
FILTER_BITS = 1 << 25


def limit_batches(spark: SparkSession, size: str = "8m") -> None:
    """From now on the session hands rows to Python in batches of this size.

    Whole texts make wide rows; by default a batch of them takes many times as
    much, in the worker and, outside its heap, in the JVM.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def one_of(numbers: DataFrame) -> Callable[[Column], Column]:
    """A test of fixed size, true for every number in the only column of ``numbers`` and for few others."""
    slots = numbers.toDF("slot").select(F.pmod("slot", F.lit(FILTER_BITS)).alias("slot")).groupBy(F.expr("slot div 63").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 63)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 63 + 1, np.int64)
    bits[slots["word"].to_numpy()] = slots["bits"].to_numpy()
    known = numbers.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        slot = values.to_numpy(zero_copy_only=False) % FILTER_BITS
        return pa.array(known.value[slot // 63] >> slot % 63 & 1 == 1)

    return test


def text_bytes(text_col: str = "text") -> Column:
    """The UTF-8 bytes of a text; a null text is an empty one."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def text_function(result: pa.DataType, start: Callable[[], Callable[[bytes], object]]) -> Callable[[Column], Column]:
    """A column function of a whole text.

    Each task calls ``start`` once for a function from a text's bytes to a value
    of ``result`` (a tuple for a struct); caches live in there.  The column
    counts as non-deterministic only so that Spark evaluates it once per row.
    """

    def start_many():
        of_text = start()
        return lambda texts: list(map(of_text, texts))

    return texts_function(result, start_many)


def texts_function(result: pa.DataType, start: Callable[[], Callable[[list[bytes]], list]]) -> Callable[[Column], Column]:
    """As ``text_function``, for functions that gain from seeing some texts together: a list of them at a time."""

    @F.arrow_udf(from_arrow_type(result))
    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_texts = start()
        for array in arrays:
            parts, texts, size = [], [], 0
            for text in array:
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size > TEXTS_AT_ONCE:
                    parts.append(pa.array(of_texts(texts), result))
                    texts, size = [], 0
            parts.append(pa.array(of_texts(texts), result))
            yield pa.concat_arrays(parts)

    return apply.asNondeterministic()


def count_words(documents: DataFrame, letters: bytes, by: list[str], text_col: str = "text") -> DataFrame:
    """``*by, word, n, texts``: how often each word occurs and in how many texts, in partial sums still to be added up.

    ``letters`` translates a text's bytes so that blanks part its words.  For
    every value of the string columns ``by`` there is also a row with a null word and counts of 0.
    """

    def rows(counts):
        columns = [[] for _ in range(len(by) + 3)]
        for group, (n, texts) in counts.items():
            words = [None, *(w.decode("utf-8", "replace") for w in n)]
            for column, values in zip(columns, [*([value] * len(words) for value in group), words, [0, *n.values()], [0, *map(texts.__getitem__, n)]]):
                column.extend(values)
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:-2]), *(pa.array(c, pa.int64()) for c in columns[-2:])],
                                         names=[*by, "word", "n", "texts"])

    def count(batches):
        counts, added = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            groups = zip(*(batch.column(name).to_pylist() for name in by)) if by else iter(tuple, None)
            for text, group in zip(batch.column("text"), groups):
                words = text.as_py().translate(letters).split()
                distinct = set(words)
                n, texts = counts[group]
                n.update(words)
                texts.update(distinct)
                added += len(distinct)
                if added > COUNTED_WORDS:
                    added = sum(len(n) for n, _ in counts.values())
                    if added > COUNTED_WORDS // 2:
                        yield from rows(counts)
                        counts.clear()
                        added = 0
        yield from rows(counts)

    return documents.select(*by, text_bytes(text_col).alias("text")).mapInArrow(
        count, ", ".join([*(f"{name} string" for name in by), "word string, n long, texts long"]))


def keep_where(documents: DataFrame, verdict: Column, field: str = "kept") -> DataFrame:
    """The documents, all their columns unchanged, whose ``verdict`` struct has a true ``field``."""
    name = "verdict"
    while name in documents.columns:
        name += "_"
    return documents.withColumn(name, verdict).where(F.col(name)[field]).drop(name)


class WordCache(dict):
    """``cache[word]`` computes a word's value once.  Call ``trim`` between texts."""

    def __init__(self, compute: Callable[[bytes], object], size: int = CACHED_WORDS):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, word: bytes):
        value = self[word] = self.compute(word)
        return value

    def trim(self) -> None:
        if len(self) > self.size:
            self.clear()
