"""How far the sources of a corpus differ in their words.

Every source of a language gives each term a smoothed share of its words, in
billionths.  The divergence between two sources sums (p - q)^2 / q over all
terms, in whole numbers.  Most terms occur in few sources, so the sum starts
from the value that all terms would have with no occurrence at all; what single
sources and pairs of sources change in it is added.

For the pairs, the terms' rows of non-zero counts, in the order of the sources, form
a frequent-pattern tree: rows that start alike share nodes.  A node and one of its
ancestors stand for all terms below the node, and their correction is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartflow.llm.texts import count_words
from kartflow.sources.sinks import write_table

#: ASCII letters are lower-cased; every other ASCII character parts terms.
TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SHARES = 10**9
MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: Cells of the term rows that a task turns into a tree at a time.
CELLS_AT_ONCE = 1 << 20


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(n: Column, total: Column) -> Column:
    """1 + SHARES * (n + 1) / total, rounded down.  Decimals, as the product may pass 64 bits."""
    return _div((n + 1).cast("decimal(19,0)") * F.lit(SHARES).cast("decimal(10,0)"), total.cast("decimal(19,0)")) + 1


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """As ``_share``, by long division in steps of a thousand."""
    shares, rest = np.divmod(n + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        shares = shares * 1000 + digits
    return shares + 1


def _gap(p, q):
    """(p - q)^2 / q, rounded down, of columns or arrays."""
    return _div((p - q) * (p - q), q) if isinstance(p, Column) else (p - q) ** 2 // q


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows as matrices of source numbers and counts (-1 behind a row's end), with their multiplicities."""
    for batch in batches:
        lists, terms = batch.column("counts"), batch.column("terms").to_numpy()
        lengths = lists.value_lengths().to_numpy()
        rows = max(1, CELLS_AT_ONCE // max(1, lengths.max(initial=0)))
        for at in range(0, len(lists), rows):
            part, size = lists.slice(at, rows).flatten(), lengths[at: at + rows]
            inside = np.arange(size.max()) < size[:, None]
            sources, n = np.full(inside.shape, -1), np.full(inside.shape, -1)
            sources[inside], n[inside] = part.field("source_no").to_numpy(), part.field("n").to_numpy()
            yield sources, n, terms[at: at + rows]


def pair_corrections(sources: np.ndarray, n: np.ndarray, terms: np.ndarray, totals: np.ndarray) -> Iterator[pd.DataFrame]:
    """What terms that occur in both of two sources change: ``source_no, item_no`` and sums for p of the one and q of the other.

    The rows are in order, so the tree's nodes at a depth are runs of rows that agree up to there.
    """
    none, starts = _shares(np.zeros_like(totals), np.maximum(totals, 1)), np.arange(len(terms)) == 0
    for depth in range(sources.shape[1]):
        starts[1:] |= (sources[1:, depth] != sources[:-1, depth]) | (n[1:, depth] != n[:-1, depth])
        first = np.flatnonzero(starts)
        real = sources[first, depth] >= 0
        below, first, changes = np.add.reduceat(terms, first)[real], first[real], []
        own = sources[first, depth]
        p = _shares(n[first, depth], totals[own])
        for ancestor in range(depth):
            other = sources[first, ancestor]
            q = _shares(n[first, ancestor], totals[other])
            for i, j, a, b in ((own, other, p, q), (other, own, q, p)):
                change = _gap(a, b) - _gap(a, none[j]) - _gap(none[i], b) + _gap(none[i], none[j])
                changes.append(pd.DataFrame({"source_no": i, "item_no": j, "value": change * below}))
        if changes:
            yield pd.concat(changes).groupby(["source_no", "item_no"], as_index=False).sum()


def audit_sources(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                  top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair``: the divergence from each other source of the language.  Part
    ``term``: the ``top_terms`` terms that the source uses more than its
    language does, by their share of the divergence from it.  Terms in fewer than
    three documents of a language do not count.  Null texts, languages and
    sources are empty ones; a source without terms is compared all the same, and
    a language without terms has divergences of 0.
    """
    spark = documents.sparkSession
    named = documents.select(text_col, *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))))
    # one shuffle: sums per source and then rows per term need the same rows together
    counted = count_words(named, TO_TERMS, ["lang", "source"], text_col).repartition("lang", "word").groupBy("lang", "word", "source").agg(
        F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    rows = counted.groupBy("lang", "word").agg(
        F.sum("texts").alias("texts"), F.sum("n").alias("lang_n"), F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
    rows = write_table(rows.where((F.col("texts") >= MIN_DOCUMENTS) | F.col("word").isNull()), spark, "term-rows")
    kept = rows.where("word is not null")

    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_n"))
    groups = rows.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n")).join(terms, "lang", "left")
    number = (F.row_number().over(Window.orderBy("lang", "source")) - 1).cast("long")
    groups = write_table(groups.select(
        "lang", "source", number.alias("source_no"), F.coalesce("terms", F.lit(0)).alias("terms"), (F.col("n") + F.col("terms")).alias("total"),
        (F.col("lang_n") + F.col("terms")).alias("lang_total")), spark, "term-sources")
    none = groups.withColumn("p_none", _share(F.lit(0), F.col("total")))
    counts = kept.select("lang", "word", "lang_n", F.inline("counts")).join(none, ["lang", "source"])

    p, q = _share(F.col("n"), F.col("total")), _share(F.col("lang_n"), F.col("lang_total"))
    more = counts.select("lang", "source", F.col("word").alias("item"), p.alias("p"), q.alias("q")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), "item", _gap(F.col("p"), F.col("q")).alias("value"))

    other = none.select("lang", F.col("source").alias("item"), F.col("source_no").alias("item_no"), F.col("p_none").alias("q_none"))
    pairs = none.join(other, "lang").where("source_no <> item_no")
    base = pairs.select("source_no", "item_no", F.coalesce(F.col("terms") * _gap(F.col("p_none"), F.col("q_none")), F.lit(0)).alias("value"))
    alone = counts.groupBy("lang", "source_no", "p_none", p.alias("p")).agg(F.count("*").alias("m")).join(other, "lang").where("source_no <> item_no")
    p, p_none, q_none = F.col("p"), F.col("p_none"), F.col("q_none")
    as_source = alone.select("source_no", "item_no", F.col("m") * (_gap(p, q_none) - _gap(p_none, q_none)))
    as_item = alone.select("item_no", "source_no", F.col("m") * (_gap(q_none, p) - _gap(q_none, p_none)))

    # the result has a row for every two sources of a language, so the sources themselves are few
    totals = groups.select("source_no", F.coalesce("total", F.lit(0)).alias("total")).toArrow().sort_by("source_no")["total"].to_numpy()

    def correct(batches):
        for part in _matrices(batches):
            for sums in pair_corrections(*part, totals):
                yield pa.RecordBatch.from_pandas(sums, preserve_index=False)

    numbers = groups.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("source", "source_no"))).alias("numbers"))
    numbered = F.transform("counts", lambda c: F.struct(F.col("numbers")[c["source"]].alias("source_no"), c["n"].alias("n")))
    patterns = kept.join(numbers, "lang").groupBy(numbered.alias("counts")).agg(F.count("*").alias("terms"))
    tree = patterns.repartitionByRange("counts").sortWithinPartitions("counts").mapInArrow(correct, "source_no long, item_no long, value long")
    summed = base.union(as_source).union(as_item).union(tree).groupBy("source_no", "item_no").agg(
        F.sum(F.col("value").cast("decimal(20,0)")).cast("long").alias("value"))
    differ = summed.join(groups.select("source_no", "lang", "source"), "source_no").join(
        groups.select(F.col("source_no").alias("item_no"), F.col("source").alias("item")), "item_no").select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return differ.withColumn("rank", rank).unionByName(more.withColumn("rank", rank).where(F.col("rank") <= top_terms))
