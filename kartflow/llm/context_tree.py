"""Context-tree weighting of byte texts.

Each byte is eight binary decisions, and every decision has a tree of contexts:
the 0 to ``DEPTH`` bytes before it.  A tree node predicts by the
Krichevsky-Trofimov estimate of its counts; all depths are mixed by the weights
that the training texts give them.  Counts are grouped by the ``NEAR`` bytes
next to the predicted one: all longer contexts of such a group are weighted
together in one task, so the model may grow with the corpus.  The contexts
shorter than that are few whatever the corpus, and are weighted in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kartflow.llm.texts import limit_batches, text_bytes
from kartflow.sources.sinks import write_table

#: On 170 MB of text, unseen texts take 6 % fewer bits with 6 bytes than with 4, and 2 % fewer than with 5; a 7th
#: saves another 0.5 % but triples the model.
DEPTH = 6
NEAR = 3
#: Grams that a task weights at a time, or one group of them if it is larger.
GRAMS_AT_ONCE = 1 << 18
#: Distinct words and grams that a task counts before it hands them on, and grams that it sorts at a time.
WORDS_AT_ONCE = 500_000
GRAMS_COUNTED = 1 << 21
GRAMS_WAITING = 1 << 21
#: Rows that a task hands to Spark at a time, and bytes of text or grams that it gets at a time.
ROWS_AT_ONCE = 1 << 16
BATCH_SIZE = "2m"
#: Parts of the counts for each shuffle partition, and how many of them a task hands on at a time.
PARTS_PER_PARTITION = 8
PARTS_AT_ONCE = 128
#: Bytes of text, and texts, whose grams a task looks up together.
BYTES_SCORED = 1 << 19
TEXTS_SCORED = 256
#: A byte that UTF-8 never uses stands before and after each text.
EDGE = b"\xff"
#: Grams, and words, that every task gets in memory: the most frequent ones; the others are joined.
FREQUENT = 1 << 21
FREQUENT_WORDS = 1 << 18
#: A word's pseudo-count in the unigram baseline.
SMOOTHING = 0.1
#: Stands for the word in the keys of grams: no word holds a line break.
NO_WORD = "\n"
FOUND = "word string, gram long, n long, n_tokens long, n_known long, base double, score double"


def byte_grams(text: bytes) -> np.ndarray:
    """For every byte of the lower-cased text and its end: the ``DEPTH`` bytes before it, the nearest first, and itself, as one number."""
    data = np.frombuffer(EDGE * DEPTH + text.lower() + EDGE, dtype=np.uint8).astype(np.int64)
    grams = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        grams |= data[DEPTH - back: len(data) - back] << (8 * (DEPTH + 1 - back))
    return grams


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal numbers start."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


class GramCounts:
    """Distinct grams in order, with their counts.  New ones wait until there are enough to merge."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.grams, self.n, self.waiting, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def add(self, grams: np.ndarray) -> None:
        self.waiting.append(grams)
        self.size += len(grams)
        if self.size > GRAMS_WAITING:
            self.add_waiting()

    def add_waiting(self) -> None:
        if not self.waiting:
            return
        ordered = np.concatenate(self.waiting)
        self.waiting, self.size = [], 0
        ordered.sort()
        first = _starts(ordered)
        new, n = ordered[first], np.diff(first, append=len(ordered))
        place = np.searchsorted(self.grams, new)
        known = np.zeros(len(new), bool)
        if len(self.grams):
            np.equal(self.grams[np.minimum(place, len(self.grams) - 1)], new, out=known)
        self.n[place[known]] += n[known]
        self.grams, self.n = (np.insert(old, place[~known], added[~known]) for old, added in ((self.grams, new), (self.n, n)))


def _in_order(grams: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """The distinct grams in order, and the sums of their counts."""
    order = np.argsort(grams)
    grams = grams[order]
    first = _starts(grams)
    return [grams[first], *(np.add.reduceat(n[order], first) for n in counts)]


def _in_slices(table: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (table.slice(at, ROWS_AT_ONCE) for at in range(0, table.num_rows, ROWS_AT_ONCE))


def _pack(numbers: np.ndarray) -> bytes:
    """All lowest bytes first, then the next ones: alike bytes side by side compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def count_corpus(documents: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """Counts of all words (``word`` set; the empty word is a text's end) and byte grams (``gram`` set) of the corpus.

    ``n_train`` counts the rows where ``training`` is true, ``n_all`` every row.

    Tasks hand counts on as packed arrays, dealt by hash into several parts for each shuffle
    partition; so Spark moves few rows, and a task adds up one part at a time.
    """
    n_parts = PARTS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed, summed = ["part", "training", "words", "grams", "counts"], ["word", "gram", "n_train", "n_all"]

    def packed_rows(hashes: np.ndarray, n: np.ndarray, is_training: bool, **values) -> Iterator[pa.RecordBatch]:
        """``values`` has, for ``words`` or ``grams``, a function that packs those at the given places."""
        part = (hashes % np.uint64(n_parts)).astype(np.min_scalar_type(n_parts))
        order, ends = np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=n_parts)).tolist()
        filled = [(i, order[start:end]) for i, (start, end) in enumerate(zip([0, *ends], ends)) if start < end]
        for at in range(0, len(filled), PARTS_AT_ONCE):
            some = filled[at: at + PARTS_AT_ONCE]
            columns = {"part": pa.array([i for i, _ in some], pa.int32()), "training": pa.repeat(is_training, len(some)),
                       "words": pa.nulls(len(some), pa.binary()), "grams": pa.nulls(len(some), pa.binary()),
                       "counts": pa.array([_pack(n[places]) for _, places in some], pa.binary())}
            columns |= {kind: pa.array([pack(places) for _, places in some], pa.binary()) for kind, pack in values.items()}
            yield pa.RecordBatch.from_pydict(columns)

    def word_rows(counts: Counter, is_training: bool) -> Iterator[pa.RecordBatch]:
        words, n = list(counts), np.fromiter(counts.values(), np.int64, len(counts))
        counts.clear()
        yield from packed_rows(np.fromiter(map(crc32, words), np.uint64, len(words)), n, is_training,
                               words=lambda places: b"\n".join(map(words.__getitem__, places.tolist())))

    def gram_rows(counts: GramCounts, is_training: bool) -> Iterator[pa.RecordBatch]:
        counts.add_waiting()
        grams, n = counts.grams, counts.n
        counts.clear()
        yield from packed_rows(grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32), n, is_training,
                               grams=lambda places: _pack(grams[places]))

    def count(batches):
        words, grams = [Counter(), Counter()], [GramCounts(), GramCounts()]
        for batch in batches:
            for is_training, scalar in zip(batch.column("training").to_pylist(), batch.column("text")):
                text = scalar.as_py()
                words[is_training].update(text.lower().split())
                words[is_training][b""] += 1
                grams[is_training].add(byte_grams(text))
                if len(words[is_training]) > WORDS_AT_ONCE:
                    yield from word_rows(words[is_training], is_training)
                if len(grams[is_training].grams) > GRAMS_COUNTED:
                    yield from gram_rows(grams[is_training], is_training)
        for is_training in (False, True):
            yield from word_rows(words[is_training], is_training)
            yield from gram_rows(grams[is_training], is_training)

    def part_rows(words: list[Counter], waiting: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        if words[True] or words[False]:
            distinct = list(words[True] | words[False])
            n_train, others = (np.fromiter(map(counts.__getitem__, distinct), np.int64, len(distinct)) for counts in (words[True], words[False]))
            yield from _in_slices(pa.RecordBatch.from_arrays(
                [pa.array((w.decode("utf-8", "replace") for w in distinct), pa.string()), pa.nulls(len(distinct), pa.int64()),
                 pa.array(n_train), pa.array(n_train + others)], names=summed))
        if waiting:
            grams, n_train, n_all = _in_order(*map(np.concatenate, zip(*waiting)))
            yield from _in_slices(pa.RecordBatch.from_arrays(
                [pa.nulls(len(grams), pa.string()), pa.array(grams), pa.array(n_train), pa.array(n_all)], names=summed))

    def add_up(batches):
        current, words, waiting, size = None, [Counter(), Counter()], [], 0
        for batch in batches:
            for part, is_training, some_words, grams, counts in zip(*(batch.column(name).to_pylist() for name in packed)):
                if part != current:
                    yield from part_rows(words, waiting)
                    current, words, waiting, size = part, [Counter(), Counter()], [], 0
                n = _unpack(counts)
                if grams is None:
                    for word, times in zip(some_words.split(b"\n"), n.tolist()):
                        words[is_training][word] += times
                    continue
                waiting.append((_unpack(grams), n * is_training, n))
                size += len(n)
                if size > GRAMS_COUNTED:
                    waiting, size = [tuple(_in_order(*map(np.concatenate, zip(*waiting))))], 0
        yield from part_rows(words, waiting)

    return documents.select(text_bytes(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(
        count, "part int, training boolean, words binary, grams binary, counts binary",
    ).repartition("part").sortWithinPartitions("part").mapInArrow(add_up, "word string, gram long, n_train long, n_all long")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series from x + 3 on, taken back to x."""
    y = x + 3
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2))


class Level(NamedTuple):
    """The nodes of all trees at one depth; ``nodes`` holds their context and, in its last byte, their decision.

    ``stop`` is the weight of a node's own estimate against those of longer
    contexts, ``shorter`` the node's place in the level of one byte less.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    stop: np.ndarray
    shorter: np.ndarray


def _shorten(nodes: np.ndarray) -> np.ndarray:
    """The same decisions after contexts without their farthest byte."""
    return nodes >> 16 << 8 | nodes & 255


def weigh(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray | None, n_levels: int) -> list[Level]:
    """``n_levels`` levels from the given nodes to shorter contexts.

    ``split`` is the log probability that the longer contexts give to the nodes' counts; None if there are none.
    """
    levels = []
    while True:
        log_kt = np.where(zeros + ones == 0, 0.0, _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
                          - math.log(math.pi))
        weighted = log_kt if split is None else math.log(0.5) + np.logaddexp(log_kt, split)
        stop = np.ones(len(nodes)) if split is None else np.exp(math.log(0.5) + log_kt - weighted)
        above, shorter = np.unique(_shorten(nodes), return_inverse=True)
        levels.append(Level(nodes, zeros, ones, weighted, stop, shorter))
        if len(levels) == n_levels:
            return levels
        nodes = above
        zeros, ones, split = (np.bincount(shorter, x, len(nodes)) for x in (zeros, ones, weighted))


def mix(levels: list[Level], p_one: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add each level's estimate, the shortest contexts first, with the weight of stopping there.

    ``p_one`` and ``rest``, the probability so far of a one and the weight left
    for longer contexts, are given for the last level's nodes and returned for the first one's.
    """
    for i, level in enumerate(reversed(levels)):
        if i:
            p_one, rest = p_one[level.shorter], rest[level.shorter]
        p_one = p_one + rest * level.stop * (level.ones + 0.5) / (level.zeros + level.ones + 1.0)
        rest = rest * (1 - level.stop)
    return p_one, rest


def _decisions(grams: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, list[Level]]]:
    """For each of a byte's eight decisions: every gram's bit, its place in the longest contexts' level, and the levels down to ``NEAR``.

    ``grams`` are in order, so equal nodes of the longest contexts are neighbours.
    """
    symbol = grams & 255
    for k in range(8):
        nodes, bit = grams >> 8 << 8 | 1 << k | symbol >> (8 - k), symbol >> (7 - k) & 1
        first = np.append(True, nodes[1:] != nodes[:-1])
        place = np.cumsum(first) - 1
        yield bit, place, weigh(nodes[first], np.bincount(place, n * (1 - bit)), np.bincount(place, n * bit), None, DEPTH - NEAR + 1)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Ordered grams in pieces that never part those with the same ``NEAR`` bytes."""
    waiting, size, limit = [], 0, GRAMS_AT_ONCE
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= limit:
            table = pa.Table.from_batches(waiting)
            near = table["gram"].to_numpy() >> 8 * (DEPTH + 1 - NEAR)
            cut = int(np.searchsorted(near, near[-1]))
            if cut:
                yield table.slice(0, cut)
            waiting, size = table.slice(cut).to_batches(), size - cut
            limit = max(GRAMS_AT_ONCE, 2 * size)
    if size:
        yield pa.Table.from_batches(waiting)


def gram_scores(grams: DataFrame) -> DataFrame:
    """``gram, n_all, score``: the log10 probability of each gram's last byte after the bytes before it.

    ``grams`` has every gram to score with its count ``n_train`` in the training texts, which may be 0.
    """

    def fold(batches):
        for table in _whole_groups(batches):
            for _, _, levels in _decisions(table["gram"].to_numpy(), table["n_train"].to_numpy()):
                last = levels[-1]
                nodes = np.unique(_shorten(last.nodes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), *(pa.array(np.bincount(last.shorter, x, len(nodes))) for x in (last.zeros, last.ones, last.weighted))],
                    names=["node", "zeros", "ones", "split"])

    grouped = grams.repartition(F.shiftright("gram", 8 * (DEPTH + 1 - NEAR))).sortWithinPartitions("gram")
    short = grouped.select("gram", "n_train").mapInArrow(fold, "node long, zeros double, ones double, split double").groupBy("node").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("split").alias("split")).toArrow().sort_by("node")
    levels = weigh(*(short[name].to_numpy() for name in ("node", "zeros", "ones", "split")), NEAR)
    root = len(levels[-1].nodes)
    known = grams.sparkSession.sparkContext.broadcast((levels[0].nodes, *mix(levels, np.zeros(root), np.ones(root))))

    def score(batches):
        nodes, p_short, rest_short = known.value
        for table in _whole_groups(batches):
            total = np.zeros(table.num_rows)
            for bit, place, levels in _decisions(table["gram"].to_numpy(), table["n_train"].to_numpy()):
                at = np.searchsorted(nodes, _shorten(levels[-1].nodes))
                p_one = mix(levels, p_short[at], rest_short[at])[0][place]
                total += np.log10(np.maximum(np.where(bit == 1, p_one, 1 - p_one), 1e-300))
            yield from table.select(["gram", "n_all"]).append_column("score", pa.array(total)).to_batches()

    return grouped.select("gram", "n_train", "n_all").mapInArrow(score, "gram long, n_all long, score double")


def _by_frequency(table: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``n_all`` is so high that at most ``limit`` rows have as much, and the others."""
    seen, least = 0, None
    sizes = table.groupBy("n_all").count().orderBy(F.desc("n_all")).limit(limit)
    for row in sizes.toLocalIterator():
        seen += row["count"]
        if seen > limit:
            break
        least = row["n_all"]
    return (table.where(F.col("n_all") >= least), table.where(F.col("n_all") < least)) if least is not None else (table.limit(0), table)


def score_documents(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                    frequent: int = FREQUENT) -> DataFrame:
    """Score every document after learning from those where ``training`` is true.

    Returns one row per row of the input: ``doc_id, n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequencies), ``score``
    (the context trees' log10 probability of the lower-cased text and its end)
    and ``bits_per_byte`` of the latter.  A null text is an empty one: only its
    end is scored.  Without any training text all words are equally likely.

    Tasks look up the ``frequent`` most frequent grams, and as many words but
    no more than ``FREQUENT_WORDS``, in memory; the others are summed per
    document and joined with the rest of the model.
    """
    spark = documents.sparkSession
    limit_batches(spark, BATCH_SIZE)
    counts = write_table(count_corpus(documents, training, text_col), spark, "corpus-counts")
    words = counts.where("word is not null").select("word", "n_train", "n_all")
    total, distinct = words.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count(F.when(F.col("n_train") > 0, 1))).first()
    spread = total + SMOOTHING * (distinct + 1)
    grams = counts.where("gram is not null").select("gram", "n_train", "n_all")
    scores = write_table(gram_scores(grams), spark, "gram-scores")

    top_words, rare_words = _by_frequency(words, min(frequent, FREQUENT_WORDS))
    top_grams, rare_grams = _by_frequency(scores, frequent)
    top_words, top_grams = top_words.select("word", "n_train").toArrow(), top_grams.select("gram", "score").toArrow()
    base_of = lambda n_train: math.log10((n_train + SMOOTHING) / spread)
    known_words = spark.sparkContext.broadcast({
        w.encode(): base_of(n) for w, n in zip(top_words["word"].to_pylist(), top_words["n_train"].to_pylist())})
    top_grams = top_grams.sort_by("gram")
    known_grams = spark.sparkContext.broadcast((top_grams["gram"].to_numpy(), top_grams["score"].to_numpy()))
    unseen = base_of(0)

    def look_up_words(texts: list[bytes]) -> tuple[np.ndarray, list[tuple[int, str, int]]]:
        """Each text's tokens, known tokens and base score, and its words that are not in memory."""
        totals, rare = np.zeros((3, len(texts))), []
        for i, text in enumerate(texts):
            tokens = [*text.lower().split(), b""]
            base = np.array(list(map(known_words.value.get, tokens)), float)
            missed = np.isnan(base)
            if missed.any():
                rare += ((i, word.decode("utf-8", "replace"), n) for word, n in Counter(compress(tokens, missed)).items())
                base = base[~missed]
            totals[:, i] = len(tokens), np.count_nonzero(base > unseen), base.sum()
        return totals, rare

    def look_up_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's score, and its grams that are not in memory: the text's number, the gram and its count."""
        grams, gram_scores = known_grams.value
        # a text's number in the last byte: once sorted, each gram is looked up once for all the texts
        keys = np.concatenate([byte_grams(text).view(np.uint64) << np.uint64(8) | np.uint64(i) for i, text in enumerate(texts)])
        keys.sort()
        text_no, keys = (keys & np.uint64(255)).astype(np.int64), (keys >> np.uint64(8)).view(np.int64)
        first = _starts(keys)
        distinct, n = keys[first], np.diff(first, append=len(keys))
        place = np.minimum(np.searchsorted(grams, distinct), max(0, len(grams) - 1))
        found = grams[place] == distinct if len(grams) else np.zeros(len(distinct), bool)
        each = np.zeros(len(distinct))
        each[found] = gram_scores[place[found]]
        sums = np.bincount(text_no, np.repeat(each, n), len(texts))
        missed = np.repeat(~found, n)
        keys, text_no = keys[missed], text_no[missed]
        first = _starts(keys << 8 | text_no)
        return sums, text_no[first], keys[first], np.diff(first, append=len(keys))

    def look_up(batches):
        for batch in batches:
            ids, at, waiting, size = batch.select(["doc_id", "text_hash", "n_bytes"]), 0, [], 0
            for i, scalar in enumerate(batch.column("text"), 1):
                waiting.append(scalar.as_py())
                size += len(waiting[-1])
                if size < BYTES_SCORED and len(waiting) < TEXTS_SCORED and i < batch.num_rows:
                    continue
                (n_tokens, n_known, base), rare = look_up_words(waiting)
                score, gram_text, grams, n_grams = look_up_grams(waiting)
                own, others = len(waiting), len(rare) + len(grams)
                text_no, words, n_words = zip(*rare) if rare else ((), (), ())
                rows = ids.take(pa.array(at + np.concatenate([np.arange(own), np.array(text_no, np.int64), gram_text])))
                yield from _in_slices(pa.RecordBatch.from_arrays([
                    *rows.columns,
                    pa.concat_arrays([pa.nulls(own, pa.string()), pa.array(words, pa.string()), pa.repeat(NO_WORD, len(grams))]),
                    pa.concat_arrays([pa.nulls(own + len(rare), pa.int64()), pa.array(grams)]),
                    pa.array(np.concatenate([np.zeros(own, np.int64), np.array(n_words, np.int64), n_grams])),
                    *(pa.array(np.append(x, np.zeros(others)).astype(kind)) for x, kind in (
                        (n_tokens, np.int64), (n_known, np.int64), (base, np.float64), (score, np.float64)))],
                    names=[*rows.schema.names, *(field.split()[0] for field in FOUND.split(", "))]))
                at, waiting, size = i, [], 0

    texts = documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_bytes(text_col)).alias("text_hash"),
                             F.octet_length(text_bytes(text_col)).alias("n_bytes"), text_bytes(text_col).alias("text"))
    # a text's own sums have no word and meet nothing
    own_key = F.when(F.col("word").isNull(), F.xxhash64("doc_id", "text_hash"))
    found = texts.mapInArrow(look_up, StructType([*texts.schema.fields[:3], *StructType.fromDDL(FOUND)])).withColumn(
        "key", F.coalesce("gram", own_key, F.xxhash64("word")))
    model = rare_words.select(F.xxhash64("word").alias("key"), "word", F.log10((F.col("n_train") + SMOOTHING) / spread).alias("each_base"),
                              (F.col("n_train") > 0).cast("long").alias("each_known"), F.lit(0.0).alias("each_score")).unionByName(
        rare_grams.select(F.col("gram").alias("key"), F.lit(NO_WORD).alias("word"), F.lit(0.0).alias("each_base"),
                          F.lit(0).cast("long").alias("each_known"), F.col("score").alias("each_score")))
    each = lambda c: F.col("n") * F.coalesce(c, F.lit(0))
    sums = found.join(model, ["key", "word"], "left").groupBy("doc_id", "text_hash", "n_bytes").agg(
        F.count_if(F.col("word").isNull()).alias("copies"), F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + each("each_known")).alias("n_known"),
        F.sum(F.col("base") + each("each_base")).alias("base_score"), F.sum(F.col("score") + each("each_score")).alias("score"))
    # rows that repeat id and text were summed together; each of them gets its own row again
    share = lambda c: F.col(c) / F.col("copies")
    return sums.select(
        "doc_id", share("n_tokens").cast("long").alias("n_tokens"), share("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), share("base_score").alias("base_score"), share("score").alias("score"),
        (-share("score") / math.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")).drop("copy")
