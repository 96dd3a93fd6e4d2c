"""Classes of near-equal documents: a Jaccard join on 5-word shingles by token-combination prefixes.

All shingles have one global order, from rare to frequent ones.  Two sets of
Jaccard similarity 0.8 or more differ in so few shingles that the starts of
their ordered lists must share something:

* Rare shingles are indexed one by one.  A set of n shingles misses at most
  n / 5 of them in a similar set, so its first n / 5 + 1 are enough.
* Where a set has fewer rare ones, its prefix goes on into the frequent ones,
  which are indexed as combinations of two neighbours in the order.  A shingle
  that only one of the sets has breaks at most two combinations, so the prefix
  is extended by two shingles for each that may differ.

Every pair that shares an index key and may still reach the similarity by its
positions and its parity bits is verified on whole sets, unless both sides are
known to be in one class already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartflow.llm.components import connected_components
from kartflow.llm.texts import WordCache, limit_batches, text_bytes, text_function
from kartflow.sources.sinks import write_table

SHINGLE = 5
#: Shingles are counted in this many hash buckets; the counts order them.
BUCKETS = 1 << 18
#: Bits of the filter that tells the sets to verify.
FILTER_BITS = 1 << 25
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Sets are verified on so many leading bytes of each shingle's hash: two shingles agree in them with a chance of 2 ** -48.
KEPT_BYTES = 6
#: 256 parity bits of a set, in words of 64.
PARITY = ["parity_0", "parity_1", "parity_2", "parity_3"]
MEMBERS = pa.struct([("set_id", pa.int64()), ("shingles", pa.binary()), *((name, pa.int64()) for name in PARITY)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, hashes: WordCache) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the lower-cased 5-word runs; fewer words are one run, no words none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    hashes.trim()
    width = min(SHINGLE, len(words))
    keys = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        keys *= MULTIPLIER
        keys += ids[i: len(ids) - width + 1 + i]
    keys = _mix(keys)
    keys.sort()
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])]


def set_id(shingles: np.ndarray) -> int:
    """A signed 64-bit id of the whole set."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64)))


def packed(shingles: np.ndarray) -> bytes:
    """The leading bytes of sorted hashes."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - KEPT_BYTES:].tobytes()


def unpacked(data: pa.Buffer | bytes) -> np.ndarray:
    kept = np.frombuffer(data, np.uint8).reshape(-1, KEPT_BYTES)
    whole = np.zeros((len(kept), 8), np.uint8)
    whole[:, 8 - KEPT_BYTES:] = kept
    return whole.view("<u8").ravel()


def parity(shingles: np.ndarray) -> list[int]:
    """For each of 256 classes of shingles, whether the set holds an odd number of them.

    Each shingle that only one of two sets has changes one bit, so the sets
    differ in at least as many shingles as bits.
    """
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) & 255, minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def index_keys(shingles: np.ndarray, loads: np.ndarray, frequent_from: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index keys of a set and, for each, how many of its shingles come before it: all of them, and the frequent ones."""
    load = loads[(shingles % np.uint64(BUCKETS)).astype(np.int64)]
    order = np.lexsort((shingles, load))
    ordered, rare = shingles[order], int((load < frequent_from).sum())
    spare = len(shingles) // 5
    if rare > spare:
        return ordered[: spare + 1], np.arange(spare + 1), np.zeros(spare + 1, np.int64)
    extended = ordered[rare: rare + 2 * (spare - rare) + 3]
    pairs = _mix(extended[:-1] * MULTIPLIER + extended[1:])
    return np.concatenate([ordered[:rare], pairs]), np.arange(rare + len(pairs)), np.maximum(0, np.arange(rare + len(pairs)) - rare)


def _word_hashes() -> WordCache:
    return WordCache(xxhash.xxh3_64_intdigest)


def _survey(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, set_id, n_shingles`` of each document and, in rows of their own, ``bucket, n``: counts of distinct sets' shingles."""

    def survey(batches):
        total, hashes, seen = np.zeros(BUCKETS, np.int64), _word_hashes(), set()
        for batch in batches:
            keys, lengths, buckets = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), hashes)
                keys.append(set_id(shingles))
                lengths.append(len(shingles))
                if keys[-1] not in seen:
                    seen.add(keys[-1])
                    buckets.append((shingles % np.uint64(BUCKETS)).astype(np.int32))
                if len(buckets) == 256:
                    total += np.bincount(np.concatenate(buckets), minlength=BUCKETS)
                    buckets = []
            if buckets:
                total += np.bincount(np.concatenate(buckets), minlength=BUCKETS)
            none = pa.nulls(len(keys), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(lengths, pa.int64()), none, none], names=names)
        used = np.flatnonzero(total)
        none = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(used), pa.array(total[used])], names=names)

    names = ["doc_id", "set_id", "n_shingles", "bucket", "n"]
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))
    return texts.mapInArrow(survey, ", ".join(f"{name} long" for name in names))


def _loads(survey: DataFrame) -> np.ndarray:
    """The counts as an array of fixed length."""
    table = survey.where("bucket is not null").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    loads = np.zeros(BUCKETS, np.int64)
    loads[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return loads


def _index(texts: DataFrame, loads: np.ndarray) -> DataFrame:
    """``key, set_id, n, before, frequent``: the index entries of each distinct set."""
    usual = loads.mean()
    frequent_from = int(usual + 6 * np.sqrt(usual) + 16)

    def entries(batches):
        hashes, seen = _word_hashes(), set()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), hashes)
                key = set_id(shingles)
                if len(shingles) < 4 or key in seen:  # smaller sets are similar to equal ones only
                    continue
                seen.add(key)
                keys, before, frequent = index_keys(shingles, loads, frequent_from)
                rows.append((keys.view(np.int64), np.full(len(keys), key), np.full(len(keys), len(shingles)), before, frequent))
            if rows:
                columns = [np.concatenate(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0]), pa.array(columns[1]), *(pa.array(c.astype(np.int32)) for c in columns[2:])],
                    names=["key", "set_id", "n", "before", "frequent"])

    return texts.mapInArrow(entries, "key long, set_id long, n int, before int, frequent int")


def _may_link(other_n: str, other_rest: str, other_frequent: str):
    """Whether two sets whose first common key this is can still have 80 % of their union in common.

    At most what is left of the shorter rest is shared, and of the frequent
    shingles before the key a third: between two shared ones there is always
    one that only one set has, or they would have been a common key before.
    """
    rest = F.least(F.col("n") - F.col("before"), F.col(other_rest))
    return 27 * rest + 9 * (F.col("frequent") + F.col(other_frequent)) >= 12 * (F.col("n") + F.col(other_n))


def _same_parity(other: str):
    """Whether the parity bits allow 80 % of the union in common: then at most a ninth of both sizes together differs."""
    differing = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(other + name))) for name in PARITY), F.lit(0))
    return 9 * differing <= F.col("n") + F.col(other + "n")


def _members(ids: DataFrame, documents: DataFrame, text_col: str) -> DataFrame:
    """``set_id, shingles`` and parity bits of the sets in ``ids`` and of few others.

    A bit filter of fixed size tells tasks which to return.  A task returns a
    set once; sets that several tasks have seen are still repeated.
    """
    spark = documents.sparkSession
    slots = ids.select(F.pmod("set_id", F.lit(FILTER_BITS)).alias("slot")).groupBy(F.floor(F.col("slot") / 63).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 63)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 63 + 1, np.int64)
    bits[slots["word"].to_numpy()] = slots["bits"].to_numpy()
    wanted = spark.sparkContext.broadcast(bits)

    def start():
        hashes, seen = _word_hashes(), set()
        none = (None,) * len(MEMBERS)

        def of_text(text: bytes):
            shingles = shingle_set(text, hashes)
            key = set_id(shingles)
            at = key % FILTER_BITS
            if key in seen or not int(wanted.value[at // 63]) >> (at % 63) & 1:
                return none
            seen.add(key)
            return key, packed(shingles), *parity(shingles)

        return of_text

    members = documents.select(text_function(MEMBERS, start)(text_bytes(text_col)).alias("m")).where("m.set_id is not null").select("m.*")
    return write_table(members, spark, "set-members")


def _verified(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose sets have 80 % of their union in common."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        verdicts = []
        for a, b in zip(left, right):
            total = np.concatenate([unpacked(a.as_buffer()), unpacked(b.as_buffer())])
            total.sort(kind="stable")
            both = int((total[1:] == total[:-1]).sum())
            verdicts.append(100 * both >= 80 * (len(total) - both))
        return pa.array(verdicts, pa.bool_())

    members = members.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    return pairs.join(members.toDF("a", "shingles_a"), "a").join(members.toDF("b", "shingles_b"), "b").where(
        linked("shingles_a", "shingles_b")).select("a", "b")


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``, one row per row of the input.

    Documents are linked when their sets of distinct 5-word shingles
    (lower-cased; fewer words are one shingle) have 80 % of their union in
    common.  ``component_id`` is the smallest id that can be reached by links,
    the document's own included.  Texts without words are linked with nothing.

    Equal sets are one node of the join, whatever their number.  First each set
    is compared with the least changed set of an index key it shares; then all
    pairs that are left between different classes.
    """
    spark = documents.sparkSession
    limit_batches(spark)
    survey = write_table(_survey(documents, id_col, text_col), spark, "document-sets")
    sets = survey.where("bucket is null").select("doc_id", "set_id", "n_shingles")
    by_key = Window.partitionBy("key")
    least_changed = by_key.orderBy((F.col("before") - F.col("frequent")) / F.col("n"), "n", "set_id")
    shared = (
        _index(documents.select(text_bytes(text_col).alias("text")), _loads(survey))
        .withColumn("several", F.min("set_id").over(by_key) < F.max("set_id").over(by_key))
        .withColumn("most_left", F.max(F.col("n") - F.col("before")).over(by_key))
        .withColumn("least_n", F.min("n").over(by_key)).withColumn("most_frequent", F.max("frequent").over(by_key))
        .withColumn("first", F.first(F.struct("set_id", "n", "before", "frequent")).over(least_changed))
        .where(F.col("several") & _may_link("least_n", "most_left", "most_frequent")))
    shared = write_table(shared.select(
        "key", "set_id", "n", "before", "frequent", F.col("first.set_id").alias("first_id"), F.col("first.n").alias("first_n"),
        F.col("first.frequent").alias("first_frequent"), (F.col("first.n") - F.col("first.before")).alias("first_rest")), spark, "shared-keys")
    members = _members(shared.select("set_id").union(shared.select("first_id")), documents, text_col)

    best = shared.where((F.col("set_id") != F.col("first_id")) & _may_link("first_n", "first_rest", "first_frequent"))
    best = best.groupBy("set_id", "first_id").count().groupBy("set_id").agg(F.max_by("first_id", F.struct("count", "first_id")).alias("first_id"))
    pairs = best.select(F.least("set_id", "first_id").alias("a"), F.greatest("set_id", "first_id").alias("b")).distinct()
    links = write_table(_verified(pairs, members), spark, "set-links")
    classes = connected_components(links)

    class_of = lambda column: F.coalesce(column, F.col("set_id"))
    placed = shared.select("key", "set_id", "n", "before", "frequent").join(classes.toDF("set_id", "class"), "set_id", "left")
    placed = (
        placed.withColumn("class", class_of(F.col("class"))).withColumn("apart", F.col("class") != F.first("class").over(least_changed))
        .withColumn("mixed", F.max("apart").over(by_key)).where("mixed").dropDuplicates(["key", "set_id"]))
    bits = members.groupBy("set_id").agg(*(F.first(name).alias(name) for name in PARITY))
    placed = write_table(placed.withColumn("rest", F.col("n") - F.col("before")).join(bits, "set_id"), spark, "mixed-keys")
    other = placed.where("apart").select("key", *(F.col(name).alias("other_" + name) for name in ["set_id", "n", "rest", "frequent", "class", *PARITY]))
    left = other.join(placed, "key").where(
        (F.col("class") != F.col("other_class")) & (~F.col("apart") | (F.col("set_id") < F.col("other_set_id")))
        & _may_link("other_n", "other_rest", "other_frequent") & _same_parity("other_"))
    left = left.select(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b")).distinct()
    classes = connected_components(links.union(_verified(left, members)))

    in_class = sets.join(classes.toDF("set_id", "class"), "set_id", "left").withColumn("class", class_of(F.col("class")))
    smallest = in_class.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return in_class.join(smallest, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_similar(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each class, the one with the smallest id; columns unchanged.

    Documents without an id stay.  Rows that repeat an id count as one document
    and stay together.
    """
    dropped = similar_documents(documents, id_col, text_col).where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    return documents.join(dropped, id_col, "left_anti").select(documents.columns)
