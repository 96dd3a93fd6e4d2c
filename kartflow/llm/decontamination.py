"""Finds benchmark items inside documents.

Windows as long as an item are fingerprinted with SimHash.  A multi-index over
the items' fingerprints returns every item within the Hamming radius: split into
eight blocks, two fingerprints that differ in at most 23 bits have one block
that differs in at most two.  The weighted similarity of the 5-word shingles
then decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartflow.llm.license_scan import TO_WORDS
from kartflow.llm.texts import keep_where, text_bytes, text_function

SHINGLE = 5
MIN_SIMILARITY = 0.8
RADIUS = 23
BLOCKS = 8
#: What a block's value is changed by to reach all values that differ in at most two bits.
FLIPS = sorted({1 << i | 1 << j for i in range(8) for j in range(8)} | {0})
#: Items that a task holds at a time; a larger benchmark is searched for in blocks, one pass over the documents each.
ITEMS_AT_ONCE = 20_000
MATCHES = pa.list_(pa.struct([("item_id", pa.int64()), ("start_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]))


def _mix(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all their bits."""
    x = numbers.astype(np.uint64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


def shingle_keys(word_ids: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """A 64-bit key for each run of ``width`` words."""
    keys = np.zeros(max(0, len(word_ids) - width + 1), np.uint64)
    for i in range(width if len(keys) else 0):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + _mix(word_ids[i: len(word_ids) - width + 1 + i] + 2)
    return _mix(keys)


def simhash(keys: np.ndarray) -> int:
    """The 64-bit fingerprint in which each bit follows the majority of the shingles."""
    bits = np.unpackbits(keys.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(keys)).tobytes(), "big")


def weighted_similarity(left: Counter, right: Counter) -> float:
    """Shared over total shingles, each weighing as often as it occurs."""
    shared = sum((left & right).values())
    return shared / (sum(left.values()) + sum(right.values()) - shared)


class ItemIndex:
    """Items by the values of their fingerprints' blocks; those of fewer than five words, one shingle each, by that shingle."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.vocabulary: dict[bytes, int] = {}
        self.items, self.places, self.short = [], defaultdict(set), defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = text.translate(TO_WORDS).split()
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words], np.int64)
            if 0 < len(words) < SHINGLE:
                self.short[len(words)][int(shingle_keys(ids, len(words))[0])].append(item_id)
            if len(words) >= SHINGLE:
                keys = shingle_keys(ids)
                for offset, key in enumerate(keys.tolist()):
                    self.places[key].add((offset, len(words)))
                self.items.append((item_id, simhash(keys), Counter(keys.tolist())))
        self.shingles = np.array(sorted(self.places), np.uint64)
        self.blocks = [defaultdict(list) for _ in range(BLOCKS)]
        for i, (_, fingerprint, _) in enumerate(self.items):
            for block, value in zip(self.blocks, fingerprint.to_bytes(BLOCKS, "big")):
                block[value].append(i)

    def within(self, fingerprint: int) -> list[int]:
        """The positions of all items within the Hamming radius."""
        near = {i for block, value in zip(self.blocks, fingerprint.to_bytes(BLOCKS, "big"))
                for flip in FLIPS for i in block.get(value ^ flip, ())}
        return sorted(i for i in near if (self.items[i][1] ^ fingerprint).bit_count() <= RADIUS)

    def find(self, text: bytes) -> list[tuple[int, int, int, float]]:
        """The best window of every item that the text holds."""
        words = text.translate(TO_WORDS).split()
        ids = np.fromiter((self.vocabulary.get(w, -1) for w in words), np.int64, len(words))
        whole = self._find_short(ids)
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        runs = np.flatnonzero(unknown[SHINGLE:] == unknown[:-SHINGLE]) if len(words) >= SHINGLE else ()
        if not len(runs):
            return sorted(whole)
        keys = shingle_keys(ids)
        at = np.searchsorted(self.shingles, keys[runs])
        hits = runs[(at < len(self.shingles)) & (self.shingles[np.minimum(at, len(self.shingles) - 1)] == keys[runs])]
        # a window without any of the items' shingles can't be similar to one, so only those around such shingles count
        windows = {(min(max(0, place - offset), max(0, len(words) - size)), min(size, len(words)))
                   for place in hits.tolist() for offset, size in self.places[int(keys[place])]}
        best: dict[int, tuple[float, int, int]] = {}
        for begin, size in sorted(windows):
            inside = keys[begin: begin + size - SHINGLE + 1]
            counted = None
            for i in self.within(simhash(inside)):
                counted = counted or Counter(inside.tolist())
                item_id, _, shingles = self.items[i]
                similarity = weighted_similarity(counted, shingles)
                if similarity >= MIN_SIMILARITY and (item_id not in best or similarity > best[item_id][0]):
                    best[item_id] = similarity, begin, size
        return sorted([*whole, *((item_id, begin, size, similarity) for item_id, (similarity, begin, size) in best.items())])

    def _find_short(self, ids: np.ndarray) -> list[tuple[int, int, int, float]]:
        """The first place of every item of fewer than five words."""
        found = []
        for width, items in self.short.items():
            keys = shingle_keys(ids, width)
            at, first = np.unique(keys, return_index=True)
            for i in np.flatnonzero(np.isin(at, np.array(list(items), np.uint64))):
                found += [(item_id, int(first[i]), width, 1.0) for item_id in items[int(at[i])]]
        return found


def _found(items: list[tuple[int, bytes]], text_col: str) -> Column:
    def start():
        return ItemIndex(items).find

    return text_function(MATCHES, start)(text_bytes(text_col))


def _item_blocks(benchmark: DataFrame):
    rows = benchmark.where("item_id is not null").select("item_id", text_bytes().alias("text")).toLocalIterator()
    while block := [(r["item_id"], bytes(r["text"])) for r in islice(rows, ITEMS_AT_ONCE)]:
        yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, item_id, start_word, n_words, similarity`` of each benchmark item (item_id, text) that a document holds.

    Case and punctuation do not matter.  Items of fewer than five words must
    stand in the text as they are.  Items without words or with a null id are not
    searched for; documents without a match return no row.
    """
    parts = [documents.select(F.col(id_col).alias("doc_id"), _found(items, text_col).alias("found")).select("doc_id", F.inline("found"))
             for items in [*_item_blocks(benchmark)] or [[]]]
    return reduce(DataFrame.unionByName, parts)


def drop_leaked(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    for items in _item_blocks(benchmark):
        clean = F.struct((F.size(_found(items, text_col)) == 0).alias("kept"))
        documents = keep_where(documents, clean)
    return documents
