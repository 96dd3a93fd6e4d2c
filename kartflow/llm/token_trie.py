"""Byte-pair encoding of documents by a depth-first walk over the trie of their words.

The encoding of a prefix ends in one certain token, and that token follows from
the last tokens of shorter prefixes: it is the longest vocabulary entry that
ends there and that merging would leave beside the token before it.  So the
last token is a state of a trie node, and words that share a prefix share its
work.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartflow.llm.texts import CACHED_WORDS, text_bytes, texts_function

#: How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def byte_letters() -> dict[str, int]:
    """Byte-level vocabulary files write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TrieEncoder:
    """Encodes and decodes with the contents of a byte-level BPE ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {to_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.pieces = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in added.items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(to_bytes(a), to_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.born = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.starts = {t[:k] for t in self.ids for k in range(1, len(t) + 1)}
        self.added = added
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.stay: dict[tuple[bytes, bytes], bool] = {}
        self.encoded: dict[str, tuple[int, ...]] = {text: (i,) for text, i in added.items()}

    def _stays(self, left: bytes, right: bytes) -> bool:
        """Whether merging ``left + right`` from single bytes ends in just these two tokens.

        It does unless two pieces that once met at the border would have merged
        before either grew on.  Going back in time, the younger piece is undone.
        """
        pair = left, right
        known = self.stay.get(pair)
        if known is None:
            ranks, born = self.ranks, self.born
            never = len(ranks)
            known = pair not in ranks
            while known:
                left_born, right_born = born.get(left, (-1,)), born.get(right, (-1,))
                if left_born[0] == right_born[0] == -1:
                    break
                if left_born[0] > right_born[0]:
                    left = left_born[2]
                    known = ranks.get((left, right), never) >= left_born[0]
                else:  # of equal merges, the one further left comes first
                    right = right_born[1]
                    known = ranks.get((left, right), never) > right_born[0]
            if len(self.stay) > CACHED_WORDS:
                self.stay.clear()
            self.stay[pair] = known
        return known

    def encode_words(self, words: Iterable[str]) -> None:
        """Add the encodings of new distinct words; in sorted order, they are the trie's nodes depth first."""
        last: list[bytes] = [b""]  # last token of each prefix of the current word
        live: list[list[int]] = [[]]  # where vocabulary entries that may still go on have begun
        before, starts, ids = b"", self.starts, self.ids
        for word, text in sorted((w.encode(), w) for w in words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1:], live[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                begun, token = [], None
                for begin in (*live[-1], end - 1):
                    piece = word[begin:end]
                    if piece in starts:
                        begun.append(begin)
                        if token is None and piece in ids and (not begin or self._stays(last[begin], piece)):
                            token = piece
                last.append(token)
                live.append(begun)
            found, end = [], len(word)
            while end:
                found.append(ids[last[end]])
                end -= len(last[end])
            self.encoded[text] = tuple(reversed(found))
            before = word

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The token ids of each text; their words go through one trie."""
        split = [self.split_added.split(text) if self.split_added else [text] for text in texts]
        words = [[w for part in parts for w in ((part,) if part in self.added else WORDS.findall(part))] for parts in split]
        if len(self.encoded) > CACHED_WORDS:
            self.encoded.clear()
            self.encoded.update({text: (i,) for text, i in self.added.items()})
        known = self.encoded
        self.encode_words({w for w in set().union(*words) if w not in known})
        return [[i for w in line for i in known[w]] for line in words]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> TrieEncoder:
    """One encoder for all tasks of a Python worker."""
    return TrieEncoder(tokenizer_json)


def encoding(tokenizer_json: str, text_col: str = "text") -> Column:
    """A text's token ``ids`` and the text ``decoded`` from them.  A null or empty text has none."""

    def start():
        trie = encoder(tokenizer_json)

        def of_texts(texts: list[bytes]):
            encoded = trie.encode([text.decode("utf-8", "replace") for text in texts])
            return [(np.array(ids, dtype=np.int32), trie.decode(ids)) for ids in encoded]

        return of_texts

    return texts_function(ENCODED, start)(text_bytes(text_col))


def encode_documents(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, ids, decoded``.  Special tokens are recognised in a text, none is added.

    ``tokenizer_file`` is read here, once; tasks get its contents.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        column = encoding(file.read(), text_col)
    return documents.select(F.col(id_col).alias("doc_id"), column.alias("encoded")).select("doc_id", "encoded.*")


def digest(encoded: DataFrame) -> DataFrame:
    """Per document, the number of tokens and SHA-256 digests of the comma-joined ids and of the decoded text."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
