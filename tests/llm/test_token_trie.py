"""The trie's encodings against the tokenizers library."""

import os
import random

import pytest

from kartflow.llm.token_trie import TrieEncoder, encode_documents

tokenizers = pytest.importorskip("tokenizers")
PIECES = ["a", "e", "th", "ing", " ", "  ", "\n", "\t", "é", "日本", "😀", "'s", "'LL", "123", "--", "-" * 15, "<|endoftext|>", "<|endof",
          "\x00", " ", "ß", "word", "Antidisestablishment", "=====", "\r\n", ".", "́", "½", "٣"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_the_library(file):
    rnd = random.Random(3)
    texts = ["".join(rnd.choices(PIECES, k=rnd.randrange(15))) for _ in range(3000)] + ["a" * 5000, "ab" * 3000, "=" * 999]
    library = tokenizers.Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as f:
        trie = TrieEncoder(f.read())
    ids = trie.encode(texts)
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [trie.decode(i) for i in ids] == [library.decode(i, skip_special_tokens=False) for i in ids] == texts


def test_documents(spark, file):
    docs = spark.createDataFrame([(1, "Hello world", "x"), (2, None, "y"), (2, "", "z"), (None, "a", "z")], "doc_id long, text string, ids string")
    rows = {(r["doc_id"], r["decoded"]): len(r["ids"]) for r in encode_documents(docs, file).collect()}
    assert rows == {(1, "Hello world"): 2, (2, ""): 0, (None, "a"): 1}
