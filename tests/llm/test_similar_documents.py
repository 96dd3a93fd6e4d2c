"""Classes of near-equal documents against a comparison of all pairs."""

import random

import numpy as np
import pytest

from kartflow.llm import similar_documents as S


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Every pair is compared; classes grow until no link leads out of them."""
    sets = [_set(text) for _, text in rows]
    component = [doc_id for doc_id, _ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(component[i], component[j])
            if component[i] != low or component[j] != low:
                component[i] = component[j] = low
                changed = True
    return sorted((doc_id, len(s), c) for (doc_id, _), s, c in zip(rows, sets, component))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = rnd.choices(words, k=40)
    rows = []
    for group in range(14):
        base = rnd.choices(words, k=rnd.choice([4, 5, 8, 9, 12, 30, 80, 200]))
        if group % 3 == 0:
            base = base + passage
        for _ in range(rnd.choice([1, 3, 12])):
            text = list(base)
            for _ in range(rnd.choice([0, 0, 1, 2, 5])):
                at = rnd.randrange(len(text))
                change = rnd.random()
                text[at:at + (change < 0.7)] = [] if change < 0.2 else [rnd.choice(words)]
            rows.append((len(rows), (" " if rnd.random() < 0.8 else "\n ").join(text)))
    rows += [(len(rows) + i, text) for i, text in enumerate([None, "", " \t", "One", "one", "a b c d e", "A b c d e ", "a b c d"])]
    rnd.shuffle(rows)
    result = S.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, result.collect())) == expected(rows)


def test_frequent_shingles_as_combinations(spark, monkeypatch):
    """With few count buckets nearly every shingle is a frequent one."""
    monkeypatch.setattr(S.np, "sqrt", lambda x: -x / 8)
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(60):
        text = list(base)
        for _ in range(rnd.choice([0, 1, 2, 3, 4])):
            text[rnd.randrange(len(text))] = f"x{rnd.randrange(1000)}"
        rows.append((i, " ".join(text)))
    result = S.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, result.collect())) == expected(rows)


def test_one_document_of_each_class_stays(spark):
    rows = [(3, "a b c d e f", 1), (1, "a b c d e f", 2), (None, "a b c d e f", 3), (7, None, 4), (8, "", 5), (8, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = S.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r["component_id"] for r in kept.collect()) == [2, 3, 4, 5, 5]


def test_empty_table(spark):
    assert S.similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_parity_bits_never_exceed_the_difference():
    rnd = np.random.default_rng(3)
    for n in [0, 1, 7, 300, 5000]:
        both = rnd.integers(0, 1 << 63, n, np.uint64)
        one, other = (np.unique(np.concatenate([both, rnd.integers(0, 1 << 63, extra, np.uint64)])) for extra in (3, n // 9))
        bits = sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(S.parity(one), S.parity(other)))
        assert bits <= len(np.setxor1d(one, other))
        kept = S.unpacked(S.packed(one))
        assert (kept == one >> np.uint64(16) << np.uint64(16)).all()
