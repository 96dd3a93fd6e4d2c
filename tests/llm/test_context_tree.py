"""Context-tree scores against a plain recursive computation, and on texts never seen."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kartflow.llm import context_tree as C

ROWS = [(1, "The cat sat on the mat. The cat!"), (2, "the dog sat on a log\nthe end"), (3, None), (4, "Zoë zzz cat"), (5, ""),
        (5, ""), (None, "the mat"), (10, "the cat sat on a mat")]


def log_kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


def tree_scores(training, texts):
    """Every node of every decision's tree, weighted from the leaves up."""
    counts = defaultdict(lambda: [0, 0])
    steps = lambda text: [(data[i - C.DEPTH:i], data[i]) for data in [C.EDGE * C.DEPTH + text.encode().lower() + C.EDGE]
                          for i in range(C.DEPTH, len(data))]
    decisions = lambda byte: [((1 << k) | byte >> (8 - k), byte >> (7 - k) & 1) for k in range(8)]
    for text in training:
        for context, byte in steps(text):
            for node, bit in decisions(byte):
                for depth in range(C.DEPTH + 1):
                    counts[context[C.DEPTH - depth:], node][bit] += 1
    children = defaultdict(list)
    for context, node in list(counts):
        if context:
            children[context[1:], node].append((context, node))
    weighted = {}
    for context, node in sorted(counts, key=lambda k: -len(k[0])):
        own = log_kt(*counts[context, node])
        below = sum(weighted[c] for c in children[context, node])
        weighted[context, node] = own if len(context) == C.DEPTH else math.log(0.5 * math.exp(own) + 0.5 * math.exp(below))

    def p_one(context, node, depth=0):
        key = context[C.DEPTH - depth:], node
        zeros, ones = counts.get(key, (0, 0))
        estimate = (ones + 0.5) / (zeros + ones + 1)
        if depth == C.DEPTH:
            return estimate
        stop = math.exp(math.log(0.5) + log_kt(zeros, ones) - weighted.get(key, 0.0))
        return stop * estimate + (1 - stop) * p_one(context, node, depth + 1)

    return [sum(math.log10(p if bit else 1 - p) for context, byte in steps(text) for node, bit in decisions(byte)
                for p in [p_one(context, node)]) for text in texts]


@pytest.mark.parametrize("frequent", [5])
def test_scores(spark, frequent):
    docs = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, score string")
    scored = C.score_documents(docs, F.col("doc_id") < 10, frequent=frequent).collect()
    training = [t or "" for i, t in ROWS if i is not None and i < 10]
    tokens = Counter(w for t in training for w in [*t.lower().split(), None])
    total, distinct = sum(tokens.values()), len(tokens)
    trees = tree_scores(training, [t or "" for _, t in ROWS])
    wanted = []
    for (doc_id, text), score in zip(ROWS, trees):
        own = [*(text or "").lower().split(), None]
        base = sum(math.log10((tokens[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        wanted.append((doc_id or -1, len(own), sum(w in tokens for w in own), total, base, score))
    got = sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in scored)
    assert [g[:4] for g in got] == [w[:4] for w in sorted(wanted)]
    assert [x for g in got for x in g[4:]] == pytest.approx([x for w in sorted(wanted) for x in w[4:]], rel=1e-4)


def test_unseen_texts_gain_from_long_contexts(spark):
    # made-up words that end alike: only the fifth byte back tells which two words may follow
    rnd, letters = random.Random(4), "bcdfghjklmnpqrstvwxz"
    texts = []
    for _ in range(400):
        at = [rnd.randrange(20)]
        while len(at) < 30:
            at.append((3 * at[-1] + rnd.randrange(2)) % 20)
        texts.append(" ".join(letters[i] + "ing" for i in at))
    assert not set(texts[300:]) & set(texts[:300])
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    unseen = C.score_documents(docs, F.col("doc_id") < 300).where("doc_id >= 300").collect()
    assert len(unseen) == 100 and all(r["score"] > r["base_score"] for r in unseen)


def test_empty_table(spark):
    assert C.score_documents(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).collect() == []
