"""Toxicity, quality rating and URL verdicts on rows never trained on, and on odd rows."""

import random

import pytest

from kartflow.llm import ordinal, quality_rating, toxicity, url_filter

WORDS = ["the", "river", "stone", "walks", "green", "quiet", "under", "seven", "house", "music", "paper", "north"]
ODD = [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "x" * 200_000), (-5, "\x00 �"), (-5, "\x00 �"), (None, "the river")]


def _texts(seed, spoil):
    """Made-up texts, every third one spoiled."""
    rnd = random.Random(seed)
    for i in range(300):
        words = rnd.choices(WORDS, k=rnd.randrange(8, 60))
        yield i, " ".join(spoil(rnd, words) if i % 3 == 0 else words), int(i % 3 == 0)


def _insult(rnd, words):
    for _ in range(3):
        words.insert(rnd.randrange(len(words)), "grobble" + rnd.choice(["", "s", "ing", "ed", "r!"]))  # an insult made up for this test
    return words


def _garble(rnd, words):
    return [w + "%%%" for w in words]


def test_ordered_thresholds():
    import numpy as np

    features, grades = np.array([0, 1, 2] * 50), np.array([0, 1, 2] * 50)
    model = ordinal.fit(features, np.ones(150), np.arange(151), grades, 3, 8)
    assert model.thresholds[0] < model.thresholds[1] and model.weights[0] < model.weights[1] < model.weights[2]
    tails = model.tails(model.weights[:3])
    assert [int((t > 0.5).sum()) for t in tails] == [0, 1, 2]


def test_toxicity(spark):
    train, test = [*_texts(1, _insult)], [*_texts(2, _insult)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in train], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in train] + [(None, 1), (5, None), (99999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    new = spark.createDataFrame([(i, t, "x") for i, t, _ in test] + [(*o, "x") for o in ODD], "doc_id long, text string, verdict string")
    scored = toxicity.score_severity(new, model).collect()
    assert len(scored) == len(test) + len(ODD)
    kept = {r["doc_id"]: r["kept"] for r in scored}
    assert sum(kept[i] != (y == 1) for i, _, y in test) >= 0.97 * len(test)
    assert all(kept[i] for i, _ in ODD)
    left = toxicity.drop_toxic(new, model)
    assert left.columns == new.columns and left.count() == sum(r["kept"] for r in scored)


def test_quality_rating(spark):
    train, test = [*_texts(3, _garble)], [*_texts(4, _garble)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in train], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, 0 if y else 1 + i % 2) for i, _, y in train], "doc_id long, grade int")
    model = quality_rating.fit_rating(docs, ratings, 3)
    new = spark.createDataFrame([(i, t) for i, t, _ in test] + ODD, "doc_id long, text string")
    rated = {r["doc_id"]: r for r in quality_rating.rate_documents(new, model).collect()}
    assert sum(rated[i]["kept"] != (y == 1) for i, _, y in test) >= 0.97 * len(test)
    assert all(0 <= r["expected_grade"] <= 2 for r in rated.values())


@pytest.mark.parametrize("module, fit", [(toxicity, "fit_severity"), (quality_rating, "fit_rating")])
def test_without_labels(spark, module, fit):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int, grade int")
    model = getattr(module, fit)(docs, none, *([3] if module is quality_rating else []))
    assert not model.weights.any()


URLS = [
    ("http://Shop.COM/a?b=/c#d", "shop.com", "/a", "com/", "allow"),
    ("https://example.com/en/x", "example.com", "/en/x", "example.com/en/", "block"),
    ("https://www.example.com/en/x", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
    ("ftp://a.net/es/", "a.net", "/es/", "net/es/", "block"),
    ("http://x.com", "x.com", "", None, None), ("http://x.com?u=http://b.com/", "x.com", "", None, None),
    ("http://mycom/", "mycom", "/", None, None), ("no scheme", "", "", None, None), (None, "", "", None, None), ("://", "", "", None, None),
]


def test_urls(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choices("abcdefghij", k=6))
    made = [(f"http://{word()}.{'casino' * bad}{word()}.org/{word()}", bool(bad)) for bad in (0, 1) * 150]
    model = url_filter.fit_urls(spark.createDataFrame(made[:200] + [(None, True), ("x", None)], "url string, blocked boolean"))
    pages = spark.createDataFrame([(i, u[0], "h") for i, u in enumerate([*URLS, *made[200:]])], "page_id long, url string, host string")
    judged = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules, model).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(URLS):
        assert (judged[i]["host"], judged[i]["path"], judged[i]["rule"]) == (host, path, rule)
        assert judged[i]["verdict"] == verdict or verdict is None and judged[i]["verdict"] in ("allow", "block")
    right = sum((judged[len(URLS) + i]["verdict"] == "block") == bad for i, (_, bad) in enumerate(made[200:]))
    assert right >= 95
