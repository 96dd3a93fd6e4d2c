"""The dataset manifest, the source audit and the secret scan against plain computations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kartflow.llm import dataset_manifest, secret_scan, source_audit


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels, place):
    path = []
    for level in levels[:-1]:
        run = level[place // 8 * 8: place // 8 * 8 + 8]
        path += run[: place % 8] + run[place % 8 + 1:]
        place //= 8
    return path


def _leaf(row):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _check_manifest(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, leaf string").repartition(5)
    new_text = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    manifest = dataset_manifest.build_manifest(docs, ["doc_id", "text"], keep={"new": dataset_manifest.row_digest(F.col("doc_id"), new_text)})
    proven = dataset_manifest.prove(manifest, manifest.leaves.select("branch", "rank", F.struct("*").alias("asked")))
    got = proven.select("asked.id", "asked.leaf", "subroot", dataset_manifest.proof_digest(F.col("proof")).alias("proof"),
                        (dataset_manifest.fold(F.col("asked.new"), F.col("proof")) == F.lit(manifest.root)).alias("same")).collect()
    groups = defaultdict(list)
    for doc_id, lang, text, _ in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, _leaf((doc_id, text)), (text or "") == (text or "").lower() or (doc_id is None or doc_id % 2 == 1)))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {lang: _levels([leaf for _, _, leaf, _ in sorted(groups[lang])]) for lang in langs}
    top = _levels([trees[lang][-1][0] for lang in langs]) if langs else [[None]]
    assert manifest.root == top[-1][0]
    wanted = [(doc_id if known else None, leaf, trees[lang][-1][0], _digest(*_siblings(trees[lang], i), *_siblings(top, langs.index(lang))), same)
              for lang in langs for i, (known, doc_id, leaf, same) in enumerate(sorted(groups[lang]))]
    assert Counter(tuple(r) for r in got) == Counter(wanted)


def test_manifest_proves_rows(spark):
    rnd = random.Random(1)
    texts = ["Abc", "abc", "", None, "é" * 50, "X" * 100_000]
    rows = [(i, rnd.choice(["de", "de", "de", None, "", "é"]), rnd.choice(texts), "clash") for i in range(700)]
    rows += [(900, "one", "Alone", "clash")] + [(901, "two", "Same", None)] * 20 + [(None, "two", None, None)] * 9
    _check_manifest(spark, rows)
    _check_manifest(spark, [(i, f"lang{i % 70}", "T", None) for i in range(200)])
    _check_manifest(spark, [(1, "en", "Only", None)])
    _check_manifest(spark, [])


def _audit(rows, top):
    """The audit by its definition: every term of every two sources."""
    docs = defaultdict(list)
    for text, lang, source in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        docs[lang or ""].append((source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)))
    result = []
    for lang, texts in docs.items():
        seen = Counter(t for _, terms in texts for t in set(terms))
        kept = sorted(t for t in seen if seen[t] >= 3)
        counts = defaultdict(Counter)
        for source, terms in texts:
            counts[source].update(t for t in terms if seen[t] >= 3)
        whole = sum(counts.values(), Counter())
        share = lambda c, t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept))
        gap = lambda p, q: (p - q) ** 2 // q
        for source, own in counts.items():
            pairs = [(sum(gap(share(own, t), share(other, t)) for t in kept), item) for item, other in counts.items() if item != source]
            more = [(gap(share(own, t), share(whole, t)), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
            for part, found in (("pair", pairs), ("term", more)):
                ranked = sorted(found, key=lambda v: (-v[0], v[1].encode()))[: top if part == "term" else None]
                result += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, start=1)]
    return sorted(result)


def test_source_audit(spark):
    rnd = random.Random(2)
    words = [f"{a}{b}" for a in "abcdeé" for b in "xyzÄß"] + ["The", "THE", "a1b"]
    rows = [(" ".join(rnd.choices(words[: rnd.randrange(3, len(words))], k=rnd.randrange(30))), rnd.choice(["en", "en", "de", None, ""]),
             rnd.choice(["s1", "s2", "s3", "s4", None])) for _ in range(300)]
    rows += [(None, "en", "silent"), ("", "fr", "s1"), ("once only", "fr", "s2"), ("w " * 50_000, "en", "s1")] + [("Tie tie", "en", "s2")] * 5
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("word", F.lit("clash"))
    got = source_audit.audit_sources(docs.repartition(4), top_terms=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _audit(rows, 5)
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


# credentials in these tests are made up
def test_fixed_patterns(spark):
    rnd = random.Random(3)
    pieces = ["password", "Token", "api_key", "apikey", "SECRET", "=", ":", " ", '"', "'", "abc", "é", "AKIA", "ABCDEFGH12345678", "0123456789ab", "beef" * 4, "\n", "."]
    texts = ["".join(rnd.choices(pieces, k=rnd.randrange(40))) for _ in range(500)] + ["", None, "é" * 50_000 + " token=" + "a1" * 40_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, found int")
    scanned = secret_scan.scan_secrets(docs, secret_scan.word_ranks(docs))
    rows = scanned.collect()
    assert len(rows) == len(texts)
    digests = {r["doc_id"]: r for r in secret_scan.summarize(scanned).collect()}
    kinds = {"assign": (r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    for r in rows:
        wanted = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, group, least)) in enumerate(kinds.items())
                  for m in re.finditer(pattern, texts[r["doc_id"]] or "") if len(m[group]) >= least]
        assert [(s["start"], s["end"], s["kind"]) for s in r["found"] if s["kind"] != "value"] == [(a, b, kind) for a, _, b, kind in sorted(wanted)]
        row = digests[r["doc_id"]]
        assert row["base_sha256"] == _digest(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(wanted)))
        assert [row[f"n_{kind}"] for kind in kinds] == [sum(w[3] == kind for w in wanted) for kind in kinds]
    assert secret_scan.word_ranks(docs.limit(0)) == {}


def test_hard_values_are_secrets_and_plain_ones_are_not(spark):
    texts = ["the password is Xk9#vQ2!mZ7 from now on", "postgres://admin:hV8$wq-31Zt@host/db", "the password is required today", "pwd: qwertyuiop123456",
             "passphrase: aaaaaaaaaaaaaaaa", "secret is 12/04/1998.", "required today summer " * 9, "compass: Xk9#vQ2!mZ7", "pass = Summer2019"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = secret_scan.scan_secrets(docs, secret_scan.word_ranks(docs)).orderBy("doc_id").collect()
    assert [[texts[r["doc_id"]][s["start"]: s["end"]] for s in r["found"]] for r in found] == [["Xk9#vQ2!mZ7"], ["hV8$wq-31Zt"]] + [[]] * 7


def test_guess_cost_is_the_cheapest_composition():
    ranks = {b"summer": 10, b"sum": 5, b"mer": 5}
    cost = lambda value: 10 ** secret_scan.guess_cost(value, ranks)
    assert round(cost(b"summer")) == 20 and round(cost(b"Summer")) == 40 and round(cost(b"5ummer")) == 40
    assert round(cost(b"summer7")) == 200 and round(cost(b"summer1998")) == 4800
    assert round(cost(b"777777")) == 120 and round(cost(b"")) == 1
