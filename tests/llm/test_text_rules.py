"""License scans, quality rules and decontamination against plain computations."""

import random
import re
import time
from collections import Counter
from re import _parser

import numpy as np

from kartflow.llm import decontamination, license_scan, quality_rules

PHRASES = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
ODD = ["", " ", None, "a", "a b", "a a a a", "one\n\none\n \none two"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")


def test_license_phrases(spark):
    rnd = random.Random(1)
    pieces = ["Under", "the", "MIT", "license", "cc", "BY", "nc", "-", "\n", " ", " * ", "é", "x", "cc-by-nc", "under the MIT License", "."]
    texts = ["".join(rnd.choice([p, p + " "]) for p in rnd.choices(pieces, k=12)) for _ in range(300)] + ODD
    rules = license_scan.phrase_rules(PHRASES) + license_scan.signature_rules()
    found = license_scan.summarize(license_scan.scan_licenses(_docs(spark, texts), rules), PHRASES).collect()
    assert len(found) == len(texts)
    for r in found:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_longer_and_earlier_rules_win(spark):
    texts = ["SPDX-License-Identifier: Apache-2.0", "Licensed under CC BY-NC-SA 4.0", "Redistribution and use in source and binary forms, with or "
             "without modification, are permitted.", "GNU General Public License, version 3", "plain prose"]
    scanned = license_scan.summarize(license_scan.scan_licenses(_docs(spark, texts), license_scan.signature_rules()), {})
    assert [r["labels"] for r in scanned.orderBy("doc_id").collect()] == ["apache-2", "cc-by-nc-sa", "bsd-2-clause", "gpl-3", ""]
    assert len(license_scan.signature_rules()) > 200


COMMON = {
    "GNU GENERAL PUBLIC LICENSE Version 3": "gpl-3", "Licensed under GPLv3": "gpl-3", "licensed under LGPLv2.1": "lgpl-2.1",
    "Apache License Version 2.0, January 2004": "apache-2", "the Mozilla Public License, v. 2.0": "mpl-2", "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License": "agpl-3",
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License": "gpl-2",
    "Eclipse Public License - v 2.0": "epl-2", "The MIT License (MIT)": "mit", "BSD 3-Clause License": "bsd-3-clause", "ISC License": "isc",
    "Boost Software License - Version 1.0": "bsl-1", "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
    "CC0 1.0 Universal": "cc0", "European Union Public Licence v. 1.2": "eupl-1.2", "zlib License": "zlib", "The Artistic License 2.0": "artistic-2",
    "SIL OPEN FONT LICENSE Version 1.1": "ofl-1.1", "GNU Free Documentation License": "gfdl", "Microsoft Public License (Ms-PL)": "ms-pl",
    "the general public needs no license version 3": "", "Apache 2 helicopters": ""}


def test_common_titles_and_notices(spark):
    scanned = license_scan.summarize(license_scan.scan_licenses(_docs(spark, list(COMMON)), license_scan.signature_rules()), {})
    assert dict(zip(COMMON, (r["labels"] for r in scanned.orderBy("doc_id").collect()))) == COMMON


def test_many_mentions_in_one_text(spark):
    text = "Licensed under the MIT License. GPLv3! " * 50_000
    began = time.monotonic()
    found = license_scan.scan_licenses(_docs(spark, [text]), license_scan.signature_rules()).first()["detections"]
    # "licensed under the mit", "under the mit license" and "license gplv3" lie in no other detection
    assert sum(d["kept"] for d in found) == 150_000 and time.monotonic() - began < 60


def _forms(pattern):
    """Every text that a pattern of letters, choices and optional parts matches."""
    forms = [""]
    for kind, value in pattern:
        if kind is _parser.LITERAL:
            parts = [chr(value)]
        elif kind is _parser.IN:
            parts = [chr(letter) for _, letter in value]
        elif kind is _parser.BRANCH:
            parts = [form for branch in value[1] for form in _forms(branch)]
        elif kind is _parser.SUBPATTERN:
            parts = _forms(value[-1])
        else:
            assert kind is _parser.MAX_REPEAT and value[:2] == (0, 1)
            parts = ["", *_forms(value[2])]
        forms = [form + part for form in forms for part in parts]
    return forms


def test_every_form_of_a_license_name_has_its_keyword(spark):
    assert [(label, form) for label, name, keyword in license_scan.LICENSES for form in _forms(_parser.parse(name)) if keyword not in form] == []
    docs = _docs(spark, ["Licensed under the Boost Software License"])
    scanned = license_scan.summarize(license_scan.scan_licenses(docs, license_scan.signature_rules()), {})
    assert [r["labels"] for r in scanned.collect()] == ["bsl-1"]


def test_all_trusted_documents_count(spark):
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('w', id, ' and') as text")
    counts = quality_rules.count_ngrams(docs)
    prior = (counts + 1) / (counts + 1).sum()
    wanted = np.log((counts + quality_rules.PRIOR_NGRAMS * prior) / (counts.sum() + quality_rules.PRIOR_NGRAMS) / prior)
    assert np.allclose(quality_rules.fit_ratio(docs, docs), wanted, atol=1e-5)


def test_edited_passages_are_found():
    rnd, missed = random.Random(5), 0
    for _ in range(1500):
        words = [f"w{rnd.randrange(500)}" for _ in range(rnd.randrange(49, 60))]
        edited = list(words)
        edited[rnd.randrange(8, 40)] = "w500"  # changes five shingles, which leaves a similarity of 0.8 or more
        index = decontamination.ItemIndex([(1, " ".join(words).encode()), (2, b"w500 w501 w502 w503 w504")])
        missed += [m[0] for m in index.find(" ".join(edited).encode())] != [1]
    assert missed == 0


def test_quality_statistics(spark):
    rnd = random.Random(2)
    texts = ["".join(rnd.choices(["aé", "b", "$#", "A|", " ", " ", "\n", "\t"], k=rnd.randrange(150))) for _ in range(200)] + ODD
    docs = _docs(spark, texts)
    judged = quality_rules.judge_documents(docs, quality_rules.fit_ratio(docs, docs.where("doc_id % 2 = 0"))).collect()
    assert len(judged) == len(texts)
    for r in judged:
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_benchmark_items_are_found(spark):
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [" ".join(rnd.choices(vocabulary, k=rnd.randrange(12, 50))) for _ in range(40)]
    benchmark = spark.createDataFrame([*enumerate(items), (98, "w1 zebra"), (97, "  "), (99, None), (None, items[0])], "item_id long, text string")
    texts, wanted = list(ODD), set()
    for i in range(200):
        words = rnd.choices(vocabulary, k=rnd.randrange(200))
        if i % 2:
            item = rnd.randrange(len(items))
            inside = items[item].split()
            if len(inside) > 45:  # one word at the end changes one shingle
                inside[-1] = "changed"
            words[len(words) // 3:len(words) // 3] = [" ".join(inside).upper() + "."]
            wanted.add((len(texts), item))
        texts.append(", ".join(words))
    wanted |= {(len(texts), 98), (len(texts) + 1, 98)}
    texts += ["the W1, Zebra", "w1 zebra", "w1 the zebra"]
    docs = _docs(spark, texts)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == wanted
    clean = decontamination.drop_leaked(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(texts) - len({d for d, _ in wanted})
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
