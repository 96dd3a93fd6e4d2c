"""License detection by ordered signature rules over a text's words.

A text is reduced to its lower-cased words, one space apart, so that the rules
need not care about line breaks, comment marks or punctuation.  Each rule is a
regex with a keyword that any match contains; texts and rules without their
keyword are passed over.  A detection that lies inside one of higher priority
is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartflow.llm.texts import text_bytes, text_function

#: ASCII letters are lower-cased; every other ASCII character that is no digit parts words.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

#: Licenses: label, names (regexes over lower-case words) and the keyword that every name contains.
LICENSES = [
    ("mit", r"mit|expat", ""),
    ("apache-1.1", r"apache (?:software )?(?:license )?(?:version )?1 1", "apache"),
    ("apache-2", r"apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?", "apache"),
    ("gpl-1", r"(?:gnu )?(?:gpl|general public license) ?(?:version |v ?)?1(?: 0)?", "g"),
    ("gpl-2", r"(?:gnu )?(?:gpl|general public license) ?(?:version |v ?)?2(?: 0)?", "g"),
    ("gpl-3", r"(?:gnu )?(?:gpl|general public license) ?(?:version |v ?)?3(?: 0)?", "g"),
    ("lgpl-2", r"(?:gnu )?(?:lgpl|library general public license) ?(?:version |v ?)?2(?: 0)?", "l"),
    ("lgpl-2.1", r"(?:gnu )?(?:lgpl|lesser general public license) ?(?:version |v ?)?2 1", "l"),
    ("lgpl-3", r"(?:gnu )?(?:lgpl|lesser general public license) ?(?:version |v ?)?3(?: 0)?", "l"),
    ("agpl-3", r"(?:gnu )?(?:agpl|affero general public license) ?(?:version |v ?)?3(?: 0)?", "a"),
    ("gfdl", r"(?:gnu )?(?:gfdl|free documentation license)", "f"),
    ("bsd-2-clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)", "bsd"),
    ("bsd-3-clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)", "bsd"),
    ("bsd-4-clause", r"(?:bsd 4 clause|4 clause bsd|original bsd)", "bsd"),
    ("bsd-0-clause", r"(?:0bsd|zero clause bsd|bsd zero clause)", "bsd"),
    ("isc", r"isc", "isc"),
    ("mpl-1.1", r"(?:mpl|mozilla public license) ?(?:version |v ?)?1 1", "m"),
    ("mpl-2", r"(?:mpl|mozilla public license) ?(?:version |v ?)?2(?: 0)?", "m"),
    ("epl-1", r"(?:epl|eclipse public license) ?(?:version |v ?)?1(?: 0)?", "e"),
    ("epl-2", r"(?:epl|eclipse public license) ?(?:version |v ?)?2(?: 0)?", "e"),
    ("cddl-1", r"(?:cddl|common development and distribution license)(?: version| v)?(?: ?1)?(?: 0)?", "d"),
    ("cpl-1", r"(?:cpl|common public license)(?: version| v)?(?: ?1)?(?: 0)?", "c"),
    ("eupl-1.2", r"(?:eupl|european union public licen[cs]e) ?(?:version |v ?)?1 2", "eu"),
    ("artistic-1", r"artistic(?: license)? 1(?: 0)?", "artistic"),
    ("artistic-2", r"artistic(?: license)? 2(?: 0)?", "artistic"),
    ("bsl-1", r"(?:boost software license|bsl 1 0)", "b"),
    ("zlib", r"zlib(?: libpng)?", "zlib"),
    ("wtfpl", r"wtfpl", "wtfpl"),
    ("unlicense", r"unlicense", "unlicense"),
    ("psf-2", r"(?:psf|python software foundation)(?: license)?(?: version)?(?: 2)?(?: 0)?", "p"),
    ("ofl-1.1", r"(?:ofl|(?:sil )?open font license)(?: version| v)?(?: 1 1)?", "o"),
    ("odbl-1", r"(?:odbl|open database license)(?: v?1 0)?", "d"),
    ("ms-pl", r"(?:ms pl|microsoft public license)", "m"),
    ("cc0", r"(?:cc0|cc zero|creative commons zero)", "c"),
    ("cc-by-nc-nd", r"(?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:s|atives))", "c"),
    ("cc-by-nc-sa", r"(?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)", "c"),
    ("cc-by-nc", r"(?:cc|creative commons) (?:by nc|attribution non ?commercial)", "c"),
    ("cc-by-nd", r"(?:cc|creative commons) (?:by nd|attribution no ?deriv(?:s|atives))", "c"),
    ("cc-by-sa", r"(?:cc|creative commons) (?:by sa|attribution share ?alike)", "c"),
    ("cc-by", r"(?:cc|creative commons) (?:by|attribution)", "c"),
]

#: Ways to apply a license, each a rule for every one of them: name, regex around the license's name, keyword, score.
WORDINGS = [
    ("identifier", r"spdx license identifier {}", "spdx", 1.0),
    ("licensed", r"(?:re)?licen[cs]ed under (?:the )?(?:terms of )?(?:the )?{}", "under", 0.95),
    ("released", r"(?:released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?{}", "under", 0.9),
    ("under", r"under (?:the )?(?:terms of )?(?:the )?{} licen[cs]e", "under", 0.9),
    ("field", r"licen[cs]e (?:is )?(?:the )?{}", "licen", 0.7),
    ("title", r"{} licen[cs]e", "licen", 0.6),
]

#: Sentences of license texts themselves: label, sentence, keyword.
SENTENCES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software", "permission"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", "permission"),
    ("bsd-3-clause", r"neither the name of .{1,80} nor the names of its contributors may be used", "contributors"),
    ("bsd-2-clause", r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    ("gpl", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "redistribute"),
    ("lgpl", r"under the terms of the gnu (?:lesser|library) general public license", "general public"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("public-domain", r"(?:dedicated to|released into|placed in) the public domain", "public domain"),
    ("wtfpl", r"do what the fuck you want to public license", "public license"),
    ("zlib", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable", "warranty"),
    ("all-rights-reserved", r"all rights reserved", "rights reserved"),
]

#: The GNU licenses: label, name and version, as in their titles and in the notices that apply them.
GNU = [("gpl-1", "general", "1"), ("gpl-2", "general", "2"), ("gpl-3", "general", "3"), ("lgpl-2", "library general", "2"),
       ("lgpl-2.1", "lesser general", "2 1"), ("lgpl-3", "lesser general", "3"), ("agpl-3", "affero general", "3")]

#: Titles that name a license by themselves: label, title, keyword.
TITLES = [(label, rf"gnu {name} public license (?:as published by the free software foundation )?(?:either )?(?:version |v ?)?{version}", "gnu")
          for label, name, version in GNU] + [
    ("gfdl", r"gnu free documentation license", "gnu"),
    ("apache-1.1", r"apache software license (?:version |v ?)?1 1", "apache"),
    ("apache-2", r"apache license (?:version |v ?)?2(?: 0)?", "apache"),
    ("mpl-1.1", r"mozilla public license (?:version |v ?)?1 1", "mozilla"),
    ("mpl-2", r"mozilla public license (?:version |v ?)?2(?: 0)?", "mozilla"),
    ("epl-1", r"eclipse public license (?:version |v ?)?1(?: 0)?", "eclipse"),
    ("epl-2", r"eclipse public license (?:version |v ?)?2(?: 0)?", "eclipse"),
    ("cddl-1", r"common development and distribution license", "distribution"),
    ("cpl-1", r"common public license", "common"),
    ("eupl-1.2", r"european union public licen[cs]e (?:version |v ?)?1 2", "european"),
    ("artistic-1", r"artistic license 1(?: 0)?", "artistic"),
    ("artistic-2", r"artistic license 2(?: 0)?", "artistic"),
    ("bsl-1", r"boost software license", "boost"),
    ("psf-2", r"python software foundation license", "python"),
    ("ofl-1.1", r"sil open font license", "font"),
    ("odbl-1", r"open (?:data commons open )?database license", "database"),
    ("ms-pl", r"microsoft public license", "microsoft"),
    ("cc0", r"cc0 1 0|creative commons zero", "c"),
    ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv(?:s|atives)", "commons"),
    ("cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike", "commons"),
    ("cc-by-nc", r"creative commons attribution non ?commercial", "commons"),
    ("cc-by-nd", r"creative commons attribution no ?deriv(?:s|atives)", "commons"),
    ("cc-by-sa", r"creative commons attribution share ?alike", "commons"),
    ("cc-by", r"creative commons attribution", "commons"),
]

DETECTION = pa.struct([("rule", pa.string()), ("label", pa.string()), ("start", pa.int64()), ("n_words", pa.int64()),
                       ("score", pa.float64()), ("kept", pa.bool_())])
SCAN = pa.struct([("n_words", pa.int64()), ("detections", pa.list_(DETECTION))])


@dataclass(frozen=True)
class Rule:
    """``pattern`` matches whole words; ``keywords`` are texts that every match contains; a lower ``priority`` wins."""

    name: str
    label: str
    pattern: str
    keywords: tuple[str, ...]
    priority: int
    score: float


def signature_rules() -> list[Rule]:
    """License sentences first, then every license in every wording, the most telling wording first, and bare titles last."""
    rules = [Rule(f"text:{label}:{i}", label, pattern, (keyword,), 0, 1.0) for i, (label, pattern, keyword) in enumerate(SENTENCES)]
    for order, (wording, around, keyword, score) in enumerate(WORDINGS, start=1):
        rules += [Rule(f"{wording}:{label}", label, around.format(f"(?:{name})"), (keyword, part), order, score)
                  for label, name, part in LICENSES]
    return rules + [Rule(f"named:{label}", label, title, (keyword,), len(WORDINGS) + 1, 0.6) for label, title, keyword in TITLES]


def phrase_rules(phrases: dict[str, str]) -> list[Rule]:
    """One rule for each ``phrase: label`` of plain lower-case words, in the first priority."""
    return [Rule(f"phrase:{phrase}", label, re.escape(phrase).replace(r"\ ", " "), (phrase,), 0, 1.0)
            for phrase, label in phrases.items()]


def scan(rules: list[Rule], text_col: str = "text") -> Column:
    """A text's ``n_words`` and ``detections`` in order of their start word, suppressed ones with ``kept`` false.

    Of detections that cover each other, the one of the first priority stays,
    then the longer one, then the one whose rule comes first.  A null or empty
    text has no words and no detections.
    """

    def start():
        compiled = [(rank, r, re.compile(rb"(?<= )(?=(" + r.pattern.encode() + rb") )"), [k.encode() for k in r.keywords])
                    for rank, r in enumerate(rules)]
        gates = sorted({keywords[0] for _, _, _, keywords in compiled})
        by_gate = {gate: [c for c in compiled if c[3][0] == gate] for gate in gates}

        def of_text(text: bytes):
            words = text.translate(TO_WORDS).split()
            line = b" " + b" ".join(words) + b" "
            found = []
            for gate in gates:
                if gate not in line:
                    continue
                for rank, rule, pattern, keywords in by_gate[gate]:
                    if all(k in line for k in keywords[1:]):
                        found += [(rule.priority, m.start() - m.end(1), rank, m.start(), m.end(1), rule) for m in pattern.finditer(line)]
            # kept spans that lie in no other one: in order of their starts and so of their ends
            begins, ends, spans = [], [], []
            for _, _, rank, begin, end, rule in sorted(found, key=lambda f: f[:4]):
                at = bisect_right(begins, begin)
                stays = not at or ends[at - 1] < end
                if stays:
                    first, last = bisect_left(begins, begin), bisect_right(ends, end)
                    begins[first:last], ends[first:last] = [begin], [end]
                spans.append((begin, end, rank, rule, stays))
            detections, at, word = [], 0, -1
            for begin, end, _, rule, stays in sorted(spans, key=lambda s: s[:3]):
                word, at = word + line.count(b" ", at, begin), begin
                detections.append((rule.name, rule.label, word, line.count(b" ", begin, end) + 1, rule.score, stays))
            return len(words), detections

        return of_text

    return text_function(SCAN, start)(text_bytes(text_col))


def scan_licenses(documents: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_words, detections``."""
    return documents.select(F.col(id_col).alias("doc_id"), scan(rules, text_col).alias("scan")).select("doc_id", "scan.*")


def summarize(scanned: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Labels of each scanned document, those of the given phrases apart.

    ``n_base``, ``first_word`` and ``last_word`` tell of all places of the
    phrases; ``labels`` joins the phrases' labels with those of the other
    detections that stay; ``score`` is the best score among all of these.
    """
    d = F.col("detections")
    base = F.filter(d, lambda x: x["rule"].isin([f"phrase:{p}" for p in phrases]))
    counted = F.filter(d, lambda x: x["kept"] | x["rule"].startswith("phrase:"))
    label = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x["start"])).alias("first_word"),
        F.array_max(F.transform(base, lambda x: x["start"])).alias("last_word"),
        label(base).alias("base_labels"), label(counted).alias("labels"),
        F.coalesce(F.array_max(F.transform(counted, lambda x: x["score"])), F.lit(0.0)).alias("score"))
