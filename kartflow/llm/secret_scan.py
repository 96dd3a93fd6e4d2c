"""Secrets in texts: fixed patterns, and values that would be hard to guess.

Where a text gives a credential ("password is ...", a user's part of a URL), the
value's guess cost tells a secret from a plain word.  The cost is that of the
cheapest way to compose the value from words, dates, repeats, keyboard walks
and single characters.  Words cost as much as their rank in the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from math import comb, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartflow.llm.texts import count_words, text_bytes, text_function

#: Kinds of the fixed patterns in the order of equal starts: the pattern, the group that holds the secret, its least length,
#: and texts of which the lower-cased text must hold one.
PATTERNS = {
    "assign": (re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6,
               (b"passw", b"secret", b"token", b"api")),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 20, (b"akia",)),
    "hex": (re.compile(rb"[0-9a-f]{24,}"), 0, 24, (b"",)),
}
#: The kind of values found by their guess cost, and the ways to give them.
VALUE = "value"
GIVEN = [
    (re.compile(rb"""(?i:(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret)[ _-]?key|auth(?:orization)?))"""
                rb"""["'\])]{0,2}[ \t]*(?i:[:=]>?|->|is|was)[ \t]*(?i:bearer |basic )?["'`(<]?([^\s"'`<>]+)"""),
     (b"pass", b"pwd", b"secret", b"token", b"credential", b"key", b"auth")),
    (re.compile(rb"://[^\s:/@]+:([^\s/@]+)@"), (b"://",)),
]
#: A value from this cost on, as the log10 of guesses, is a secret.
HARD = 10.0
#: The most frequent words that guesses start from.
WORDS = 1 << 16
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(256))
LONGEST_WORD = 24
#: What stands for letters in passwords.
LOOKALIKES = bytes.maketrans(b"4@301!$57", b"aaeolisst")
#: Characters that follow each other on a keyboard, in the alphabet or in counting.
ROWS = [b"1234567890", b"qwertyuiop", b"asdfghjkl", b"zxcvbnm", b"abcdefghijklmnopqrstuvwxyz", b"1qaz2wsx3edc4rfv5tgb6yhn7ujm8ik9ol"]
STEPS = {pair for row in ROWS for a, b in zip(row, row[1:]) for pair in ((a, b), (b, a))}
DATE = re.compile(rb"(?:(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d)")
YEAR = re.compile(rb"(?:19|20)\d\d")
REPEAT = re.compile(rb"(.{1,8}?)\1+", re.DOTALL)
FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("log_guesses", pa.float64())]))


def _character(c: int) -> float:
    return log10(10 if 48 <= c <= 57 else 26 if 65 <= c <= 90 or 97 <= c <= 122 else 33 if c < 128 else 128)


def guess_cost(value: bytes, ranks: dict[bytes, int]) -> float:
    """The log10 of the guesses that the cheapest composition of ``value`` takes.

    Its parts' guesses are multiplied, and each part but single characters doubles them.
    """
    lower = value.lower()
    plain = lower.translate(LOOKALIKES)
    cheapest = [0.0] + [float("inf")] * len(value)

    def reach(end: int, cost: float) -> None:
        cheapest[end] = min(cheapest[end], cost)

    walk_end = repeat_end = 0
    for i, c in enumerate(value):
        so_far = cheapest[i] + log10(2)
        reach(i + 1, cheapest[i] + _character(c))
        for end in range(i + 3, min(len(value), i + LONGEST_WORD) + 1):
            rank = ranks.get(plain[i:end]) or ranks.get(lower[i:end])
            if rank:
                part = value[i:end]
                upper, swapped = sum(65 <= x <= 90 for x in part), sum(x != y for x, y in zip(plain[i:end], lower[i:end]))
                shapes = 1 if not upper else 2 if upper == len(part) or upper == 1 and 65 <= part[0] <= 90 else comb(len(part), upper)
                reach(end, so_far + log10(rank * shapes) + swapped * log10(2))
        if date := DATE.match(value, i):
            reach(date.end(), so_far + log10(365 * 120 * 8))
        if YEAR.match(value, i):
            reach(i + 4, so_far + log10(120))
        if walk_end <= i + 1:  # otherwise i lies inside the walk found before
            walk_end = i + 1
            while walk_end < len(value) and (lower[walk_end - 1], lower[walk_end]) in STEPS:
                walk_end += 1
        for end in range(i + 3, min(walk_end, i + LONGEST_WORD) + 1):
            reach(end, so_far + log10(47 * 4 * (end - i)))
        if repeat_end <= i and (repeat := REPEAT.match(value, i)) and repeat.end() - i > 2:
            repeat_end = repeat.end()
            reach(repeat_end, so_far + sum(map(_character, repeat[1])) + log10((repeat_end - i) // len(repeat[1])))
    return cheapest[-1]


def _finder(ranks: dict[bytes, int], hard: float) -> Callable[[bytes], list]:
    def find(text: bytes) -> list[tuple[str, int, int, float]]:
        lower, found = text.lower(), []
        for order, (kind, (pattern, group, least, hints)) in enumerate(PATTERNS.items()):
            if any(hint in lower for hint in hints):
                found += [(m.start(), order, m.end(), kind, m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
        ends = sorted((begin, end) for begin, _, end, _, _ in found)
        for pattern, hints in GIVEN:
            if any(hint in lower for hint in hints):
                for m in pattern.finditer(text):
                    value = m[1].rstrip(b".,;:!?)]}")
                    begin, end = m.start(1), m.start(1) + len(value)
                    if not any(a <= begin and end <= b for a, b in ends) and guess_cost(value, ranks) >= hard:
                        found.append((begin, len(PATTERNS), end, VALUE, value))
        if not found:
            return []
        # places in bytes become places in characters: every byte but a character's later ones starts one
        before = None if text.isascii() else np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
        at = (lambda place: place) if before is None else (lambda place: int(before[place]))
        return [(kind, at(begin), at(end), guess_cost(value, ranks)) for begin, _, end, kind, value in sorted(set(found))]

    return find


def word_ranks(documents: DataFrame, text_col: str = "text", size: int = WORDS) -> dict[bytes, int]:
    """The ``size`` most frequent words of three ASCII letters or more, ranked from 1; ties in the order of the alphabet."""
    words = count_words(documents, LETTERS, [], text_col).where(F.length("word").between(3, LONGEST_WORD)).groupBy("word").agg(F.sum("n").alias("n"))
    ranked = words.orderBy(F.desc("n"), "word").limit(size).select("word").toArrow()["word"].to_pylist()
    return {word.encode(): rank for rank, word in enumerate(ranked, start=1)}


def find_secrets(ranks: dict[bytes, int], text_col: str = "text", hard: float = HARD) -> Column:
    """The secrets of a text in their order: ``kind, start, end`` (in characters, the end not included) and ``log_guesses``.

    A null or empty text has none.  Kind ``value`` holds credentials that no
    fixed pattern covers and whose guess cost is ``hard`` or more.
    """
    return text_function(FOUND, lambda: _finder(ranks, hard))(text_bytes(text_col))


def scan_secrets(documents: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", hard: float = HARD) -> DataFrame:
    """``doc_id, found`` of every document."""
    return documents.select(F.col(id_col).alias("doc_id"), find_secrets(ranks, text_col, hard).alias("found"))


def summarize(scanned: DataFrame) -> DataFrame:
    """Numbers of finds per fixed pattern, a digest of their places, and the places of all finds."""
    found = F.col("found")
    places = lambda chosen: F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    fixed = F.filter(found, lambda s: s["kind"] != VALUE)
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select("doc_id", *map(count, PATTERNS), F.sha2(places(fixed), 256).alias("base_sha256"), places(found).alias("spans"))
