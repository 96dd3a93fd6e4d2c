"""String similarity used for fuzzy matching of names.

Score of two strings, 0 to 100: both are lower-cased, every character that
is not a letter or digit becomes a space, space runs collapse and the ends
are trimmed.  ``sim(a, b) = 100 * (1 - edit_distance / longer_length)`` (0
when both are empty), and the score is the larger of ``sim`` of the
normalized strings and ``sim`` of their tokens sorted and rejoined.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from kartflow.functions.text import col_


def normalize_for_match(c) -> Column:
    s = F.regexp_replace(F.lower(col_(c)), r"(?U)[^\p{L}\p{Nd}]", " ")
    s = F.regexp_replace(s, " +", " ")
    return F.coalesce(F.trim(s), F.lit(""))


def token_sorted(norm: Column) -> Column:
    return F.array_join(F.array_sort(F.split(norm, " ")), " ")


def _sim(a: Column, b: Column) -> Column:
    longer = F.greatest(F.length(a), F.length(b))
    return F.when(longer == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - F.levenshtein(a, b) / longer)
    )


def match_score(a_norm: Column, b_norm: Column, a_sorted: Column = None, b_sorted: Column = None) -> Column:
    """Score of two already-normalized strings (see module docstring)."""
    a_sorted = token_sorted(a_norm) if a_sorted is None else a_sorted
    b_sorted = token_sorted(b_norm) if b_sorted is None else b_sorted
    return F.greatest(_sim(a_norm, b_norm), _sim(a_sorted, b_sorted))


def normalize_literal(text: str) -> str:
    """The same normalization for a Python string (used for fixed label lists)."""
    s = re.sub(r"[^\w]|_", " ", text.lower())
    return re.sub(" +", " ", s).strip()


def length_band(length: Column, threshold: float) -> Column:
    """Candidate lengths that can still reach ``threshold``.

    The edit distance is at least the length difference and token sorting
    keeps the length, so a candidate of length ``lb`` can score at least
    ``threshold`` against a string of length ``la`` only when
    ``100 * |la - lb| <= (100 - threshold) * max(la, lb)``.  Returns that
    inclusive range as an array, for an exact equi-join on length.
    """
    keep = 100.0 - threshold
    lo = F.ceil(length * F.lit((100.0 - keep) / 100.0) - F.lit(1e-9)).cast("int")
    hi = F.floor(length * F.lit(100.0 / (100.0 - keep)) + F.lit(1e-9)).cast("int")
    return F.sequence(F.greatest(lo, F.lit(0)), F.greatest(hi, F.lit(0)))
