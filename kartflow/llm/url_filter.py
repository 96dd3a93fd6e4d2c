"""URL verdicts: explicit host and path rules, then a logistic model on character n-grams."""

from __future__ import annotations

import math

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kartflow.llm import ordinal
from kartflow.llm.texts import text_bytes, text_function

BUCKETS = 1 << 18
#: Labelled URLs that the model is fitted on, at most.
SAMPLE_ROWS = 5000
NGRAMS = (3, 4, 5)
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without a scheme."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a scheme."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def decide(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, host/path)`` rules that fits, as struct(rule, verdict); null if none does.

    A rule's host fits itself and its subdomains; its path, from the first
    slash on, must start the URL's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _buckets(address: bytes) -> list[int]:
    """Buckets of the character n-grams of host and path, which a line break separates; each part's n-grams are its own."""
    host, _, path = address.decode("utf-8", "replace").partition("\n")
    grams = {kind + padded[i: i + n] for kind, padded in (("h", f"^{host}$"), ("p", f"^{path}$"))
             for n in NGRAMS for i in range(len(padded) - n + 1)}
    return sorted({xxhash.xxh32_intdigest(g) % BUCKETS for g in grams})


def _features(address: bytes) -> dict[int, float]:
    buckets = _buckets(address)
    return dict.fromkeys(buckets, 1 / math.sqrt(len(buckets) or 1))


def _address(host: Column, path: Column) -> Column:
    return F.concat(host, F.lit("\n"), path)


def fit_urls(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ordinal.OrdinalModel:
    """Learn from ``labelled`` (url, blocked boolean), of which at most ``sample_rows`` distinct rows are used."""
    parts = labelled.where("blocked is not null").select(
        _address(host_of(F.col("url")), path_of(F.col("url"))).alias("text"), F.col("blocked").cast("int").alias("grade"))
    sample = ordinal.bounded_sample(parts.distinct(), sample_rows, "text", "grade")
    return ordinal.fit_sample(sample.select("grade", text_bytes().alias("text")), _features, 2, BUCKETS, l2=1e-4)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], model: ordinal.OrdinalModel, id_col: str = "page_id",
               url_col: str = "url", block_from: float = 0.5) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, p_block``.

    The longest fitting rule decides; where none fits, ``block`` if the model's
    ``p_block`` reaches ``block_from``.  Null URLs and URLs without a scheme
    have an empty host and path and go to the model.
    """
    weights, threshold = model.weights, float(model.thresholds[0])

    def start():
        def of_address(address: bytes) -> float:
            buckets = _buckets(address)
            margin = sum(float(weights[b]) for b in buckets) / math.sqrt(len(buckets) or 1)
            return 1 / (1 + math.exp(min(500.0, threshold - margin)))

        return of_address

    chance = text_function(pa.float64(), start)
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    judged = parts.select("*", decide(F.col("host"), F.col("path"), rules).alias("decided"),
                          chance(_address(F.col("host"), F.col("path")).cast("binary")).alias("p_block"))
    guess = F.when(F.col("p_block") >= block_from, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "decided.rule", F.coalesce("decided.verdict", guess).alias("verdict"), "p_block")
