"""Cumulative-link ordinal regression over sparse hashed features.

``P(grade >= k) = sigmoid(x . weights - threshold[k])`` for k = 1..K-1: the
thresholds are ordered and every one of them shares the same weights.  With two
grades it is logistic regression.  Fitting takes a sample whose size its caller
bounds; scoring a document is a sum of looked-up weights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * np.asarray(x, dtype=np.float64)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, margin) -> np.ndarray:
        """P(grade >= k) for k = 1..K-1, one row per margin."""
        return sigmoid(np.asarray(margin, dtype=np.float64)[:, None] - self.thresholds)


def fit(features: np.ndarray, values: np.ndarray, starts: np.ndarray, grades: np.ndarray, n_grades: int,
        size: int, l2: float = 1e-5, steps: int = 120, rate: float = 0.05) -> OrdinalModel:
    """Maximum likelihood by Adam over all rows at once, each grade weighing the same.

    Row i has the hashed ``features[starts[i]:starts[i + 1]]`` with their
    ``values``; ``size`` is the number of hash buckets.  Grades without rows
    and rows without features are allowed; without any row every weight is 0.
    """
    thresholds = np.arange(1, n_grades, dtype=np.float64) - n_grades / 2
    weights = np.zeros(size)
    n = len(grades)
    if n == 0:
        return OrdinalModel(weights.astype(np.float32), thresholds)
    row = np.repeat(np.arange(n), np.diff(starts))
    counts = np.bincount(grades, minlength=n_grades)
    share = (1.0 / np.maximum(counts, 1) / max(1, np.count_nonzero(counts)))[grades]
    # thresholds = first, then positive steps, so that they stay ordered
    free = np.concatenate([thresholds[:1], np.zeros(n_grades - 2)])
    params = np.concatenate([weights, free])
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, free = params[:size], params[size:]
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        margin = np.bincount(row, weights=weights[features] * values, minlength=n)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        low, high = sigmoid(margin - edges[grades]), sigmoid(margin - edges[grades + 1])
        inside = np.maximum(low - high, 1e-12)
        to_margin = -(1.0 - low - high) * share
        to_threshold = np.bincount(grades, weights=low * (1 - low) / inside * share, minlength=n_grades + 1)[1:n_grades]
        to_threshold = to_threshold - np.bincount(
            grades + 1, weights=high * (1 - high) / inside * share, minlength=n_grades + 1)[1:n_grades]
        later = np.cumsum(to_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(features, weights=to_margin[row] * values, minlength=size) + l2 * weights,
            later[:1], later[1:] * np.exp(free[1:]),
        ])
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient * gradient
        params = params - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    free = params[size:]
    thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
    return OrdinalModel(params[:size].astype(np.float32), thresholds)


def fit_sample(sample: DataFrame, featurize: Callable[[bytes], dict[int, float]], n_grades: int, size: int,
               min_z: float = 0.0, regrade: Callable | None = None, **options) -> OrdinalModel:
    """Fit on ``sample`` (grade int, text binary), whose row count the caller has bounded.

    Executors turn the texts into sparse features; only those reach the driver.
    ``min_z`` keeps the features whose presence goes with higher grades by that
    many standard errors.  ``regrade(grades, n_kept)`` may refine the grades by
    the number of such features in each row.
    """

    def turn(batches):
        for batch in batches:
            rows = [featurize(text.as_py() or b"") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("grade"), pa.array([list(r) for r in rows], pa.list_(pa.int32())),
                 pa.array([list(r.values()) for r in rows], pa.list_(pa.float32()))],
                names=["grade", "features", "values"])

    table = sample.select("grade", "text").mapInArrow(
        turn, "grade int, features array<int>, values array<float>").toArrow()
    grades = table["grade"].to_numpy().astype(np.int64)
    n = len(grades)
    flat = [pa.chunked_array(table[c].chunks, table[c].type).combine_chunks() for c in ("features", "values")]
    flat = [x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in flat]
    features, values = flat[0].flatten().to_numpy().astype(np.int64), flat[1].flatten().to_numpy().astype(np.float64)
    lengths = flat[0].value_lengths().to_numpy() if n else np.zeros(0, np.int64)
    row = np.repeat(np.arange(n), lengths)
    if min_z and n:
        centred = grades - grades.mean()
        seen = np.bincount(features, minlength=size)
        z = np.bincount(features, weights=centred[row], minlength=size) / np.sqrt(seen * centred.var() + centred.max() ** 2)
        chosen = (z > min_z)[features]
        features, values, row = features[chosen], values[chosen], row[chosen]
    per_row = np.bincount(row, minlength=n) if n else np.zeros(0, np.int64)
    if regrade is not None and n:
        grades = regrade(grades, per_row)
    return fit(features, values, np.concatenate([[0], np.cumsum(per_row)]), grades, n_grades, size, **options)


def bounded_sample(labelled: DataFrame, rows: int, *by: str) -> DataFrame:
    """``rows`` of the labelled rows at most: those whose ``by`` columns hash lowest, the same ones in every run."""
    return labelled.orderBy(F.xxhash64(*by), *by).limit(rows)
