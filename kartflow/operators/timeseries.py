"""Daily series: rolling means, anomalies and eight forecast formulas.

Every function works on all series at once, keyed by ``key`` (SKU by
default).  A series is the daily revenue of one key: one point per day that
has lines (gaps are not filled), x = 0-based position, n = number of
points.  Per-series statistics are grouped aggregates; the one recurrence
(the tanh state) folds the series' own points, whose number is bounded by
the days it spans.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 7
MODELS = {
    1: "forecast_quadratic",
    2: "forecast_window_blend",
    3: "forecast_tanh_state",
    4: "forecast_recency",
    5: "forecast_weekly_wave",
    6: "forecast_trend_wave",
    7: "forecast_ar1",
    8: "forecast_mean",
}
ANOMALY_Z = 1.5
ANOMALY_MIN_POINTS = 5
MIN_POINTS = 3


def daily_series(sales: DataFrame, key: str = "sku") -> DataFrame:
    """(key, day, x, y, n): daily revenue per key, positioned within the key."""
    daily = (
        sales.where(F.col("order_ts").isNotNull())
        .groupBy(key, F.to_date("order_ts").alias("day"))
        .agg(F.sum("amount").cast("double").alias("y"))
    )
    w = Window.partitionBy(key).orderBy("day")
    return daily.withColumns(
        {
            "x": (F.row_number().over(w) - 1).cast("int"),
            "n": F.count(F.lit(1)).over(Window.partitionBy(key)).cast("int"),
        }
    )


def _trailing_mean(width: int, key: str) -> F.Column:
    w = Window.partitionBy(key).orderBy("x").rowsBetween(-(width - 1), 0)
    first = F.first("y").over(Window.partitionBy(key).orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    return F.when(F.col("x") >= width - 1, F.avg("y").over(w)).otherwise(first)


def rolling_means(series: DataFrame, key: str = "sku") -> DataFrame:
    return series.select(
        key, "day", "x", "y", _trailing_mean(3, key).alias("mean3"), _trailing_mean(7, key).alias("mean7")
    )


def daily_anomalies(series: DataFrame, key: str = "sku") -> DataFrame:
    """Points more than 1.5 standard deviations from their series' mean.

    The order of a sum changes a score in its last digits, so scores are
    rounded before they are compared: a point at exactly 1.5 never counts.
    """
    w = Window.partitionBy(key)
    s = F.stddev_samp("y").over(w)
    z = series.withColumns(
        {"_m": F.avg("y").over(w), "_s": F.when(s == 0, F.lit(1.0)).otherwise(s)}
    ).withColumn("_z", (F.col("y") - F.col("_m")) / F.col("_s"))
    hits = z.where((F.col("n") >= ANOMALY_MIN_POINTS) & (F.round(F.abs("_z"), 9) > ANOMALY_Z))
    return hits.select(
        key, "day", F.col("y").alias("value"),
        F.when(F.col("y") > F.col("_m"), F.lit("High")).otherwise(F.lit("Low")).alias("type"),
        F.abs("_z").alias("score"),
    )


def _stats(points: DataFrame, key: str) -> DataFrame:
    """Per-series sums for the closed-form fits.

    With u = x - (n-1)/2 and q = u^2 - (n^2-1)/12 (orthogonal on x = 0..n-1),
    the least-squares line is mean + b1 u and the quadratic adds b2 q, where
    b1 = sum(u y)/sum(u^2) and b2 = sum(q y)/sum(q^2).
    """
    n = F.col("n").cast("double")
    u = F.col("x") - (n - 1) / 2
    q = u * u - (n * n - 1) / 12
    prev = F.lag("y").over(Window.partitionBy(key).orderBy("x"))
    p = points.withColumns({"_u": u, "_q": q, "_prev": prev})
    return p.groupBy(key).agg(
        F.first("n").alias("n"),
        F.avg("y").alias("mean"),
        (F.sum(F.col("_u") * F.col("y")) / F.sum(F.col("_u") * F.col("_u"))).alias("b1"),
        (F.sum(F.col("_q") * F.col("y")) / F.sum(F.col("_q") * F.col("_q"))).alias("b2"),
        F.stddev_pop("y").alias("sd"),
        (F.max("y") - F.min("y")).alias("range"),
        F.max("y").alias("ymax"),
        F.max_by("y", "x").alias("last_y"),
        F.max("day").alias("last_day"),
        F.avg(F.when(F.col("x") >= F.col("n") - 3, F.col("y"))).alias("last3"),
        F.regr_slope("y", "_prev").alias("_a"),
        F.regr_intercept("y", "_prev").alias("_b"),
        F.avg(F.when(F.col("_prev").isNotNull(), F.col("y"))).alias("_succ_mean"),
    ).withColumns(
        {
            "ar_a": F.coalesce(F.col("_a"), F.lit(0.0)),
            "ar_b": F.when(F.col("_a").isNull(), F.col("_succ_mean")).otherwise(F.col("_b")),
        }
    )


def _line(x, n) -> F.Column:
    return F.col("mean") + F.col("b1") * (x - (n - 1) / 2)


def _quad(x, n) -> F.Column:
    u = x - (n - 1) / 2
    return _line(x, n) + F.col("b2") * (u * u - (n * n - 1) / 12)


def _tanh_fits(points: DataFrame, key: str) -> DataFrame:
    """Fitted states of h = tanh(0.7 y + 0.3 h) * max(y), h starting at y0."""
    per = points.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("x", "y"))).alias("pts"), F.max("y").alias("m")
    )
    fold = F.aggregate(
        F.col("pts"),
        F.struct(F.get(F.col("pts"), 0)["y"].alias("h"), F.array().cast("array<double>").alias("fits")),
        lambda acc, p: F.struct(
            (F.tanh(F.lit(0.7) * p["y"] + F.lit(0.3) * acc["h"]) * F.col("m")).alias("h"),
            F.concat(acc["fits"], F.array(F.tanh(F.lit(0.7) * p["y"] + F.lit(0.3) * acc["h"]) * F.col("m"))).alias("fits"),
        ),
    )
    return per.select(key, F.posexplode(fold["fits"]).alias("x", "tanh_fit")).withColumn("x", F.col("x").cast("int"))


def model_fits(series: DataFrame, key: str = "sku") -> DataFrame:
    """(key, model_no, x, day, y, fit) for every model that applies."""
    points = series.where(F.col("n") >= MIN_POINTS)
    stats = _stats(points, key)
    means = rolling_means(points, key).select(key, "x", "mean3", "mean7")
    tanh = _tanh_fits(points, key)
    prev = F.lag("y").over(Window.partitionBy(key).orderBy("x"))
    j = points.withColumn("_prev", prev).join(stats.drop("n"), key).join(means, [key, "x"]).join(tanh, [key, "x"])
    x = F.col("x").cast("double")
    n = F.col("n").cast("double")
    two_pi = 2 * math.pi
    fits = {
        1: _quad(x, n),
        2: (F.col("mean3") + F.col("mean7")) / 2,
        3: F.col("tanh_fit"),
        4: F.when(F.col("n") > 3, F.col("y") * (F.lit(0.1) + F.lit(0.9) * x / (n - 1)) / F.lit(0.55)),
        5: _line(x, n) + F.col("sd") * F.sin(F.lit(two_pi) * x / 7) + F.lit(0.2) * F.col("sd") * F.cos(F.lit(two_pi) * x / 30),
        6: _line(x, n) + F.lit(0.1) * F.col("range") * F.sin(x),
        7: F.when(F.col("x") == 0, F.col("y")).otherwise(F.col("ar_a") * F.col("_prev") + F.col("ar_b")),
        8: (F.col("y") + F.col("mean")) / 2,
    }
    long = j.select(
        key, "x", "day", "y",
        F.explode(F.array(*[F.struct(F.lit(k).alias("model_no"), v.cast("double").alias("fit")) for k, v in fits.items()])).alias("_f"),
    ).select(key, F.col("_f.model_no").alias("model_no"), "x", "day", "y", F.col("_f.fit").alias("fit"))
    return long.where(F.col("fit").isNotNull() | (F.col("model_no") != 4))


def model_forecasts(series: DataFrame, key: str = "sku") -> DataFrame:
    """(key, model_no, step, day, value) for k = 1..7 after the last day."""
    points = series.where(F.col("n") >= MIN_POINTS)
    stats = _stats(points, key)
    last_fit = model_fits(series, key).where(F.col("model_no").isin(2, 3)).groupBy(key).agg(
        F.max_by(F.when(F.col("model_no") == 2, F.col("fit")), F.when(F.col("model_no") == 2, F.col("x"))).alias("blend_last"),
        F.max_by(F.when(F.col("model_no") == 3, F.col("fit")), F.when(F.col("model_no") == 3, F.col("x"))).alias("tanh_last"),
    )
    s = stats.join(last_fit, key).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(STEPS))))
    n = F.col("n").cast("double")
    k = F.col("k").cast("double")
    f = n - 1 + k
    two_pi = 2 * math.pi
    a, b, v0 = F.col("ar_a"), F.col("ar_b"), F.col("last_y")
    ar = F.when(a == 1, v0 + k * b).otherwise(F.pow(a, k) * v0 + b * (F.lit(1.0) - F.pow(a, k)) / (F.lit(1.0) - a))
    values = {
        1: _quad(f, n),
        2: F.col("blend_last"),
        3: F.col("tanh_last") * F.pow(F.lit(0.95), k),
        4: F.when(F.col("n") > 3, F.col("last3") * (F.lit(1.0) + F.lit(0.05) * k / STEPS)),
        5: _line(f, n) + F.col("sd") * F.sin(F.lit(two_pi) * f / 7),
        6: _line(f, n) + F.lit(0.1) * F.col("range") * F.sin(f),
        7: ar,
        8: F.col("mean"),
    }
    long = s.select(
        key, F.col("k").cast("int").alias("step"), F.date_add(F.col("last_day"), F.col("k")).alias("day"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("model_no"), v.cast("double").alias("value")) for m, v in values.items()])).alias("_v"),
    ).select(key, F.col("_v.model_no").alias("model_no"), "step", "day", F.col("_v.value").alias("value"))
    return long.where(F.col("value").isNotNull() | (F.col("model_no") != 4))


def model_rows(series: DataFrame, model_no: int, key: str = "sku") -> DataFrame:
    """Fit and forecast rows of one formula: (key, kind, step, day, value)."""
    fit = model_fits(series, key).where(F.col("model_no") == model_no).select(
        key, F.lit("fit").alias("kind"), F.col("x").alias("step"), "day", F.col("fit").alias("value")
    )
    fc = model_forecasts(series, key).where(F.col("model_no") == model_no).select(
        key, F.lit("forecast").alias("kind"), "step", "day", "value"
    )
    return fit.unionByName(fc)


def _model_name() -> F.Column:
    return F.element_at(F.array(*[F.lit(MODELS[i]) for i in sorted(MODELS)]), F.col("model_no"))


def forecast_leaderboard(series: DataFrame, key: str = "sku") -> DataFrame:
    """Rank the formulas of every series by in-sample mean absolute error."""
    mae = model_fits(series, key).groupBy(key, "model_no").agg(F.avg(F.abs(F.col("y") - F.col("fit"))).alias("in_sample_mae"))
    w = Window.partitionBy(key).orderBy(F.round("in_sample_mae", 6), "model_no")
    return mae.select(
        key, F.col("model_no").cast("int").alias("model_no"), _model_name().alias("model"), "in_sample_mae",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def forecast_top_models(series: DataFrame, key: str = "sku", top: int = 3) -> DataFrame:
    board = forecast_leaderboard(series, key).where(F.col("rank") <= top)
    fc = model_forecasts(series, key)
    j = board.join(fc, [key, "model_no"])
    return j.select(key, "rank", "model", "step", "day", F.greatest(F.col("value"), F.lit(0.0)).alias("value"))


def series_outlook(series: DataFrame, key: str = "sku") -> DataFrame:
    top = forecast_top_models(series, key, top=1)
    best = top.groupBy(key).agg(F.first("model").alias("best_model"), F.sum("value").alias("forecast_total"))
    board = forecast_leaderboard(series, key).where(F.col("rank") == 1).select(key)
    anomalies = daily_anomalies(series, key).groupBy(key).agg(F.min(F.struct("day", "type")).alias("_a"))
    return board.join(best, key, "left").join(anomalies, key, "left").select(
        key, "best_model", "forecast_total",
        F.col("_a.day").alias("first_anomaly_day"), F.col("_a.type").alias("first_anomaly_type"),
    )
