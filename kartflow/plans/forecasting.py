"""Series and forecasting jobs over a tables folder: ``(spark, tables_dir)``.

Series are the daily revenue of every SKU.
"""

from __future__ import annotations

from kartflow.operators import timeseries as T
from kartflow.plans.sales import SALES_LINES_SQL, sales_lines


def sku_series(spark, tables_dir):
    return T.daily_series(sales_lines(spark, tables_dir, materialize=True))


def rolling_means(spark, tables_dir):
    return T.rolling_means(sku_series(spark, tables_dir))


def daily_anomalies(spark, tables_dir):
    return T.daily_anomalies(sku_series(spark, tables_dir))


def forecast_quadratic(spark, tables_dir):
    return T.model_rows(sku_series(spark, tables_dir), 1)


def forecast_window_blend(spark, tables_dir):
    return T.model_rows(sku_series(spark, tables_dir), 2)


def forecast_tanh_state(spark, tables_dir):
    return T.model_rows(sku_series(spark, tables_dir), 3)


def forecast_recency(spark, tables_dir):
    return T.model_rows(sku_series(spark, tables_dir), 4)


def forecast_weekly_wave(spark, tables_dir):
    return T.model_rows(sku_series(spark, tables_dir), 5)


def forecast_trend_wave(spark, tables_dir):
    return T.model_rows(sku_series(spark, tables_dir), 6)


def forecast_ar1(spark, tables_dir):
    return T.model_rows(sku_series(spark, tables_dir), 7)


def forecast_mean(spark, tables_dir):
    return T.model_rows(sku_series(spark, tables_dir), 8)


def forecast_leaderboard(spark, tables_dir):
    return T.forecast_leaderboard(sku_series(spark, tables_dir))


def forecast_top_models(spark, tables_dir):
    return T.forecast_top_models(sku_series(spark, tables_dir))


def series_outlook(spark, tables_dir):
    return T.series_outlook(sku_series(spark, tables_dir))




# Reference SQL (DuckDB): daily revenue per SKU with positions.
SKU_SERIES_SQL = (
    "WITH d AS (SELECT sku, CAST(order_ts AS DATE) AS day, sum(amount)::DOUBLE AS y FROM (" + SALES_LINES_SQL + ") s "
    "WHERE order_ts IS NOT NULL GROUP BY sku, CAST(order_ts AS DATE)) "
    "SELECT sku, day, (row_number() OVER (PARTITION BY sku ORDER BY day) - 1)::INT AS x, y, "
    "count(*) OVER (PARTITION BY sku)::INT AS n FROM d"
)

# Reference SQL: trailing 3- and 7-point means (the first value until the window fills).
ROLLING_MEANS_SQL = (
    "SELECT sku, day, x, y, "
    "CASE WHEN x >= 2 THEN avg(y) OVER (PARTITION BY sku ORDER BY x ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) "
    "ELSE first_value(y) OVER (PARTITION BY sku ORDER BY x) END AS mean3, "
    "CASE WHEN x >= 6 THEN avg(y) OVER (PARTITION BY sku ORDER BY x ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) "
    "ELSE first_value(y) OVER (PARTITION BY sku ORDER BY x) END AS mean7 FROM (" + SKU_SERIES_SQL + ") s"
)

# Reference SQL: days with |z| > 1.5 in series of at least five points.
DAILY_ANOMALIES_SQL = (
    "WITH s AS (SELECT *, avg(y) OVER (PARTITION BY sku) AS m, "
    "CASE WHEN stddev_samp(y) OVER (PARTITION BY sku) = 0 THEN 1.0 ELSE stddev_samp(y) OVER (PARTITION BY sku) END AS sd "
    "FROM (" + SKU_SERIES_SQL + ") q) "
    "SELECT sku, day, y AS value, CASE WHEN y > m THEN 'High' ELSE 'Low' END AS type, abs((y - m) / sd) AS score "
    "FROM s WHERE n >= 5 AND round(abs((y - m) / sd), 9) > 1.5"
)

# Reference SQL (DuckDB): fitted values of the eight formulas for series of
# at least three points (formula 4 from four points), as (sku, model_no, x, day, y, fit).
_FORECAST_BASE_SQL = (
    "s AS (SELECT * FROM (" + SKU_SERIES_SQL + ") q WHERE n >= 3), "
    "p AS (SELECT s.*, x - (n - 1) / 2.0 AS u, (x - (n - 1) / 2.0) * (x - (n - 1) / 2.0) - (n * n - 1) / 12.0 AS qq, "
    "lag(y) OVER (PARTITION BY sku ORDER BY x) AS prev, max(y) OVER (PARTITION BY sku) AS m, "
    "CASE WHEN x >= 2 THEN avg(y) OVER (PARTITION BY sku ORDER BY x ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) "
    "ELSE first_value(y) OVER (PARTITION BY sku ORDER BY x) END AS mean3, "
    "CASE WHEN x >= 6 THEN avg(y) OVER (PARTITION BY sku ORDER BY x ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) "
    "ELSE first_value(y) OVER (PARTITION BY sku ORDER BY x) END AS mean7 FROM s), "
    "st AS (SELECT sku, any_value(n) AS n, avg(y) AS mean, sum(u * y) / sum(u * u) AS b1, sum(qq * y) / sum(qq * qq) AS b2, "
    "stddev_pop(y) AS sd, max(y) - min(y) AS rng, arg_max(y, x) AS last_y, max(day) AS last_day, "
    "avg(y) FILTER (WHERE x >= n - 3) AS last3, "
    "CASE WHEN var_pop(prev) > 0 THEN regr_slope(y, prev) END AS a0, "
    "CASE WHEN var_pop(prev) > 0 THEN regr_intercept(y, prev) END AS c0, "
    "avg(y) FILTER (WHERE prev IS NOT NULL) AS succ FROM p GROUP BY sku), "
    "st2 AS (SELECT *, coalesce(a0, 0) AS ar_a, CASE WHEN a0 IS NULL THEN succ ELSE c0 END AS ar_b FROM st), "
    "th AS (WITH RECURSIVE r(sku, x, h) AS (SELECT sku, 0, tanh(0.7 * y + 0.3 * y) * m FROM p WHERE x = 0 "
    "UNION ALL SELECT r.sku, r.x + 1, tanh(0.7 * p.y + 0.3 * r.h) * p.m FROM r JOIN p ON p.sku = r.sku AND p.x = r.x + 1) "
    "SELECT * FROM r), "
    "f AS (SELECT p.sku, p.x, p.day, p.y, p.n, "
    "st2.mean + st2.b1 * (p.x - (p.n - 1) / 2.0) + st2.b2 * ((p.x - (p.n - 1) / 2.0) * (p.x - (p.n - 1) / 2.0) - (p.n * p.n - 1) / 12.0) AS f1, "
    "(p.mean3 + p.mean7) / 2 AS f2, th.h AS f3, "
    "CASE WHEN p.n > 3 THEN p.y * (0.1 + 0.9 * p.x / (p.n - 1)) / 0.55 END AS f4, "
    "st2.mean + st2.b1 * (p.x - (p.n - 1) / 2.0) + st2.sd * sin(2 * pi() * p.x / 7) + 0.2 * st2.sd * cos(2 * pi() * p.x / 30) AS f5, "
    "st2.mean + st2.b1 * (p.x - (p.n - 1) / 2.0) + 0.1 * st2.rng * sin(p.x) AS f6, "
    "CASE WHEN p.x = 0 THEN p.y ELSE st2.ar_a * p.prev + st2.ar_b END AS f7, (p.y + st2.mean) / 2 AS f8 "
    "FROM p JOIN st2 USING (sku) JOIN th USING (sku, x)), "
    "fits AS (SELECT sku, x, day, y, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS model_no, "
    "unnest([f1, f2, f3, f4, f5, f6, f7, f8]) AS fit FROM f), "
    "fits2 AS (SELECT * FROM fits WHERE fit IS NOT NULL OR model_no <> 4), "
    "lastfit AS (SELECT sku, arg_max(fit, x) FILTER (WHERE model_no = 2) AS blend_last, "
    "arg_max(fit, x) FILTER (WHERE model_no = 3) AS tanh_last FROM fits2 GROUP BY sku), "
    "k AS (SELECT unnest(range(1, 8)) AS k), "
    "fc0 AS (SELECT st2.*, lastfit.blend_last, lastfit.tanh_last, k.k, st2.n - 1 + k.k AS ff FROM st2 JOIN lastfit USING (sku), k), "
    "fc1 AS (SELECT sku, k::INT AS step, last_day + k::INT AS day, "
    "mean + b1 * (ff - (n - 1) / 2.0) + b2 * ((ff - (n - 1) / 2.0) * (ff - (n - 1) / 2.0) - (n * n - 1) / 12.0) AS v1, "
    "blend_last AS v2, tanh_last * pow(0.95, k) AS v3, CASE WHEN n > 3 THEN last3 * (1 + 0.05 * k / 7) END AS v4, "
    "mean + b1 * (ff - (n - 1) / 2.0) + sd * sin(2 * pi() * ff / 7) AS v5, "
    "mean + b1 * (ff - (n - 1) / 2.0) + 0.1 * rng * sin(ff) AS v6, "
    "CASE WHEN ar_a = 1 THEN last_y + k * ar_b ELSE pow(ar_a, k) * last_y + ar_b * (1 - pow(ar_a, k)) / (1 - ar_a) END AS v7, "
    "mean AS v8 FROM fc0), "
    "fcs AS (SELECT sku, step, day, unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS model_no, unnest([v1, v2, v3, v4, v5, v6, v7, v8]) AS value FROM fc1), "
    "fcs2 AS (SELECT * FROM fcs WHERE value IS NOT NULL OR model_no <> 4), "
    "names(model_no, model) AS (VALUES (1, 'forecast_quadratic'), (2, 'forecast_window_blend'), (3, 'forecast_tanh_state'), "
    "(4, 'forecast_recency'), (5, 'forecast_weekly_wave'), (6, 'forecast_trend_wave'), (7, 'forecast_ar1'), (8, 'forecast_mean')), "
    "board AS (SELECT sku, model_no, avg(abs(y - fit)) AS in_sample_mae FROM fits2 GROUP BY sku, model_no), "
    "ranked AS (SELECT b.sku, b.model_no::INT AS model_no, n.model, b.in_sample_mae, "
    "row_number() OVER (PARTITION BY b.sku ORDER BY round(b.in_sample_mae, 6), b.model_no)::INT AS rank FROM board b JOIN names n USING (model_no))"
)


def _model_sql(model_no: int) -> str:
    return (
        "WITH " + _FORECAST_BASE_SQL + " SELECT sku, 'fit' AS kind, x AS step, day, fit AS value FROM fits2 "
        f"WHERE model_no = {model_no} UNION ALL SELECT sku, 'forecast', step, day, value FROM fcs2 WHERE model_no = {model_no}"
    )


# Reference SQL: fit and forecast rows of each formula.
FORECAST_QUADRATIC_SQL = _model_sql(1)
FORECAST_WINDOW_BLEND_SQL = _model_sql(2)
FORECAST_TANH_STATE_SQL = _model_sql(3)
FORECAST_RECENCY_SQL = _model_sql(4)
FORECAST_WEEKLY_WAVE_SQL = _model_sql(5)
FORECAST_TREND_WAVE_SQL = _model_sql(6)
FORECAST_AR1_SQL = _model_sql(7)
FORECAST_MEAN_SQL = _model_sql(8)

# Reference SQL: formulas ranked per series by in-sample mean absolute error.
FORECAST_LEADERBOARD_SQL = "WITH " + _FORECAST_BASE_SQL + " SELECT sku, model_no, model, in_sample_mae, rank FROM ranked"

# Reference SQL: seven-day forecasts of the three best formulas, floored at zero.
FORECAST_TOP_MODELS_SQL = (
    "WITH " + _FORECAST_BASE_SQL + " SELECT r.sku, r.rank, r.model, c.step, c.day, greatest(c.value, 0.0) AS value "
    "FROM ranked r JOIN fcs2 c ON c.sku = r.sku AND c.model_no = r.model_no WHERE r.rank <= 3"
)

# Reference SQL: winning formula, its seven-day total and the earliest anomaly.
SERIES_OUTLOOK_SQL = (
    "WITH " + _FORECAST_BASE_SQL + ", an AS (" + DAILY_ANOMALIES_SQL + "), "
    "fa AS (SELECT sku, arg_min(day, day) AS d, arg_min(type, day) AS t FROM an GROUP BY sku), "
    "best AS (SELECT r.sku, r.model AS best_model, sum(greatest(c.value, 0.0)) AS forecast_total FROM ranked r "
    "JOIN fcs2 c ON c.sku = r.sku AND c.model_no = r.model_no WHERE r.rank = 1 GROUP BY r.sku, r.model) "
    "SELECT best.sku, best_model, forecast_total, fa.d AS first_anomaly_day, fa.t AS first_anomaly_type "
    "FROM best LEFT JOIN fa USING (sku)"
)
