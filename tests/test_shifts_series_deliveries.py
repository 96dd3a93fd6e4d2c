import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from kartflow.operators import deliveries as D
from kartflow.operators import timeseries as TS


def _series(spark, ys, key="k"):
    rows = [(key, dt.date(2026, 1, 1) + dt.timedelta(days=i), i, float(y), len(ys)) for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "sku string, day date, x int, y double, n int")


def test_anomaly_example(spark):
    out = TS.daily_anomalies(_series(spark, [10, 10, 10, 10, 100])).collect()
    assert len(out) == 1 and out[0]["type"] == "High" and round(out[0]["score"], 3) == 1.789


def test_quadratic_example_and_models_against_numpy(spark):
    s = _series(spark, [1, 4, 9, 16, 25])
    fits = {(r["model_no"], r["x"]): r["fit"] for r in TS.model_fits(s).collect()}
    fc = {(r["model_no"], r["step"]): r["value"] for r in TS.model_forecasts(s).collect()}
    for x, y in enumerate([1, 4, 9, 16, 25]):
        assert abs(fits[(1, x)] - y) < 1e-9
    assert abs(fc[(1, 1)] - 36) < 1e-9 and abs(fc[(1, 2)] - 49) < 1e-9

    ys = np.array([3.0, 7.0, 2.0, 9.0, 4.0, 8.0, 6.0, 5.0])
    s = _series(spark, ys)
    fits = {(r["model_no"], r["x"]): r["fit"] for r in TS.model_fits(s).collect()}
    fc = {(r["model_no"], r["step"]): r["value"] for r in TS.model_forecasts(s).collect()}
    n, x = len(ys), np.arange(len(ys))
    slope, icpt = np.polyfit(x, ys, 1)
    line = slope * x + icpt
    sd, rng = ys.std(), ys.max() - ys.min()
    assert np.allclose([fits[(5, i)] for i in x], line + sd * np.sin(2 * np.pi * x / 7) + 0.2 * sd * np.cos(2 * np.pi * x / 30))
    assert np.allclose([fits[(6, i)] for i in x], line + 0.1 * rng * np.sin(x))
    a, b = np.polyfit(ys[:-1], ys[1:], 1)
    assert np.allclose([fits[(7, i)] for i in x[1:]], a * ys[:-1] + b)
    v = ys[-1]
    for k in range(1, 8):
        v = a * v + b
        assert abs(fc[(7, k)] - v) < 1e-7
    h, hs = ys[0], []
    for y in ys:
        h = math.tanh(0.7 * y + 0.3 * h) * ys.max()
        hs.append(h)
    assert np.allclose([fits[(3, i)] for i in x], hs)
    w = 0.1 + 0.9 * x / (n - 1)
    assert np.allclose([fits[(4, i)] for i in x], ys * w / 0.55)
    assert abs(fc[(4, 7)] - ys[-3:].mean() * 1.05) < 1e-9
    board = TS.forecast_leaderboard(s).collect()
    assert sorted(r["rank"] for r in board) == list(range(1, 9))


def test_strict_delivery_example(spark):
    # made-up consignment list for the test
    text = "\n".join([
        "Cons. ID", "Order ID", "DD010126AAAAAA", "Type:", "Parcel", "100001", "Example Store", "Test Recipient",
        "1 Sample Road", "01000000001", "Returned", "Updated on 02/01/2026", "COD 1,250", "Charge 60", "Discount 5",
        "Unpaid", "View", "POD",
    ])
    docs = spark.createDataFrame([(1, text), (2, "nothing here"), (3, "DD020226BBBBBB\tParcel\t100002\tCOD 900\tPaid")],
                                 "doc_id bigint, text string")
    strict = D.extract_deliveries_strict(docs).collect()
    assert len(strict) == 1
    r = strict[0]
    assert (r["consignment_id"], r["type"], r["order_id"], r["phone"]) == ("DD010126AAAAAA", "Parcel", "100001", "01000000001")
    assert r["delivery_status"] == "Returned" and r["status_updated_on"] == "02/01/2026"
    assert (int(r["cod_amount"]), int(r["charge"]), int(r["discount"])) == (1250, 60, 5)
    assert r["payment_status"] == "Unpaid" and r["action"] == "View, POD"
    both = {(r["doc_id"], r["parser"]) for r in D.extract_deliveries(docs).collect()}
    assert both == {(1, "strict"), (3, "loose")}


def test_a_point_at_the_threshold_is_no_anomaly(spark):
    ys = [6, 6, -6, -6, 0, 0, 0, 0, 0, 0]  # mean 0 and standard deviation 4; scaled by sevenths, sums are inexact
    rows = [(f"k{k}", dt.date(2026, 1, 1) + dt.timedelta(days=i), i, (y + 50) * (k + 1) / 7, len(ys)) for k in range(60) for i, y in enumerate(ys)]
    series = spark.createDataFrame(rows, "sku string, day date, x int, y double, n int")
    for parts in (1, 3, 7):
        assert TS.daily_anomalies(series.repartition(parts)).count() == 0
    assert TS.daily_anomalies(series.withColumn("y", F.when(F.col("x") == 0, F.col("y") * 1.001).otherwise(F.col("y")))).count() == 60
