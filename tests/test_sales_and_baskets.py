import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kartflow.operators import baskets, sales
from kartflow.operators.common import global_row_number

LINE_SCHEMA = (
    "line_seq bigint, order_id bigint, order_ts timestamp_ntz, status string, customer_name string, phone string, "
    "address string, city string, state string, item_name string, sku string, unit_price decimal(18,4), "
    "quantity decimal(12,3), order_total decimal(18,4), payment_method string, trx_id string, source_file string"
)


# Customer names, phones and addresses in these tests are made up for the tests.
def _line(seq, order, name, qty=1, price=100, phone="01000000001", ts=dt.datetime(2026, 4, 2, 10, 0), sku="S1",
          status="completed", total=100, method="Cash on delivery", trx=None):
    return (seq, order, ts, status, "A B", phone, "House 1", "Dhaka", "BD-13", name, sku,
            Decimal(price), Decimal(qty), Decimal(total), method, trx, "f.csv")


def _basket_lines(spark):
    # orders [a,b], [a,b], [a,c], [a,a], [b] on distinct phones
    orders = [["a", "b"], ["a", "b"], ["a", "c"], ["a", "a"], ["b"]]
    rows, seq = [], 0
    for i, items in enumerate(orders):
        for it in items:
            seq += 1
            rows.append(_line(seq, 100 + i, it, phone=f"0100000000{i}"))
    return sales.standardize_sales(spark.createDataFrame(rows, LINE_SCHEMA))


def test_basket_metrics_and_rules_example(spark):
    lines = _basket_lines(spark)
    m = sales.basket_metrics(lines).collect()[0]
    assert m["total_orders"] == 5
    assert abs(m["attachment_rate"] - 80.0) < 1e-9
    rules = {(r["product_a"], r["product_b"]): r for r in baskets.association_rules(lines).collect()}
    ab = rules[("a", "b")]
    assert ab["frequency"] == 2 and ab["support"] == 40.0 and ab["confidence_ab"] == 50.0
    assert ab["confidence_ba"] == 100.0 and ab["lift"] == 1.0
    pairs = {(r["product_a"], r["product_b"]): r["frequency"] for r in baskets.product_pairs(lines).collect()}
    assert pairs == {("a", "b"): 2, ("a", "c"): 1}


def test_standardize_and_core_kpis(spark):
    rows = [
        _line(1, 1, None, qty=2, price=50),
        _line(2, 1, "Choose Any 3 Tees", qty=1),
        _line(3, 2, "Slim Fit Jeans - 32", qty=-1, price=900, phone=None),
        _line(4, None, "Belt", qty=1, price=-10, sku=None, status=None),
    ]
    lines = sales.standardize_sales(spark.createDataFrame(rows, LINE_SCHEMA))
    got = {r["line_seq"]: r for r in lines.collect()}
    assert set(got) == {1, 3, 4}
    assert got[1]["item_name"] == "Unknown Product" and got[1]["amount"] == Decimal("100.0000")
    assert got[3]["quantity"] == Decimal("0.000") and got[3]["size"] == "32" and got[3]["category"] == "Jeans"
    assert got[4]["sku"] == "N/A" and got[4]["status"] == "completed" and got[4]["amount"] == Decimal("-10.0000")
    assert got[4]["identity"] == "Belt [N/A]"
    k = sales.core_kpis(lines).collect()[0]
    assert k["items"] == Decimal("3.000") and k["revenue"] == Decimal("90.0000")
    assert k["orders"] == 1 and k["avg_basket_value"] == 100.0
    empty = sales.core_kpis(lines.where(F.lit(False))).collect()[0]
    assert empty["items"] == 0 and empty["orders"] == 0 and empty["avg_basket_value"] == 0.0


def test_global_row_number_matches_sort_after_repartition(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 503).alias("v"), F.col("id").alias("k")).repartition(13)
    ranked = global_row_number(df, [F.col("v").desc(), F.col("k").asc()], "rank").collect()
    want = sorted([(r["v"], r["k"]) for r in ranked], key=lambda t: (-t[0], t[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 501))
    assert [(r["v"], r["k"]) for r in got] == want


def test_summary_with_total_and_shares(spark):
    lines = _basket_lines(spark)
    rows = sales.summary_with_total(lines).collect()
    assert rows[-1]["category"] == sales.TOTAL_LABEL
    assert rows[-1]["amount"] == sum(r["amount"] for r in rows[:-1])
    shares = sales.category_shares(lines).collect()
    assert abs(sum(r["revenue_pct"] for r in shares) - 100.0) < 0.05


def test_timeframe_label(spark):
    one = spark.createDataFrame([(dt.datetime(2026, 3, 5, 1, 0),), (dt.datetime(2026, 3, 9, 1, 0),)], "order_ts timestamp_ntz")
    two = spark.createDataFrame([(dt.datetime(2026, 3, 5, 1, 0),), (dt.datetime(2026, 4, 2, 1, 0),)], "order_ts timestamp_ntz")
    none = spark.createDataFrame([(None,)], "order_ts timestamp_ntz")
    assert sales.timeframe_label(one).collect()[0][0] == "March_2026"
    assert sales.timeframe_label(two).collect()[0][0] == "05Mar_to_02Apr_26"
    assert sales.timeframe_label(none).collect()[0][0] == ""
