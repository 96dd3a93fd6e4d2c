import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kartflow.operators import catalog as C
from kartflow.operators import filters as FL
from kartflow.operators import live as L
from kartflow.operators import messaging as M
from tests.test_sales_and_baskets import LINE_SCHEMA, _line

FEED_SCHEMA = (
    "order_id bigint, item_pos int, order_ts timestamp_ntz, status string, customer_name string, phone string, "
    "item_name string, sku string, unit_price decimal(18,4), quantity decimal(12,3), order_total decimal(18,4), "
    "payment_method string"
)


# Orders, phones and products in these tests are made up for the tests.
def _feed_row(order, pos, ts, status, name="Tee"):
    return (order, pos, ts, status, "A", "017", name, "S", Decimal(10), Decimal(1), Decimal(10), "cash")


def test_merge_order_feeds_prefers_recent_then_position(spark):
    rows = [
        _feed_row(1, 0, dt.datetime(2026, 4, 30, 10), "pending"),          # recent and open: recent wins
        _feed_row(1, 1, dt.datetime(2026, 4, 30, 10), "pending"),          # same name again: dropped
        _feed_row(2, 0, dt.datetime(2026, 4, 25, 17, 29), "processing"),   # before the window: not recent
        _feed_row(3, 0, dt.datetime(2026, 4, 25, 17, 30), "completed"),    # first recent minute
        _feed_row(4, 0, dt.datetime(2026, 3, 1, 9), "on-hold"),             # old but open
        _feed_row(5, 0, dt.datetime(2026, 5, 1, 0, 0), "completed"),       # after the end of the day
    ]
    feed = L.merge_order_feeds(spark.createDataFrame(rows, FEED_SCHEMA))
    got = {(r["order_id"], r["item_pos"]): r["feed"] for r in feed.collect()}
    assert got == {(1, 0): "recent", (3, 0): "recent", (4, 0): "open"}


def test_backlog_age(spark):
    rows = [_feed_row(1, 0, dt.datetime(2026, 4, 30, 6, 15), "on-hold"),
            _feed_row(2, 0, dt.datetime(2026, 4, 30, 17, 40), "processing")]
    r = L.backlog_age(spark.createDataFrame(rows, FEED_SCHEMA)).collect()[0]
    assert r["oldest_ts"] == dt.datetime(2026, 4, 30, 6, 15)
    assert r["age_seconds"] == 13 * 3600 + 45 * 60 and r["hours"] == 13 and r["minutes"] == 45 and r["alert"] is True
    none = L.backlog_age(spark.createDataFrame([_feed_row(3, 0, dt.datetime(2026, 4, 30, 9), "completed")], FEED_SCHEMA))
    r = none.collect()[0]
    assert r["oldest_ts"] is None and r["alert"] is False


def test_profile_filters_without_a_match_are_passed_over(spark):
    df = spark.createDataFrame([(1, "Dhaka"), (2, "Dhaka"), (3, "Sylhet")], "a int, city string")
    kinds = [("a", "numeric"), ("city", "categorical")]
    kept = lambda spec: sorted(r["a"] for r in FL.filter_by_profile(df, kinds, spec).collect())
    assert kept({"city": ("values", ["Khulna"])}) == [1, 2, 3]
    assert kept({"city": ("values", ["Khulna"]), "a": ("numeric", 2, 3)}) == [2, 3]
    assert kept({"city": ("values", ["Dhaka"]), "a": ("numeric", 2, 3)}) == [2]


def test_filter_or_all_falls_back(spark):
    df = spark.createDataFrame([(1, "Dhaka"), (2, None), (3, "Sylhet")], "a bigint, city string")
    assert sorted(r["a"] for r in FL.filter_or_all(df, F.col("city") == "Sylhet").collect()) == [3]
    assert sorted(r["a"] for r in FL.filter_or_all(df, F.col("city") == "Khulna").collect()) == [1, 2, 3]
    assert sorted(r["a"] for r in FL.filter_or_all(df, "no_such_column = 1").collect()) == [1, 2, 3]


def test_profile_columns_kinds(spark):
    rows = [(dt.datetime(2026, 1, 1), float(i), ["open", "done", "hold"][i % 3], f"rec {i}", f"0170000{i:04d}",
             "2026-01-0%d 10:00:00" % (1 + i % 9)) for i in range(40)]
    df = spark.createDataFrame(rows, "order_date timestamp, price double, status string, record_name string, "
                                     "phone_number string, created string")
    kinds = {r["column_name"]: r["kind"] for r in FL.profile_columns(df).collect()}
    assert kinds == {"order_date": "date", "price": "numeric", "status": "categorical", "created": "date"}


def test_filter_hierarchy_semantics(spark):
    rows = [(1, "Jeans", "Slim Fit Jeans", "J [1]", "M"), (2, "T-Shirt", "Drop Shoulder", "T [2]", "L"),
            (3, "T-Shirt", "HS T-Shirt", "T [3]", "M"), (4, "Jeans", "Slim Fit Jeans", "J [1]", "XL"),
            (5, "Jeans", "Slim Fit Jeans", "J [1]", None)]
    df = spark.createDataFrame(rows, "line_seq int, category string, sub_category string, identity string, size string")
    got = sorted(r[0] for r in FL.filter_hierarchy(df).collect())
    assert got == [1, 2]
    assert sorted(r[0] for r in FL.filter_hierarchy(df, (), (), (), ()).collect()) == [1, 2, 3, 4, 5]
    assert sorted(r[0] for r in FL.filter_hierarchy(df, (), ("HS T-Shirt",), (), ()).collect()) == [3]


def test_build_stock_table_and_relevant_products(spark):
    products = spark.createDataFrame(
        [(1, "Slim Jeans", "variable", "publish", "SJ1", "900", "900", True, 5, "instock"),
         (2, "Leather Belt", "simple", "draft", "", "abc", "", False, None, "OUTOFSTOCK"),
         (3, "Tank Top", "variable", "publish", "TT3", "", "", True, None, "instock")],
        "id bigint, name string, type string, status string, sku string, price string, regular_price string, "
        "manage_stock boolean, stock_quantity bigint, stock_status string",
    )
    variations = spark.createDataFrame(
        [(10, 1, "publish", "SJ1-32", "950", True, 4, "instock", [("Size", "32")]),
         (11, 1, "private", "SJ1-34", "950", True, 9, "instock", [("Size", "34")]),
         (12, 1, "publish", " ", "", True, None, "onbackorder", [])],
        "id bigint, parent_id bigint, status string, sku string, price string, manage_stock boolean, "
        "stock_quantity bigint, stock_status string, attributes array<struct<name:string,option:string>>",
    )
    rows = {r["item_id"]: r for r in C.build_stock_table(products, variations).collect()}
    assert set(rows) == {2, 10, 12}
    assert rows[10]["product"] == "Slim Jeans - 32" and rows[10]["size"] == "32" and rows[10]["stock"] == 4.0
    assert rows[12]["product"] == "Slim Jeans - N/A" and rows[12]["sku"] == "P1-V12" and rows[12]["stock"] == 0.0
    assert rows[2]["sku"] == "P2" and rows[2]["price"] == Decimal("0.0000") and rows[2]["status"] == "Outofstock"
    assert rows[2]["category"] == "Belt" and rows[10]["category"] == "Jeans"
    wanted = spark.createDataFrame([(" sj1-32 ",), (None,)], "sku string")
    titles = spark.createDataFrame([("nothing",)], "item_name string")
    kept = sorted(r["id"] for r in C.relevant_products(products, wanted, titles).collect())
    assert kept == [1, 2]
    none = spark.createDataFrame([], "sku string")
    no_titles = spark.createDataFrame([], "item_name string")
    assert sorted(r["id"] for r in C.relevant_products(products, none, no_titles).collect()) == [1, 2, 3]


def test_customer_digest_counts_each_order_once(spark):
    rows = [
        _line(1, 1, "Tee", sku="T1", total=500, phone="+8801000000001"),
        _line(2, 1, "Cap", sku=" ", total=500, phone="01000000001"),
        _line(3, 2, "Belt", sku="B1", total=300, phone="01000000001"),
        _line(4, 3, "Mask", sku="M1", total=90, phone=None),
    ]
    digest = {r["clean_phone"]: r for r in M.customer_digest(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert set(digest) == {"8801000000001", "01000000001", ""}
    assert digest["8801000000001"]["total"] == Decimal("500.0000")
    assert digest["01000000001"]["total"] == Decimal("300.0000")
    assert digest["01000000001"]["order_ids"] == "1, 2"
    assert [i["product"] for i in digest["01000000001"]["items"]] == ["Cap", "Belt - B1"]
