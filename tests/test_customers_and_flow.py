"""Cohorts, return risk, order history, status flow and stock comparisons on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kartflow.functions.text import customer_phone
from kartflow.operators import catalog, customers, live

T = dt.datetime


def test_one_customer_however_the_phone_is_typed(spark):
    typed = ["+8801000000108", "1000000108", "01000-000108", "", None, "n/a", "8801000000108 "]
    df = spark.createDataFrame([(p,) for p in typed], "phone string").select(customer_phone("phone").alias("c"))
    assert [r["c"] for r in df.collect()] == ["01000000108"] * 3 + [""] * 3 + ["01000000108"]


def test_cohorts_follow_customers_from_their_first_month(spark):
    # made-up customers: two start in January, of whom one returns in March; one starts in March
    rows = [(1, "0171", "2026-01-31 23:59:59", 10), (2, "171", "2026-03-01 00:00:00", 5), (3, "88171", None, 9), (4, "0172", "2026-01-01 00:00:00", None),
            (5, "0173", "2026-03-09 00:00:00", 7), (6, "+880173", "2026-03-10 00:00:00", 1), (7, None, "2026-03-10 00:00:00", 1)]
    orders = spark.createDataFrame([(i, p, t, v and Decimal(v)) for i, p, t, v in rows], "order_id long, phone string, t string, order_total decimal(18,4)")
    orders = orders.withColumn("order_ts", F.col("t").cast("timestamp_ntz"))
    jan, mar = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in customers.customer_cohorts(orders).select("cohort", "month", "customers", "orders", "revenue", "retention").collect()} == {
        (jan, jan): (2, 2, 10, 1.0), (jan, mar): (1, 1, 5, 0.5), (mar, mar): (1, 2, 8, 1.0)}
    assert customers.customer_cohorts(orders.limit(0)).count() == 0


def test_returns_count_for_the_customer_as_last_pasted(spark):
    feed = spark.createDataFrame(
        [(1, 0, "pending", "0171", -5, "Cash"), (1, 1, "pending", "0171", -5, "Cash"), (2, 0, "on-hold", "0172", 8, None), (3, 0, "pending", None, 8, ""),
         (4, 0, "pending", "0171", 8, "bKash"), (5, 0, "shipped", "0171", 8, "Cash")],
        "order_id long, item_pos int, status string, phone string, order_total int, payment_method string")
    record = lambda doc, cid, phone, status: (doc, 0, cid, phone, status, Decimal(60))
    records = spark.createDataFrame(
        [record(1, "A", "171", "At Delivery Hub"), record(2, "A", "171", "Returned ; Urgent"), record(1, "B", "+880171", "DELIVERED"),
         record(1, "C", "0171", "paid return"), record(1, "D", "", "Returned"), record(1, "E", "0171", "Delivered late")],
        "doc_id long, record_no int, consignment_id string, phone string, delivery_status string, charge decimal(18,4)")
    pasted = spark.createDataFrame([(1, T(2026, 3, 1)), (2, T(2026, 3, 2))], "doc_id long, pasted_at timestamp")
    assert {r[0]: tuple(r)[2:] for r in customers.cod_risk(feed, records, pasted).collect()} == {
        1: ("0171", 0, 4, 1, 2, 120), 2: ("0172", 8, 0, 0, 0, 0), 3: ("", 8, None, None, None, None)}


def test_history_keeps_each_order_from_its_newer_source(spark):
    text = "customer_name string, phone string, address string, city string, state string, item_name string, sku string, payment_method string, trx_id string"
    number = "unit_price decimal(18,4), quantity decimal(12,3), order_total decimal(18,4)"
    export = lambda seq, order, file: (seq, order, "shipped", *["x"] * 9, Decimal(1), Decimal(1), Decimal(1), file)
    exported = spark.createDataFrame(
        [export(1, 1, "a 2026-99-99 2026-03-01.csv"), export(2, 2, "2026-03-01.csv"), export(3, 3, "old.csv"), export(4, 4, "old.csv"), export(5, None, "old.csv"),
         export(6, None, "2026-03-01.csv"), export(7, 2, "2026-02-01.csv"), export(8, 6, "2026-03-01.csv")],
        f"line_seq long, order_id long, status string, {text}, {number}, source_file string").withColumn("order_ts", F.lit(None).cast("timestamp_ntz"))
    # midnight in the shop is 18:00 UTC
    poll = lambda order, pos, at: (order, pos, " Shipped", "\tx", "", None, *["x"] * 6, None, Decimal(1), Decimal(1), at)
    polled = spark.createDataFrame(
        [poll(1, 0, "2026-03-01 17:59:59"), poll(2, 0, "2026-03-01 18:00:00"), poll(2, 1, "2026-03-01 18:00:00"), poll(3, 0, "2020-01-01 00:00:00"), poll(5, 0, "2026-01-01 00:00:00")],
        f"order_id long, item_pos int, status string, {text}, {number}, at string").withColumn("order_ts", F.lit(None).cast("timestamp_ntz"))
    polled = polled.withColumn("polled_at", F.to_timestamp(F.concat("at", F.lit("+00:00"))))
    rows = customers.order_history(exported, polled).collect()
    assert sorted((r["source"], r["order_id"] or 0, r["line_seq"] or 0, r["item_pos"] or 0) for r in rows) == [
        ("export", 0, 5, 0), ("export", 0, 6, 0), ("export", 1, 1, 0), ("export", 4, 4, 0), ("export", 6, 8, 0),
        ("store", 2, 0, 0), ("store", 2, 0, 1), ("store", 3, 0, 0), ("store", 5, 0, 0)]
    store = next(r for r in rows if r["source"] == "store")
    assert (store["status"], store["customer_name"], store["phone"], store["unit_price"]) == ("shipped", "x", None, 0)


def test_stays_in_each_status(spark):
    at = lambda hour: T(2026, 3, 1, hour)
    polls = [(1, at(0), "pending"), (1, at(1), "pending"), (1, at(4), "processing"), (1, at(6), "pending"), (1, at(7), "processing"),
             (2, at(0), "pending"), (2, at(2), "processing"), (2, at(2), "completed"), (3, at(0), "pending")]
    docs = spark.createDataFrame(polls + polls[:3], "id long, polled_at timestamp, status string")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in live.status_flow(docs).collect()} == {
        ("pending", "processing"): (2, 1, 2.5, 4.0), ("processing", "pending"): (1, 1, 2.0, 2.0), ("pending", "completed"): (1, 1, 2.0, 2.0),
        ("completed", "processing"): (1, 1, 0.0, 0.0), ("processing", None): (2, 2, None, None), ("pending", None): (1, 1, None, None)}
    assert live.status_flow(docs.limit(0)).count() == 0


def test_days_until_stock_runs_out(spark):
    taken = T(2026, 4, 30, 9)
    snapshot = spark.createDataFrame([(1, taken, "Tee", "ts-1", 4.0), (2, taken, "Tee b", "TS 1", 2.0), (3, taken, "Cap", "C", 0.0), (4, taken, "Hat", "H", 3.0), (5, taken, "?", " - ", 1.0)],
                                     "row_id long, taken_at timestamp_ntz, product string, sku string, stock double")
    sold = [("TS1", taken, 100), ("TS1", taken - dt.timedelta(days=30), 3), ("ts1", taken - dt.timedelta(seconds=1), 1), ("C", taken - dt.timedelta(days=1), 1),
            ("H", taken - dt.timedelta(days=31), 9), ("N/A", taken - dt.timedelta(days=1), 9)]
    sales = spark.createDataFrame([(s, t, Decimal(q)) for s, t, q in sold], "sku string, order_ts timestamp_ntz, quantity decimal(12,3)")
    assert {r[0]: tuple(r)[1:] for r in catalog.stock_runout(snapshot, sales).collect()} == {
        "TS1": ("Tee", 6.0, 4, 45.0), "C": ("Cap", 0.0, 1, 0.0), "H": ("Hat", 3.0, 0, None)}


def test_shift_comparison_writes_both_parts(spark, tables_dir, tmp_path):
    from kartflow.plans.live import live_shift_report

    table = live_shift_report(spark, tables_dir, out_dir=str(tmp_path / "shift"))
    kpis = {r["kpi"]: r for r in spark.read.parquet(str(tmp_path / "shift" / "kpis")).collect()}
    assert set(kpis) == {"items", "revenue", "orders", "avg_basket_value"}
    sums = table.agg(F.sum("quantity"), F.sum("prev_quantity")).first()
    assert (kpis["items"]["current"], kpis["items"]["previous"] or 0) == tuple(map(float, sums))
