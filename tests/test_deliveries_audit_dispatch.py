"""Courier parcels, reconciliation, export audit and dispatch plans against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kartflow.functions.taxonomy import STORAGE_RULEBOOK
from kartflow.operators import catalog, deliveries, filters, gazetteer, orders, parcels, sales
from kartflow.sources.tables import ORDER_EXPORT_TEXT_COLUMNS

AREAS = "city_id long, city string, zone_id long, zone string, area_id long, area string"


def _places(spark):
    return spark.createDataFrame([
        (1, "Dhaka", 10, "Mirpur", 100, "Mirpur Section 10"), (1, "Dhaka", 10, "Mirpur", 101, "Pallabi"),
        (1, "Dhaka", 11, "Uttara", 110, "Sector 4"), (2, "Dhaka", 20, "Gulshan", 200, "Banani"),
        (3, "Sylhet", None, None, None, None), (4, "Khulna", 40, "Sonadanga", None, None),
        (5, "Bogra", 50, "Sadar A", 500, "Twin B"), (5, "Bogra", 50, "Sadar A", 501, "Twin A")], AREAS)


def test_zones_and_areas_of_addresses(spark):
    asked = [("Dhaka", "Mirpur", "House 3, Pallabi, Block C"), ("Dhaka", "Uttra", "Sector 4"), ("Dhaka", "Gulshan", "road 11 banani"),
             ("Sylhet", "Zindabazar", "x"), ("Khulna", "Sonadanga", "Sonadanga"), ("Atlantis", "Mirpur", "Pallabi"), ("Bogra", "Sadar A", "twin b twin a"),
             ("Dhaka", "Nowhere", "Pallabi"), (None, None, None)]
    got = gazetteer.resolve_gazetteer(spark.createDataFrame(asked + asked[:2], "city string, zone string, address string"), _places(spark))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == dict(zip(asked, [
        ("Mirpur", "Pallabi"), ("Uttara", "Sector 4"), ("Gulshan", "Banani"), (None, None), ("Sonadanga", None), (None, None), ("Sadar A", "Twin A"),
        (None, None), (None, None)]))
    assert got.count() == len(asked)


# made-up customers
LINES = [
    (1, 11, "anna  lee", "010", "House 3, pallabi", "BD-13", "mirpur", "Polo Shirt Red - M", "PS-M", 700, 2, 1400, "Cash on delivery", None),
    (2, 11, "anna  lee", "010", "House 3, pallabi", "BD-13", "mirpur", "Polo Shirt Red - M", "PS-M", 700, 1, 1400, "Cash on delivery", None),
    (3, 12, "Anna", "010", "elsewhere", "BD-13", "x", "Blue Jeans - 32", "BJ-32", 900, 1, 900, "bKash", "TX9"),
    (4, 13, None, None, None, None, "nan", None, None, 0, 0, -5, None, None),
]
LINE_COLUMNS = ("line_seq long, order_id long, customer_name string, phone string, address string, state string, city string, item_name string, "
                "sku string, unit_price decimal(18,4), quantity decimal(12,3), order_total decimal(18,4), payment_method string, trx_id string")


def _lines(spark):
    return spark.createDataFrame([(*r[:9], Decimal(r[9]), Decimal(r[10]), Decimal(r[11]), *r[12:]) for r in LINES], LINE_COLUMNS)


def test_every_column_of_the_courier_manifest(spark):
    rows = {r["parcel_key"]: r.asDict() for r in parcels.courier_manifest(_lines(spark), _places(spark)).collect()}
    anna, unknown = rows.pop("010"), rows.pop("order:13")
    assert rows == {} and len(anna) == 15
    description = anna.pop("item_desc")
    assert description.endswith("; (4 items - Paid by Bkash - TX9)") and "Polo Shirt Red - M - PS-M (3 pcs)" in description
    assert anna == {
        "parcel_key": "010", "item_type": "Parcel", "store_name": "Northwind Online", "merchant_order_id": "11, 12", "recipient_name": "Anna  Lee",
        "recipient_phone": "010", "recipient_address": "House 3, Pallabi", "recipient_city": "Dhaka", "recipient_zone": "Mirpur",
        "recipient_area": "Pallabi", "amount_to_collect": 1400, "item_quantity": 4, "item_weight": "0.5", "special_instruction": ""}
    assert [unknown[c] for c in ("merchant_order_id", "recipient_name", "recipient_phone", "recipient_address", "recipient_city", "recipient_zone",
                                 "recipient_area", "amount_to_collect", "item_quantity")] == [
        "13", "Customer", "01700000000", "Address Missing", "Dhaka", "Dhaka", "", 0, 1]


def test_cash_on_delivery_against_orders(spark):
    pasted = spark.createDataFrame([(1, dt.datetime(2026, 3, 1), "DD1"), (2, dt.datetime(2026, 3, 2), "x")], "doc_id long, pasted_at timestamp, text string")
    record = lambda doc, no, cid, order, cod: (doc, no, cid, order, "Delivered", "Unpaid", Decimal(cod), Decimal(60))
    records = spark.createDataFrame(
        [record(1, 0, "A", "11", 1), record(2, 0, "A", "11, 12 and 11", 1500), record(1, 1, "B", "12", 0), record(1, 2, "C", "#99", 10),
         record(1, 3, "D", "", 5), record(1, 4, "E", "99999999999999999999 13", 5)],
        "doc_id long, record_no int, consignment_id string, order_id string, delivery_status string, payment_status string, "
        "cod_amount decimal(18,4), charge decimal(18,4)")
    found = deliveries.reconcile_deliveries(records, pasted, orders.distinct_orders(
        _lines(spark).withColumn("order_ts", F.lit(None).cast("timestamp_ntz")).withColumn("status", F.lit("x"))))
    assert {r["consignment_id"]: (r["order_id"], r["orders_found"], r["amount_due"], r["difference"]) for r in found.collect()} == {
        "A": ("11, 12 and 11", 2, 1400, 100), "B": ("12", 1, 0, 0), "C": ("#99", 0, None, None), "D": ("", 0, None, None),
        "E": ("99999999999999999999 13", 1, 0, 5)}


def test_lines_of_pasted_records_are_trimmed_of_tabs(spark):
    lines = ["DD010326ABCDEF\t", "Parcel", " 100200\t", "Northwind Online", "\tAnna", "Road 1", "01712345678", "Delivered", "Updated on 02/03/2026 ",
             "COD 1,720", "Charge 60", "Discount 0", "Paid\t", "View"]
    record = deliveries.extract_deliveries_strict(spark.createDataFrame([(1, "\r\n".join(lines))], "doc_id long, text string")).first()
    assert (record["consignment_id"], record["order_id"], record["recipient_name"], record["status_updated_on"], record["cod_amount"],
            record["payment_status"]) == ("DD010326ABCDEF", "100200", "Anna", "02/03/2026", 1720, "Paid")


def test_export_audit_counts_every_row_once(spark):
    good = {"order_number": "#1", "order_date": "2026-03-04 14:22:10", "item_cost": "Tk. 1,250", "quantity": "1", "order_total": "1250"}
    rows = [(1, "a.csv", good), (2, "a.csv", good), (3, "b.csv", good), (4, "b.csv", good | {"order_number": "none", "order_date": "soon", "quantity": "n/a"}),
            (5, "b.csv", {"order_number": "Total"}), (6, "c.csv", {"order_number": "Summary (all)", "order_date": "x", "quantity": "1", "item_cost": "2"}),
            (7, "a.csv", good | {"order_date": " ", "order_total": "\t", "quantity": "-.5"})]
    raw = spark.createDataFrame([(seq, file, *(row.get(c) for c in ORDER_EXPORT_TEXT_COLUMNS)) for seq, file, row in rows],
                                ", ".join(["line_seq long, source_file string", *(f"{c} string" for c in ORDER_EXPORT_TEXT_COLUMNS)]))
    judged = orders.judge_export_rows(raw)
    assert {r["line_seq"]: r["reason"] for r in judged.where("reason is not null").collect()} == {3: "repeated", 5: "junk", 6: "junk"}
    assert judged.where("reason is null").count() == orders.ingest_order_exports(raw).count()
    assert sorted(map(tuple, orders.audit_order_exports(judged).collect())) == [
        ("a.csv", 3, 0, 0, 3, 0, 0, 0), ("b.csv", 3, 1, 1, 1, 1, 1, 1), ("c.csv", 1, 1, 0, 0, 0, 0, 0)]


def test_filters_are_passed_over_in_turn(spark):
    df = spark.range(10).withColumn("odd", F.col("id") % 2 == 1)
    kept = lambda *conditions: [r["id"] for r in filters.filter_each_or_all(df, list(conditions)).orderBy("id").collect()]
    assert kept(F.col("odd"), F.col("id") > 6) == [7, 9]
    assert kept(F.col("id") > 7, F.col("id") < 3, F.col("odd")) == [9]
    assert kept(F.col("id") > 99, F.lit(None).cast("boolean")) == list(range(10)) == kept()
    plan = lambda n: filters.filter_each_or_all(df, [F.col("id") > i for i in range(n)])._jdf.queryExecution().executedPlan().toString().count("Exchange")
    assert plan(6) == plan(2)


def test_rank_range_is_inclusive(spark):
    ranking = spark.range(1, 31).select(F.col("id").cast("int").alias("rank"), *(F.lit("x").alias(c) for c in ("item_name", "sku", "category", "quantity", "amount")))
    ranks = lambda *bounds: sorted(r["rank"] for r in sales.product_rank_range(ranking, *bounds).collect())
    assert ranks() == list(range(11, 21)) and ranks(30, 40) == [30] and ranks(31, 40) == []


def test_stock_audit_lists_every_label(spark, tables_dir):
    products, variations = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("catalog_products", "catalog_variations"))
    rows = catalog.stock_audit(products, variations).collect()
    assert [r["label"] for r in rows if r["section"] == "category"] == [rule.label for rule in STORAGE_RULEBOOK]
    sellable = catalog.build_stock_table(products, variations).join(
        products.where("type = 'simple'").select("id").union(variations.select("id")).toDF("item_id"), "item_id", "left_semi")
    negative_unmatched = sellable.where("stock < 0").agg(F.coalesce(F.sum("stock"), F.lit(0))).first()[0]
    assert abs(sum(r["units"] for r in rows) - sellable.agg(F.sum("stock")).first()[0]) <= abs(negative_unmatched)
    nothing = catalog.stock_audit(products.limit(0), variations.limit(0)).collect()
    assert {r["units"] for r in nothing} == {0.0} and len(nothing) == len(STORAGE_RULEBOOK)


def test_message_text_holds_every_block(spark, tables_dir, tmp_path):
    from kartflow.plans.parcels import customer_messages, write_message_text

    written = write_message_text(spark, tables_dir, str(tmp_path / "text"))
    blocks = [r["text_block"] for r in customer_messages(spark, tables_dir).collect()]
    assert sorted(r["value"] for r in written.collect()) == sorted(line for block in blocks for line in block.split("\n"))
