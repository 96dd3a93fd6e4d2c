import random
from decimal import Decimal
from kartflow.operators import parcels as P
from tests.test_sales_and_baskets import LINE_SCHEMA, _line


def test_parcel_amount_and_description_examples(spark):
    rows = [
        _line(1, 1, "Slim Jeans", qty=2, sku="J1", total=1500, phone="017"),
        _line(2, 1, "Belt", qty=1, sku="B1", total=1500, phone="017"),
        _line(3, 2, "Belt", qty=1, sku="B1", total=700, phone="018", method="bKash", trx="TX1"),
        _line(4, 2, "Wallet", qty=1, sku="W1", total=700, phone="018", method="bKash", trx="TX1"),
        _line(5, 3, "Mask", qty=1, sku="M1", total=50, phone=None),
    ]
    keyed = P.with_parcel_key(spark.createDataFrame(rows, LINE_SCHEMA))
    amounts = {r["parcel_key"]: r for r in P.parcel_amounts(keyed).collect()}
    assert amounts["017"]["amount_to_collect"] == Decimal("1500.0000")
    assert amounts["017"]["merchant_order_ids"] == "1"
    assert amounts["018"]["amount_to_collect"] == Decimal("0.0000")
    assert "order:3" in amounts
    notes = P.parcel_payment_note(keyed)
    note = {r["parcel_key"]: r["payment_note"] for r in notes.collect()}
    assert note["018"] == "Paid by Bkash - TX1" and note["017"] == ""
    desc = {r["parcel_key"]: r for r in P.parcel_description(keyed, notes).collect()}
    assert desc["017"]["item_desc"] == "2 Jeans = Slim Jeans - J1 (2 pcs); 1 Belt = Belt - B1; (3 items)"
    assert desc["order:3"]["item_desc"] == "Mask - M1" and desc["order:3"]["item_quantity"] == 1


def test_verification_code_is_stable(spark):
    import hashlib

    m = spark.createDataFrame([("k", "1, 2")], "parcel_key string, merchant_order_id string")
    r = P.verification_links(m, base_url="https://x.invalid/o", salt="s").collect()[0]
    want = hashlib.sha256("s|1, 2".encode()).hexdigest()[:8]
    assert r["code"] == want
    assert r["link"] == f"https://x.invalid/o?id=1%2C%202&code={want}"
