"""Delivery records extracted from pasted courier consignment lists.

Two parsers over a table of pasted documents ``(doc_id, text)``:

* strict - the portal's fixed line layout: an id line opens a record and the
  following lines are read by position;
* loose - for pastes whose layout is broken: each consignment id and the text
  up to the next id form a record whose fields are found by pattern.

``extract_deliveries`` uses the strict parser per document and falls back
to the loose one only where strict finds nothing.  Everything runs as
explode / window / array expressions over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartflow.functions.text import first_number, trim_ws
from kartflow.operators.parcels import is_paid

# Column headers the portal puts at the top of a copied list.
HEADER_LINES = ["Cons. ID", "Order ID", "Store", "Recipient Info", "Delivery Status", "Amount", "Payment", "Action"]
STRICT_ID = r"^[A-Z]{2}[0-9]{6}[A-Z0-9]+$"
LOOSE_ID = r"DD[0-9]{6}[A-Z0-9]+"
DEFAULT_STORES = ["Northwind Online", "w NORTHWIND CITY OUTLET", "c NORTHWIND EAST OUTLET"]
# Delivery states the loose parser recognizes, in pattern order.
DELIVERY_STATES = ["At Delivery Hub", "Paid Return", "Urgent Delivery Requested", "Returned"]
# Lines containing one of these (any case) are not name or address lines.
LOOSE_IGNORE = ["Type:", "Parcel", "COD", "Charge", "Discount", "Paid", "Unpaid", "View POD", "Action", "Updated on"]

STRICT_COLUMNS = [
    "doc_id", "record_no", "consignment_id", "type", "order_id", "store", "recipient_name", "address", "phone",
    "delivery_status", "status_updated_on", "cod_amount", "charge", "discount", "payment_status", "action",
]
LOOSE_COLUMNS = [c for c in STRICT_COLUMNS if c not in ("type", "action")]


def _lines(docs: DataFrame) -> DataFrame:
    exploded = docs.select("doc_id", F.posexplode(F.split(F.col("text"), "\r?\n")).alias("pos", "raw"))
    line = trim_ws("raw")
    return exploded.select("doc_id", "pos", line.alias("line")).where(
        (F.col("line") != "") & ~F.col("line").isin(HEADER_LINES)
    )


def _get(arr, i) -> F.Column:
    return F.coalesce(F.get(arr, i), F.lit(""))


def _rest(arr, start1) -> F.Column:
    """Elements from 1-based position ``start1`` to the end."""
    return F.slice(arr, start1, F.greatest(F.size(arr), F.lit(1)))


def extract_deliveries_strict(docs: DataFrame) -> DataFrame:
    lines = _lines(docs).withColumn("_start", F.col("line").rlike(STRICT_ID).cast("int"))
    w = Window.partitionBy("doc_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = lines.withColumn("_rec", F.sum("_start").over(w)).where(F.col("_rec") > 0)
    recs = numbered.groupBy("doc_id", "_rec").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "line"))), lambda s: s["line"]).alias("ls")
    )
    ls = F.col("ls")
    body = _rest(ls, 2)
    body = F.when(F.coalesce(F.get(body, 0).startswith("Type"), F.lit(False)), _rest(body, 2)).otherwise(body)
    r = recs.select(
        "doc_id", (F.col("_rec") - 1).cast("int").alias("record_no"), F.get(ls, 0).alias("consignment_id"),
        body.alias("b"),
    )
    b = F.col("b")
    after = _rest(b, 7)
    r = r.select("*", after.alias("after"))
    a = F.col("after")
    u = F.array_position(F.transform(a, lambda x: x.startswith("Updated on")), True)
    status_lines = F.when(u > 0, F.slice(a, 1, F.greatest(u - 1, F.lit(0)))).otherwise(a)
    tail = F.when(u > 0, _rest(a, u + 1)).otherwise(F.array().cast("array<string>"))
    updated = F.when(u > 0, trim_ws(F.substring(F.get(a, u - 1), len("Updated on") + 1, 1 << 30))).otherwise(F.lit(""))
    r = r.select("*", status_lines.alias("st"), tail.alias("tl"), updated.alias("upd"))
    tl = F.col("tl")
    actions = F.filter(_rest(tl, 5), lambda x: ~x.startswith("Type"))
    return r.select(
        "doc_id", "record_no", "consignment_id",
        _get(b, 0).alias("type"), _get(b, 1).alias("order_id"), _get(b, 2).alias("store"),
        _get(b, 3).alias("recipient_name"), _get(b, 4).alias("address"), _get(b, 5).alias("phone"),
        F.array_join(F.col("st"), "; ").alias("delivery_status"),
        F.col("upd").alias("status_updated_on"),
        first_number(F.get(tl, 0)).alias("cod_amount"),
        first_number(F.get(tl, 1)).alias("charge"),
        first_number(F.get(tl, 2)).alias("discount"),
        _get(tl, 3).alias("payment_status"),
        F.array_join(actions, ", ").alias("action"),
    )


def _alternation(words) -> str:
    return "(" + "|".join(r"\Q" + w + r"\E" for w in words) + ")"


def _amount_after(label: str, body) -> F.Column:
    pattern = label + r"\s*\x{09F3}?\s*([0-9][0-9,]*(?:\.[0-9]+)?)"
    return first_number(F.regexp_extract(body, pattern, 1))


def extract_deliveries_loose(docs: DataFrame, stores=None) -> DataFrame:
    stores = DEFAULT_STORES if stores is None else stores
    text = F.col("text")
    recs = docs.select(
        "doc_id",
        F.posexplode(
            F.arrays_zip(
                F.regexp_extract_all(text, F.lit("(" + LOOSE_ID + ")"), 1).alias("cid"),
                _rest(F.split(text, LOOSE_ID), 2).alias("body"),
            )
        ).alias("record_no", "r"),
    ).select("doc_id", F.col("record_no").cast("int"), F.col("r.cid").alias("consignment_id"), trim_ws("r.body").alias("body"))
    body = F.col("body")
    order_id = F.regexp_extract(body, r"\b([0-9]{6})\b", 1)
    store = F.regexp_extract(body, _alternation(stores), 1)
    recs = recs.select("*", order_id.alias("order_id"), store.alias("store"))
    statuses = F.array(*[F.lit(s) for s in DELIVERY_STATES])

    def keep(line):
        low = F.lower(line)
        ignored = F.lit(False)
        for kw in LOOSE_IGNORE:
            ignored = ignored | low.contains(kw.lower())
        ignored = ignored | ((F.col("store") != "") & low.contains(F.lower(F.col("store"))))
        ignored = ignored | ((F.col("order_id") != "") & low.contains(F.col("order_id")))
        return (
            (line != "") & ~line.rlike(r"^01[0-9]{9}") & ~line.rlike(r"(?U)^\d+$")
            & ~F.array_contains(statuses, line) & ~ignored
        )

    info = F.filter(F.transform(F.split(body, "\r?\n"), trim_ws), keep)
    recs = recs.select("*", info.alias("info"))
    paid = body.contains("Paid") & ~body.contains("Unpaid")
    return recs.select(
        "doc_id", "record_no", "consignment_id", "order_id", "store",
        _get(F.col("info"), 0).alias("recipient_name"),
        F.array_join(_rest(F.col("info"), 2), ", ").alias("address"),
        F.regexp_extract(body, r"(01[0-9]{9})", 1).alias("phone"),
        F.regexp_extract(body, _alternation(DELIVERY_STATES), 1).alias("delivery_status"),
        F.regexp_extract(body, r"Updated on\s*([0-9/]+)", 1).alias("status_updated_on"),
        _amount_after("COD", body).alias("cod_amount"),
        _amount_after("Charge", body).alias("charge"),
        _amount_after("Discount", body).alias("discount"),
        F.when(paid, F.lit("Paid")).otherwise(F.lit("Unpaid")).alias("payment_status"),
    )


def extract_deliveries(docs: DataFrame, stores=None) -> DataFrame:
    """Strict records per document; loose ones where strict finds none."""
    strict = extract_deliveries_strict(docs)
    found = strict.select("doc_id").distinct()
    loose = extract_deliveries_loose(docs.join(found, "doc_id", "left_anti"), stores)
    a = strict.select(F.lit("strict").alias("parser"), *STRICT_COLUMNS)
    b = loose.select(
        F.lit("loose").alias("parser"), *[F.lit("").alias(c) if c in ("type", "action") else F.col(c) for c in STRICT_COLUMNS]
    )
    return a.unionByName(b).select("doc_id", "record_no", "parser", *STRICT_COLUMNS[2:])


def latest_records(records: DataFrame, documents: DataFrame, values) -> DataFrame:
    """Each consignment once, with the ``values`` of its record in the latest paste."""
    pasted = records.join(documents.select("doc_id", "pasted_at"), "doc_id")
    return pasted.groupBy("consignment_id").agg(
        F.max_by(F.struct(*values), F.struct("pasted_at", "doc_id", "record_no")).alias("_r")).select("consignment_id", "_r.*")


def reconcile_deliveries(records: DataFrame, documents: DataFrame, orders: DataFrame) -> DataFrame:
    """Each consignment's cash on delivery against what its orders still owe.

    Of a consignment that was pasted several times, the record of the latest
    paste counts.  ``order_id`` may name several orders.  Paid orders owe
    nothing; ``amount_due`` and ``difference`` are null where no order is known.
    """
    values = ["order_id", "delivery_status", "payment_status", "cod_amount", "charge"]
    latest = latest_records(records, documents, values)
    numbers = F.transform(F.regexp_extract_all("order_id", F.lit("([0-9]+)"), 1), lambda n: n.try_cast("bigint"))
    named = latest.select("consignment_id", F.explode(F.array_distinct(numbers)).alias("order_id"))
    owed = F.when(~is_paid(F.col("payment_method")), F.col("order_total"))
    due = named.join(orders.select("order_id", owed.alias("owed")), "order_id").groupBy("consignment_id").agg(
        F.count(F.lit(1)).alias("orders_found"), F.greatest(F.coalesce(F.sum("owed"), F.lit(0)), F.lit(0)).cast("decimal(28,4)").alias("amount_due"))
    return latest.join(due, "consignment_id", "left").select(
        "consignment_id", *values, F.coalesce("orders_found", F.lit(0).cast("bigint")).alias("orders_found"), "amount_due",
        (F.col("cod_amount") - F.col("amount_due")).alias("difference"))
