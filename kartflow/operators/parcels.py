"""Courier parcels: one parcel per customer phone, built from order lines.

Every per-parcel value is an aggregate keyed by the parcel key, so all the
pieces share one partitioning and meet in key joins at the end.  Lists kept
per parcel (order ids, item groups) are bounded by the distinct orders and
distinct products of the parcel, not by its number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartflow.functions.geo import city_in_address, extract_zone, normalize_city
from kartflow.functions.taxonomy import classify_category
from kartflow.functions.text import collapse_ws, title_case, trim_ws
from kartflow.operators.gazetteer import resolve_gazetteer

PAID_KEYWORDS = ["pay online", "ssl", "bkash"]
BKASH_LABEL = "Paid by Bkash"
SSL_LABEL = "Paid by SSL"
DEFAULT_STORE = "Northwind Online"
PLACEHOLDER_PHONE = "01700000000"
MISSING_ADDRESS = "Address Missing"
GENERIC_ZONES = ["", "unknown", "nan", "dhaka", "chattogram"]
MISSING_CITIES = ["", "unknown", "nan"]


def with_parcel_key(lines: DataFrame) -> DataFrame:
    """The raw phone is the parcel key; lines without a phone use their order."""
    key = F.coalesce(F.col("phone"), F.concat(F.lit("order:"), F.col("order_id").cast("string")))
    return lines.withColumn("parcel_key", key)


def is_paid(method) -> F.Column:
    m = F.lower(F.coalesce(method, F.lit("")))
    cond = F.lit(False)
    for kw in PAID_KEYWORDS:
        cond = cond | m.contains(kw)
    return cond


def _orders(keyed: DataFrame) -> DataFrame:
    """Each (parcel, order) once, through its lowest-line_seq row, with the
    order's non-empty transaction ids."""
    trx = trim_ws(F.col("trx_id"))
    first = keyed.groupBy("parcel_key", "order_id").agg(
        F.min(F.struct("line_seq", "order_total", "payment_method")).alias("_f"),
        F.collect_set(F.when(trx != "", F.col("trx_id"))).alias("trx_ids"),
    )
    return first.select(
        "parcel_key", "order_id", F.col("_f.line_seq").alias("first_seq"),
        F.col("_f.order_total").alias("order_total"), F.col("_f.payment_method").alias("payment_method"),
        "trx_ids",
    ).withColumn("paid", is_paid(F.col("payment_method")))


def _on_parcel(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join per-parcel tables on the parcel key, a null key matching itself
    (lines with neither phone nor order id form one parcel)."""
    r = right.withColumnRenamed("parcel_key", "_pk")
    return left.join(r, left["parcel_key"].eqNullSafe(r["_pk"]), how).drop("_pk")


def _ordered_join(pairs, sep: str) -> F.Column:
    """Join the ``v`` field of (k, v) structs in ``k`` order."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda s: s["v"]), sep)


def parcel_amounts(keyed: DataFrame) -> DataFrame:
    orders = _orders(keyed)
    agg = orders.groupBy("parcel_key").agg(
        F.sum(F.when(~F.col("paid"), F.col("order_total"))).alias("_due"),
        F.collect_list(
            F.when(F.col("order_id").isNotNull(), F.struct(F.col("first_seq").alias("k"), F.col("order_id").cast("string").alias("v")))
        ).alias("_ids"),
    )
    return agg.select(
        "parcel_key",
        F.greatest(F.coalesce(F.col("_due"), F.lit(0)), F.lit(0)).cast("decimal(28,4)").alias("amount_to_collect"),
        _ordered_join(F.col("_ids"), ", ").alias("merchant_order_ids"),
    )


def parcel_payment_note(keyed: DataFrame) -> DataFrame:
    orders = _orders(keyed)
    label = F.when(F.lower(F.col("payment_method")).contains("bkash"), F.lit(BKASH_LABEL)).otherwise(F.lit(SSL_LABEL))
    j = orders.groupBy("parcel_key").agg(
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("paid"), label))), " / ").alias("labels"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("trx_ids")))), ", ").alias("ids"),
    )
    lab, idv = F.coalesce(F.col("labels"), F.lit("")), F.coalesce(F.col("ids"), F.lit(""))
    note = (
        F.when((lab != "") & (idv != ""), F.concat(lab, F.lit(" - "), idv))
        .when(lab != "", lab)
        .otherwise(idv)
    )
    return j.select("parcel_key", note.alias("payment_note"))


def parcel_description(keyed: DataFrame, notes: DataFrame) -> DataFrame:
    """The item description printed on the courier label."""
    rows = keyed.select(
        "parcel_key", "line_seq", "quantity",
        classify_category(F.col("item_name")).alias("category"),
        F.concat(F.coalesce(F.col("item_name"), F.lit("")), F.lit(" - "), F.coalesce(F.col("sku"), F.lit(""))).alias("item"),
        F.col("quantity").cast("bigint").alias("count"),
    )
    items = rows.groupBy("parcel_key", "category", "item").agg(
        F.sum("count").alias("n"), F.min("line_seq").alias("seq")
    )
    item_text = F.when(F.col("n") > 1, F.format_string("%s (%d pcs)", F.col("item"), F.col("n"))).otherwise(F.col("item"))
    cats = items.groupBy("parcel_key", "category").agg(
        F.sum("n").alias("n"), F.min("seq").alias("seq"),
        F.collect_list(F.struct(F.col("seq").alias("k"), item_text.alias("v"))).alias("_items"),
        F.min(F.struct("seq", "item")).alias("_first"),
    )
    cat_text = F.format_string("%d %s = %s", F.col("n"), F.col("category"), _ordered_join(F.col("_items"), "; "))
    per_parcel = cats.groupBy("parcel_key").agg(
        F.collect_list(F.struct(F.col("seq").alias("k"), cat_text.alias("v"))).alias("_cats"),
        F.min(F.struct(F.col("_first.seq").alias("seq"), F.col("_first.item").alias("item"))).alias("_first"),
    )
    totals = rows.groupBy("parcel_key").agg(F.sum("quantity").cast("bigint").alias("total"))
    j = _on_parcel(_on_parcel(per_parcel, totals), notes, "left")
    note = F.coalesce(F.col("payment_note"), F.lit(""))
    single = F.when(note != "", F.concat(F.col("_first.item"), F.lit("; "), note)).otherwise(F.col("_first.item"))
    tail = F.when(note != "", F.concat(F.lit(" - "), note)).otherwise(F.lit(""))
    many = F.concat(_ordered_join(F.col("_cats"), "; "), F.lit("; ("), F.col("total").cast("string"), F.lit(" items"), tail, F.lit(")"))
    desc = F.when(F.col("total") == 1, single).otherwise(many)
    return j.select("parcel_key", F.col("total").alias("item_quantity"), desc.alias("item_desc"))


def first_rows(keyed: DataFrame) -> DataFrame:
    first = keyed.groupBy("parcel_key").agg(
        F.min(F.struct("line_seq", "customer_name", "phone", "address", "state", "city")).alias("_f")
    )
    return first.select("parcel_key", "_f.*")


def destination_stage(first: DataFrame) -> DataFrame:
    """First stage of the destination: cleaned address, district city and
    the typed city column as a zone candidate."""
    raw = F.when(F.col("address").isNull() | (F.lower(F.col("address")) == "nan"), F.col("state")).otherwise(F.col("address"))
    address = F.coalesce(title_case(collapse_ws(raw)), F.lit(""))
    zone = F.when(F.lower(trim_ws(F.col("city"))) == "nan", F.lit("")).otherwise(F.coalesce(title_case(trim_ws(F.col("city"))), F.lit("")))
    return first.select("parcel_key", address.alias("address"), normalize_city(F.col("state")).alias("city"), zone.alias("zone"))


def parcel_destination(keyed: DataFrame, gazetteer: DataFrame) -> DataFrame:
    stage = destination_stage(first_rows(keyed))
    resolved = resolve_gazetteer(stage, gazetteer)
    j = stage.join(resolved, ["city", "zone", "address"], "left")
    zone = F.coalesce(F.col("zone_resolved"), F.col("zone"))
    area = F.coalesce(F.col("area"), F.lit(""))
    city = F.when(F.lower(F.col("city")).isin(MISSING_CITIES), city_in_address(F.col("address"))).otherwise(F.col("city"))
    j = j.select("parcel_key", "address", city.alias("city"), zone.alias("zone"), area.alias("area"))
    found = extract_zone(F.col("address"))
    generic = F.lower(F.col("zone")).isin(GENERIC_ZONES) | (F.lower(F.col("zone")) == F.lower(F.col("city")))
    zone_final = F.when(generic, F.when(found != "", found).otherwise(F.col("city"))).otherwise(F.col("zone"))
    return j.select(
        "parcel_key",
        F.when(F.col("address") == "", F.lit(MISSING_ADDRESS)).otherwise(F.col("address")).alias("recipient_address"),
        F.col("city").alias("recipient_city"),
        zone_final.alias("recipient_zone"),
        F.col("area").alias("recipient_area"),
    )


def courier_manifest(lines: DataFrame, gazetteer: DataFrame, store_name: str = DEFAULT_STORE,
                     placeholder_phone: str = PLACEHOLDER_PHONE) -> DataFrame:
    """One courier upload row (fourteen columns plus the key) per parcel."""
    keyed = with_parcel_key(lines)
    amounts = parcel_amounts(keyed)
    notes = parcel_payment_note(keyed)
    desc = parcel_description(keyed, notes)
    dest = parcel_destination(keyed, gazetteer)
    first = first_rows(keyed)
    name = trim_ws(F.col("customer_name"))
    recipient = F.when(name.isNull() | (F.lower(name) == "nan"), F.lit("Customer")).otherwise(title_case(name))
    j = _on_parcel(_on_parcel(_on_parcel(amounts, desc), dest), first)
    return j.select(
        "parcel_key",
        F.lit("Parcel").alias("item_type"),
        F.lit(store_name).alias("store_name"),
        F.when(F.col("merchant_order_ids") == "", F.lit("N/A")).otherwise(F.col("merchant_order_ids")).alias("merchant_order_id"),
        recipient.alias("recipient_name"),
        F.coalesce(F.col("phone"), F.lit(placeholder_phone)).alias("recipient_phone"),
        "recipient_address", "recipient_city", "recipient_zone", "recipient_area",
        F.greatest(F.col("amount_to_collect"), F.lit(0)).cast("decimal(28,4)").alias("amount_to_collect"),
        F.when(F.col("item_quantity") > 0, F.col("item_quantity")).otherwise(F.lit(1)).cast("bigint").alias("item_quantity"),
        F.lit("0.5").alias("item_weight"),
        F.when(F.coalesce(F.col("item_desc"), F.lit("")) == "", F.lit("General Items")).otherwise(F.col("item_desc")).alias("item_desc"),
        F.lit("").alias("special_instruction"),
    )


def verification_links(manifest: DataFrame, base_url: str = "https://verify.example.invalid/order",
                       salt: str = "salt-0") -> DataFrame:
    """A link per parcel with its merchant order id and a short reference
    code (first 8 hex digits of SHA-256 of ``salt|id``; not authentication)."""
    mid = F.col("merchant_order_id")
    code = F.substring(F.sha2(F.concat(F.lit(salt + "|"), mid), 256), 1, 8)
    encoded = F.replace(F.replace(mid, F.lit(","), F.lit("%2C")), F.lit(" "), F.lit("%20"))
    link = F.concat(F.lit(base_url + "?id="), encoded, F.lit("&code="), code)
    return manifest.select("parcel_key", mid.alias("merchant_order_id"), code.alias("code"), link.alias("link"))
