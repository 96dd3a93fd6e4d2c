"""Customer digests and the chat messages prepared from them (never sent)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartflow.functions.text import format_address_parts, format_contact, normalize_phone, trim_ws

DEFAULT_TEMPLATE = (
    "Hello {salutation} {name}, thank you for your order {order_id}.\n"
    "Items:\n{products_list}\nTotal: {total}\nDelivery address: {address}"
)
PAID_WORDS_PATTERN = r"(?i)bkash|online|ssl|\bpaid\b"
COUNTRY_PREFIX = "88"
CHAT_BASE = "https://wa.me/"


def _first_non_null(col: str) -> F.Column:
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("line_seq"))).alias(col)


def customer_digest(lines: DataFrame) -> DataFrame:
    """One digest per cleaned phone (empty phones form one group)."""
    keyed = lines.withColumn("clean_phone", normalize_phone(F.col("phone")))
    sku_ok = F.col("sku").isNotNull() & (trim_ws(F.col("sku")) != "")
    product = F.when(sku_ok, F.concat(F.col("item_name"), F.lit(" - "), F.col("sku"))).otherwise(F.col("item_name"))
    per_phone = keyed.groupBy("clean_phone").agg(
        _first_non_null("customer_name"), _first_non_null("address"), _first_non_null("city"),
        _first_non_null("payment_method"),
        F.array_sort(
            F.collect_list(
                F.struct(F.col("line_seq").alias("k"), product.alias("product"), F.col("quantity").alias("quantity"),
                         F.col("unit_price").alias("unit_price"))
            )
        ).alias("_items"),
    )
    # Orders: first row of each order id decides its phone, position and total.
    orders = keyed.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.struct("line_seq", "clean_phone", "order_total")).alias("_f")
    )
    order_sums = orders.groupBy(F.col("_f.clean_phone").alias("clean_phone")).agg(
        F.sum("_f.order_total").alias("total")
    )
    order_pos = keyed.where(F.col("order_id").isNotNull()).groupBy("clean_phone", "order_id").agg(F.min("line_seq").alias("k"))
    ids = order_pos.groupBy("clean_phone").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("k", F.col("order_id").cast("string").alias("v")))), lambda s: s["v"]), ", ").alias("order_ids")
    )
    j = per_phone.join(ids, "clean_phone", "left").join(order_sums, "clean_phone", "left")
    return j.select(
        "clean_phone", "customer_name", "address", "city", "payment_method",
        F.coalesce(F.col("order_ids"), F.lit("")).alias("order_ids"),
        F.transform("_items", lambda s: F.struct(s["product"].alias("product"), s["quantity"].alias("quantity"), s["unit_price"].alias("unit_price"))).alias("items"),
        F.coalesce(F.col("total"), F.lit(0)).cast("decimal(28,4)").alias("total"),
    )


def url_component(c) -> F.Column:
    """Percent-encode for a URL query value (spaces as %20, not '+')."""
    enc = F.url_encode(c)
    for a, b in [("+", "%20"), ("%2F", "/"), ("*", "%2A"), ("%7E", "~")]:
        enc = F.replace(enc, F.lit(a), F.lit(b))
    return enc


def customer_messages(digest: DataFrame, template: str = DEFAULT_TEMPLATE, salutations: dict[str, list[str]] | None = None,
                      default_salutation: str = "Customer") -> DataFrame:
    """Fill the template per digest; add a chat link and a text block.

    Placeholders: {name}, {salutation}, {order_id}, {products_list},
    {total}, {address}.  ``salutations`` maps each salutation to the name words
    that call for it; the first that fits is used, else
    ``default_salutation``.  Blank phones get no message.
    """
    name = format_contact(F.col("customer_name"))
    tokens = F.split(F.lower(name), r"\s+")
    salute = F.lit(default_salutation)
    for salutation, words in reversed((salutations or {}).items()):
        salute = F.when(F.arrays_overlap(tokens, F.array(*[F.lit(w.lower()) for w in words])), F.lit(salutation)).otherwise(salute)
    products = F.array_join(
        F.transform("items", lambda s: F.format_string("- %s x %s @ %s", s["product"], s["quantity"].cast("bigint").cast("string"), F.format_number(s["unit_price"], 2))),
        "\n",
    )
    paid = F.coalesce(F.col("payment_method").rlike(PAID_WORDS_PATTERN), F.lit(False))
    total = F.concat(F.round(F.col("total"), 2).cast("decimal(28,2)").cast("string"), F.when(paid, F.lit(" (PAID)")).otherwise(F.lit("")))
    msg = F.lit(template)
    for key, val in [("{name}", name), ("{salutation}", salute), ("{order_id}", F.col("order_ids")),
                     ("{products_list}", products), ("{total}", total),
                     ("{address}", format_address_parts(F.col("address"), F.col("city")))]:
        msg = F.replace(msg, F.lit(key), val)
    phone = F.col("clean_phone")
    intl = F.when(phone.startswith("88"), phone).otherwise(F.concat(F.lit(COUNTRY_PREFIX), phone))
    link = F.concat(F.lit(CHAT_BASE), intl, F.lit("?text="), url_component(msg))
    block = F.concat(F.lit("TO: "), name, F.lit(" ("), phone, F.lit(")\n"), link)
    summary = F.format_string("%s: %d items, %s", F.col("order_ids"), F.size("items"), total)
    return digest.where(phone != "").select(
        "clean_phone", F.col("customer_name"), msg.alias("message"), summary.alias("summary"),
        link.alias("chat_link"), block.alias("text_block"),
    )
