"""Customers over time: cohorts, return risk and the whole order history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartflow.functions.text import customer_phone, trim_ws
from kartflow.operators.deliveries import latest_records
from kartflow.operators.live import conform_store_lines
from kartflow.operators.parcels import is_paid

UNSENT_STATUSES = ["processing", "on-hold", "pending", "confirmed"]
RETURNED = ["returned", "paid return"]
DELIVERED = "delivered"
SHOP_UTC_OFFSET_HOURS = 6

HISTORY_COLUMNS = [
    "source", "order_id", "line_seq", "item_pos", "order_ts", "status", "customer_name", "phone", "address", "city",
    "state", "item_name", "sku", "unit_price", "quantity", "order_total", "payment_method", "trx_id",
]


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order, and how many order again later.

    ``orders`` has one row per order.  Orders without a time or phone are left
    out.  Each customer's orders are summed per month before the first month is
    looked up, so a phone used for very many orders stays small.
    """
    customer = customer_phone("phone")
    known = orders.where(F.col("order_ts").isNotNull() & (customer != ""))
    monthly = known.groupBy(customer.alias("customer"), F.trunc("order_ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"))
    first = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer")))
    cohorts = first.groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,4)").alias("revenue"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    return cohorts.withColumn("retention", F.col("customers") / size)


def cod_risk(feed: DataFrame, records: DataFrame, documents: DataFrame) -> DataFrame:
    """Every unpaid live order with the parcels its customer accepted and returned so far.

    A consignment pasted several times counts once, as last pasted.  Counts are
    0 for customers without consignments and null for orders without a phone.
    """
    values = ["status", "phone", "order_total", "payment_method"]
    waiting = feed.where(F.col("status").isin(UNSENT_STATUSES)).groupBy("order_id").agg(F.min(F.struct("item_pos", *values)).alias("_o"))
    unpaid = waiting.select("order_id", "_o.*").where(~is_paid(F.col("payment_method"))).select(
        "order_id", "status", customer_phone("phone").alias("customer"),
        F.greatest(F.coalesce("order_total", F.lit(0)), F.lit(0)).cast("decimal(18,4)").alias("to_collect"))
    outcome = F.lower(trim_ws(F.split_part("delivery_status", F.lit(";"), F.lit(1))))
    sent = latest_records(records, documents, ["phone", "delivery_status", "charge"]).select(
        customer_phone("phone").alias("customer"), outcome.alias("outcome"), "charge").where(F.col("customer") != "")
    returned = F.col("outcome").isin(RETURNED)
    past = sent.groupBy("customer").agg(
        F.count(F.lit(1)).alias("parcels"), F.count_if(F.col("outcome") == DELIVERED).alias("delivered"),
        F.count_if(returned).alias("returned"), F.sum(F.when(returned, F.col("charge"))).alias("return_charges"))
    count = lambda c, dtype: F.when(F.col("customer") != "", F.coalesce(F.col(c), F.lit(0)).cast(dtype)).alias(c)
    return unpaid.join(past, "customer", "left").select(
        "order_id", "status", "customer", "to_collect", count("parcels", "bigint"), count("delivered", "bigint"),
        count("returned", "bigint"), count("return_charges", "decimal(28,4)"))


def _exported_until(source_file: str) -> F.Column:
    """Microsecond at which the day named in an export's file name ends in the shop; null without a day."""
    days = F.transform(F.regexp_extract_all(source_file, F.lit("(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))"), 1), lambda d: d.try_cast("date"))
    day = F.get(F.filter(days, lambda d: d.isNotNull()), F.lit(0))
    return ((F.unix_date(day) + 1) * 24 - SHOP_UTC_OFFSET_HOURS).cast("bigint") * 3_600_000_000


def order_history(exported: DataFrame, polled: DataFrame) -> DataFrame:
    """All order lines from exports and polls, each order in its newest known version.

    An order known from both keeps the rows of the newer source; the poll wins
    at a tie or when no file name of the order's rows holds a day.  Export lines
    without an order id all stay and are spread by line, not gathered.
    """
    export = exported.withColumns({"source": F.lit("export"), "item_pos": F.lit(None).cast("int"), "_known_at": _exported_until("source_file")})
    store = conform_store_lines(polled).withColumns({"source": F.lit("store"), "_known_at": F.unix_micros("polled_at")})
    both = export.select(*HISTORY_COLUMNS, "_known_at").unionByName(store.select(*HISTORY_COLUMNS, "_known_at"))
    order = Window.partitionBy("order_id", F.when(F.col("order_id").isNull(), F.col("line_seq")))
    newest = lambda source: F.max(F.when(F.col("source") == source, F.coalesce("_known_at", F.lit(-(1 << 62))))).over(order)
    poll_wins = F.coalesce(F.col("_store") >= F.col("_export"), F.col("_store").isNotNull())
    return both.withColumns({"_store": newest("store"), "_export": newest("export")}).where(
        (F.col("source") == "store") == poll_wins).select(*HISTORY_COLUMNS)
