"""The live order feed: polled order documents, the working set and the
views the dispatch desk watches (shift partitions, banner, backlog age)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartflow.functions.text import clean_text, first_number, parse_wall_clock
from kartflow.functions.times import at_time, ntz
from kartflow.operators.sales import compare_periods, standardize_sales

ORDER_STATUSES = ["processing", "completed", "shipped", "on-hold", "pending", "confirmed"]
OPEN_FEED_STATUSES = ["on-hold", "pending", "confirmed"]
BANNER_OPEN_STATUSES = ["processing", "on-hold", "pending"]
RECENT_DAYS = 5
DEFAULT_AS_OF = dt.datetime(2026, 4, 30, 20, 0, 0)
BACKLOG_ALERT_HOURS = 12
MICROS_PER_HOUR = 3_600_000_000

DOC_COLUMNS = [
    "id", "date_created", "status", "total", "payment_method_title", "transaction_id",
    "billing", "shipping", "line_items", "polled_at",
]


def latest_versions(docs: DataFrame) -> DataFrame:
    """One document per order id: a version with the greatest ``polled_at``.

    ``max_by`` is partially aggregated, so an order polled very often never
    gathers its polls in one place.
    """
    latest = docs.groupBy("id").agg(F.max_by(F.struct(*DOC_COLUMNS), F.col("polled_at")).alias("_d"))
    return latest.select("_d.*")


def flatten_orders(docs: DataFrame) -> DataFrame:
    """Order documents -> one row per line item (orders without items vanish)."""
    items = docs.select("*", F.posexplode("line_items").alias("item_pos", "item"))
    name = F.trim(
        F.concat_ws(" ", F.coalesce(F.col("billing.first_name"), F.lit("")), F.coalesce(F.col("billing.last_name"), F.lit("")))
    )
    return items.select(
        F.col("id").alias("order_id"),
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.id").alias("line_id"),
        parse_wall_clock(F.col("date_created")).alias("order_ts"),
        "status",
        name.alias("customer_name"),
        F.col("billing.phone").alias("phone"),
        F.col("billing.state").alias("state"),
        F.col("shipping.address_1").alias("address"),
        F.col("shipping.city").alias("city"),
        F.col("item.name").alias("item_name"),
        F.col("item.sku").alias("sku"),
        F.col("item.price").cast("decimal(18,4)").alias("unit_price"),
        F.col("item.quantity").cast("decimal(12,3)").alias("quantity"),
        first_number(F.col("total"), "decimal(18,4)").alias("order_total"),
        F.col("payment_method_title").alias("payment_method"),
        F.nullif(F.col("transaction_id"), F.lit("")).alias("trx_id"),
        "polled_at",
    )


def ingest_store_orders(docs: DataFrame) -> DataFrame:
    return flatten_orders(latest_versions(docs))


def merge_order_feeds(lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The live working set: recent orders plus every open order.

    Recent: from 17:30 five days before ``as_of``'s date to the end of that
    date, in one of the six live statuses.  Open: on-hold, pending or
    confirmed at any date.  One row per (order, item name) survives: a recent
    row before an open one, then the lowest item position.
    """
    day = F.to_date(ntz(as_of))
    start = at_time(F.date_sub(day, RECENT_DAYS), 17, 30)
    end = at_time(F.date_add(day, 1), 0, 0)
    recent = lines.where(
        (F.col("order_ts") >= start) & (F.col("order_ts") < end) & F.col("status").isin(ORDER_STATUSES)
    ).withColumn("_feed", F.lit(0))
    open_ = lines.where(F.col("status").isin(OPEN_FEED_STATUSES)).withColumn("_feed", F.lit(1))
    cols = ["order_ts", "status", "customer_name", "phone", "sku", "unit_price", "quantity", "order_total", "payment_method"]
    both = recent.unionByName(open_)
    kept = both.groupBy("order_id", "item_name").agg(
        F.min(F.struct("_feed", "item_pos", *cols)).alias("_r")
    )
    return kept.select(
        "order_id", F.col("_r.item_pos").alias("item_pos"), F.col("_r.order_ts").alias("order_ts"),
        F.col("_r.status").alias("status"), F.col("_r.customer_name").alias("customer_name"),
        F.col("_r.phone").alias("phone"), "item_name", F.col("_r.sku").alias("sku"),
        F.col("_r.unit_price").alias("unit_price"), F.col("_r.quantity").alias("quantity"),
        F.col("_r.order_total").alias("order_total"), F.col("_r.payment_method").alias("payment_method"),
        F.when(F.col("_r._feed") == 0, F.lit("recent")).otherwise(F.lit("open")).alias("feed"),
    )


def flag_shifts(feed: DataFrame, bounds: DataFrame) -> DataFrame:
    """The live lines with active / previous / backlog flags (they may overlap).

    ``bounds`` is the one shift_bounds row of the day; its values enter as
    scalar subqueries.
    """
    j = feed.withColumns(
        {c: bounds.select(c).scalar() for c in ["cutoff", "shift_start", "previous_start"]}
    )
    ts, st = F.col("order_ts"), F.col("status")
    cut15 = F.col("cutoff") + F.expr("INTERVAL '15' MINUTE")
    cut30 = F.col("cutoff") + F.expr("INTERVAL '30' MINUTE")
    active = (
        (st.isin("completed", "shipped", "pending") & (ts >= F.col("shift_start")) & (ts <= cut30))
        | ((st == "processing") & (ts <= cut15))
        | (st == "confirmed")
    )
    previous = st.isin("completed", "shipped") & (ts >= F.col("previous_start")) & (ts < F.col("shift_start"))
    backlog = st.isin("on-hold", "pending") | ((st == "processing") & (ts > cut15))
    return j.select(
        *feed.columns,
        F.coalesce(active, F.lit(False)).alias("active"),
        F.coalesce(previous, F.lit(False)).alias("previous"),
        F.coalesce(backlog, F.lit(False)).alias("backlog"),
    )


def shift_partitions(feed: DataFrame, bounds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each live line's shift flags and the view to open at ``as_of``."""
    view = F.when(F.hour(ntz(as_of)) < 6, F.lit("Backlog")).otherwise(F.lit("Today"))
    return flag_shifts(feed, bounds).select(
        "order_id", "item_pos", "status", "order_ts", "active", "previous", "backlog", view.alias("default_view")
    )


def compare_shifts(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the active shift sells against the previous one: (by category, KPIs).

    ``flagged`` are the lines of ``flag_shifts``.  A group sold in one of the
    shifts only counts 0 in the other.
    """
    shift = F.when(F.col("active"), F.lit("current")).when(F.col("previous"), F.lit("previous"))
    lines = conform_store_lines(flagged.withColumn("_period", shift).where(F.col("_period").isNotNull()))
    sold = standardize_sales(lines, keep=["_period"])
    of = lambda period, c, dtype: F.coalesce(F.sum(F.when(F.col("_period") == period, F.col(c))), F.lit(0)).cast(dtype)
    by_category = sold.groupBy("category", "sub_category").agg(
        of("current", "quantity", "decimal(22,3)").alias("quantity"), of("current", "amount", "decimal(28,4)").alias("amount"),
        of("previous", "quantity", "decimal(22,3)").alias("prev_quantity"), of("previous", "amount", "decimal(28,4)").alias("prev_amount"),
    )
    return by_category, compare_periods(sold)


def conform_store_lines(lines: DataFrame) -> DataFrame:
    """Polled order lines in the form of landed export lines.

    Text is trimmed and null where empty, the status is in lower case and a
    missing number is 0.  Columns that the lines lack are null.
    """
    text = ["status", "customer_name", "phone", "address", "city", "state", "item_name", "sku", "payment_method", "trx_id"]
    there = set(lines.columns)
    cleaned = {c: clean_text(c) if c in there else F.lit(None).cast("string") for c in text}
    numbers = {c: F.coalesce(F.col(c), F.lit(0).cast(t)) for c, t in
               [("unit_price", "decimal(18,4)"), ("quantity", "decimal(12,3)"), ("order_total", "decimal(18,4)")]}
    return lines.withColumns(cleaned | numbers | {"status": F.lower(cleaned["status"]), "line_seq": F.lit(None).cast("bigint")})


def status_flow(docs: DataFrame) -> DataFrame:
    """How long orders stay in each status and which status follows.

    Consecutive polls of an order with one status are one stay, which lasts
    until the first poll of the next.  An order's last stay has no next status
    and no duration.  Stays are counted per duration first, so that the median
    needs no group's values in memory.
    """
    polls = docs.select("id", "polled_at", "status").distinct()
    by_time = Window.partitionBy("id").orderBy("polled_at", "status")
    before = F.lag(F.struct("status")).over(by_time)
    stays = polls.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.status").eqNullSafe(F.col("status")))
    lasted = F.unix_micros(F.lead("polled_at").over(by_time)) - F.unix_micros("polled_at")
    stays = stays.select("id", "status", F.lead("status").over(by_time).alias("next_status"), lasted.alias("micros"))
    pair = ["status", "next_status"]
    per_order = stays.groupBy(*pair, "id", "micros").agg(F.count(F.lit(1)).alias("n"))
    totals = per_order.groupBy(*pair).agg(F.sum("n").alias("stays"), F.count_distinct("id").alias("orders"), F.max("micros").alias("longest"))
    lengths = per_order.groupBy(*pair, "micros").agg(F.sum("n").alias("n"))
    upto = lengths.withColumn("_upto", F.sum("n").over(Window.partitionBy(*pair).orderBy("micros").rowsBetween(Window.unboundedPreceding, 0)))
    known = totals.select(*[F.col(c).alias("_" + c) for c in pair], "stays", "orders", "longest")
    same = F.col("status").eqNullSafe(F.col("_status")) & F.col("next_status").eqNullSafe(F.col("_next_status"))
    middle = lambda place: F.min(F.when(F.col("_upto") >= place, F.col("micros")))
    return upto.join(known, same).groupBy(*pair, "stays", "orders", "longest").agg(
        ((middle(F.ceil(F.col("stays") / 2)) + middle(F.floor(F.col("stays") / 2) + 1)) / 2 / MICROS_PER_HOUR).alias("median_hours")
    ).select(*pair, "stays", "orders", "median_hours", (F.col("longest") / MICROS_PER_HOUR).alias("longest_hours"))


def status_counts(feed: DataFrame) -> DataFrame:
    """Banner numbers: distinct orders, revenue and distinct open orders."""
    agg = feed.agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.count_distinct(F.when(F.col("status").isin(BANNER_OPEN_STATUSES), F.col("order_id"))).alias("open_orders"),
    )
    return agg.select(
        "orders",
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(31,7)").alias("revenue"),
        "open_orders",
    )


def backlog_age(feed: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How long the oldest backlog order has waited; alert from 12 hours."""
    now = ntz(as_of)
    cutoff = at_time(F.to_date(now), 17, 30)
    is_backlog = F.col("status").isin("on-hold", "pending") | (
        (F.col("status") == "processing") & (F.col("order_ts") > cutoff + F.expr("INTERVAL '15' MINUTE"))
    )
    oldest = feed.agg(F.min(F.when(is_backlog, F.col("order_ts"))).alias("oldest_ts"))
    age = F.timestamp_diff("SECOND", F.col("oldest_ts"), now)
    return oldest.select(
        "oldest_ts",
        age.alias("age_seconds"),
        (age / 3600).cast("bigint").alias("hours"),
        ((age % 3600) / 60).cast("bigint").alias("minutes"),
        F.coalesce((age / 3600).cast("bigint") >= BACKLOG_ALERT_HOURS, F.lit(False)).alias("alert"),
    )
