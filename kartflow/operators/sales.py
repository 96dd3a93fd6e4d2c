"""Sales lines and the sales dashboard's reports.

``standardize_sales`` turns canonical order lines into sales lines; every
report below is a DataFrame -> DataFrame function over those lines.  Row-wise
work (classification, splitting names) is plain Column expressions, so it
fuses into the scan's generated code with no shuffle; reports shuffle only
their (partially aggregated) group keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kartflow.functions.taxonomy import classify_category, classify_subcategory
from kartflow.functions.text import split_product_name
from kartflow.functions.times import ntz
from kartflow.operators.common import global_row_number

UNKNOWN_PRODUCT = "Unknown Product"
DROPPED_NAME_PHRASE = "choose any"
DEFAULT_STATUS = "completed"
MISSING_SKU = "N/A"
TOTAL_LABEL = "TOTAL SALES (Summary)"


def standardize_sales(lines: DataFrame, keep=()) -> DataFrame:
    """Canonical order lines -> sales lines.

    Null names become ``Unknown Product``; "choose any" placeholder lines are
    dropped; negative quantity becomes 0 (negative prices stay); a missing SKU
    is ``N/A`` and a missing status ``completed``.  Adds category,
    sub-category, base product, size, identity and amount; columns named in
    ``keep`` come last, unchanged.
    """
    name = F.coalesce(F.col("item_name"), F.lit(UNKNOWN_PRODUCT))
    df = lines.withColumn("item_name", name).where(~F.lower(F.col("item_name")).contains(DROPPED_NAME_PHRASE))
    base, size = split_product_name(F.col("item_name"))
    df = df.withColumns(
        {
            "quantity": F.greatest(F.col("quantity"), F.lit(0).cast("decimal(12,3)")),
            "sku": F.coalesce(F.col("sku"), F.lit(MISSING_SKU)),
            "status": F.coalesce(F.col("status"), F.lit(DEFAULT_STATUS)),
            "category": classify_category(F.col("item_name")),
            "base_product": base,
            "size": size,
        }
    )
    df = df.withColumns(
        {
            "sub_category": classify_subcategory(F.col("item_name"), F.col("category")),
            "identity": F.concat(F.col("base_product"), F.lit(" ["), F.col("sku"), F.lit("]")),
            "amount": F.round(F.col("unit_price") * F.col("quantity"), 4).try_cast("decimal(18,4)"),
        }
    )
    return df.select(
        "line_seq", "order_id", "order_ts", "status", "customer_name", "phone", "address", "city",
        "state", "item_name", "sku", "unit_price", "quantity", "order_total", "payment_method",
        "trx_id", "category", "sub_category", "base_product", "size", "identity", "amount", *keep,
    )


def _sums():
    return [F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")]


def category_summary(sales: DataFrame) -> DataFrame:
    return sales.groupBy("category", "sub_category").agg(*_sums())


def _share(part, whole):
    return F.when(whole > 0, F.round(F.lit(100) * part / whole, 2).cast("double"))


def with_shares(groups: DataFrame, revenue_name: str, quantity_name: str) -> DataFrame:
    """Add each group's percentage of total amount and quantity.

    The totals are a window over the (small) grouped result, not the lines.
    """
    whole = Window.partitionBy()
    return groups.withColumns(
        {
            revenue_name: _share(F.col("amount"), F.sum("amount").over(whole)),
            quantity_name: _share(F.col("quantity"), F.sum("quantity").over(whole)),
        }
    )


def category_shares(sales: DataFrame) -> DataFrame:
    groups = sales.groupBy("category").agg(*_sums())
    return with_shares(groups, "revenue_pct", "quantity_pct")


def category_summary_with_shares(sales: DataFrame) -> DataFrame:
    return with_shares(category_summary(sales), "revenue_share", "quantity_share")


def price_drilldown(sales: DataFrame) -> DataFrame:
    return sales.groupBy("category", "sub_category", "unit_price").agg(*_sums())


def product_ranking(sales: DataFrame) -> DataFrame:
    """Products (item name, SKU) by revenue; category of their first line."""
    groups = sales.groupBy("item_name", "sku").agg(
        *_sums(),
        F.min_by(F.struct("category", "sub_category"), F.col("line_seq")).alias("_first"),
    )
    ranked = global_row_number(
        groups, [F.col("amount").desc(), F.col("item_name").asc(), F.col("sku").asc()], "rank"
    )
    return ranked.select(
        "rank", "item_name", "sku", F.col("_first.category").alias("category"),
        F.col("_first.sub_category").alias("sub_category"), "quantity", "amount",
    )


def _per_order(sales: DataFrame) -> DataFrame:
    """One row per (order_id, phone) with both set; null-key lines drop out."""
    return (
        sales.where(F.col("order_id").isNotNull() & F.col("phone").isNotNull())
        .groupBy("order_id", "phone")
        .agg(
            F.sum("quantity").alias("qty"),
            F.sum("amount").alias("value"),
            F.count("item_name").alias("lines"),
        )
    )


def basket_metrics(sales: DataFrame) -> DataFrame:
    """Mean basket quantity and value, order count and attachment rate.

    Attachment counts orders with more than one line (not distinct product).
    """
    orders = _per_order(sales)
    return orders.agg(
        F.coalesce(F.avg("qty").cast("double"), F.lit(0.0)).alias("avg_basket_qty"),
        F.coalesce(F.avg("value").cast("double"), F.lit(0.0)).alias("avg_basket_value"),
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.count_if(F.col("lines") > 1), F.count(F.lit(1))), F.lit(0.0)).alias(
            "attachment_rate"
        ),
    )


def _order_level(sales: DataFrame, extra_keys=()) -> DataFrame:
    """Per-order sums over every line; lines without order id or phone form
    their own groups flagged ``keyed = false`` (they count in totals only)."""
    keyed = F.col("order_id").isNotNull() & F.col("phone").isNotNull()
    return sales.groupBy(*extra_keys, "order_id", "phone").agg(
        F.sum("quantity").alias("qty"),
        F.sum("amount").alias("value"),
        F.first(keyed).alias("keyed"),
    )


def _kpis_from_orders(orders: DataFrame, keys=()):
    return orders.groupBy(*keys).agg(
        F.coalesce(F.sum("qty"), F.lit(0).cast("decimal(22,3)")).alias("items"),
        F.coalesce(F.sum("value"), F.lit(0).cast("decimal(28,4)")).alias("revenue"),
        F.count_if(F.col("keyed")).alias("orders"),
        F.coalesce(F.avg(F.when(F.col("keyed"), F.col("value"))).cast("double"), F.lit(0.0)).alias(
            "avg_basket_value"
        ),
    )


def core_kpis(sales: DataFrame) -> DataFrame:
    """Items, revenue (all lines), orders and average basket value (keyed orders).

    One aggregation chain: lines -> orders -> one row; no join.
    """
    kpis = _kpis_from_orders(_order_level(sales))
    return kpis.select(
        F.col("items").cast("decimal(22,3)").alias("items"),
        F.col("revenue").cast("decimal(28,4)").alias("revenue"),
        "orders",
        "avg_basket_value",
    )


DEFAULT_AS_OF = dt.datetime(2026, 5, 1, 0, 0, 0)


def metric_snapshot(sales: DataFrame, as_of=DEFAULT_AS_OF, group_keys=()) -> DataFrame:
    """A timestamped metrics record: totals, basket numbers and per-category maps.

    Per-order rows and per-category rows are stacked and folded by one
    aggregate (categories are few; orders are only counted and averaged).
    With ``group_keys`` the same record is produced per key (e.g. month).
    """
    keys = list(group_keys)
    orders = _order_level(sales, keys).select(
        *keys, F.lit("order").alias("_kind"), "qty", "value", "keyed", F.lit(None).cast("string").alias("category")
    )
    cats = sales.groupBy(*keys, "category").agg(F.sum("quantity").alias("qty"), F.sum("amount").alias("value"))
    cats = cats.select(*keys, F.lit("cat").alias("_kind"), "qty", "value", F.lit(False).alias("keyed"), "category")
    rows = orders.unionByName(cats)
    is_order = F.col("_kind") == "order"
    is_cat = F.col("_kind") == "cat"
    agg = rows.groupBy(*keys).agg(
        F.sum(F.when(is_order, F.col("qty"))).alias("_qty"),
        F.sum(F.when(is_order, F.col("value"))).alias("_rev"),
        F.count_if(is_order & F.col("keyed")).alias("total_orders"),
        F.avg(F.when(is_order & F.col("keyed"), F.col("value"))).alias("_abv"),
        F.collect_list(
            F.when(is_cat, F.struct(F.col("category"), F.col("qty").cast("bigint").alias("v")))
        ).alias("_qmap"),
        F.collect_list(
            F.when(is_cat, F.struct(F.col("category"), F.round(F.col("value"), 2).cast("decimal(28,2)").alias("v")))
        ).alias("_rmap"),
    )
    return agg.select(
        *keys,
        ntz(as_of).alias("as_of"),
        F.coalesce(F.col("_qty").cast("bigint"), F.lit(0).cast("bigint")).alias("total_quantity"),
        F.coalesce(F.col("_rev").cast("decimal(28,4)"), F.lit(0).cast("decimal(28,4)")).alias("total_revenue"),
        "total_orders",
        F.coalesce(F.round(F.col("_abv"), 2).cast("double"), F.lit(0.0)).alias("avg_basket_value"),
        F.map_from_entries(F.col("_qmap")).alias("quantity_by_category"),
        F.map_from_entries(F.col("_rmap")).alias("revenue_by_category"),
    )


KPI_NAMES = ["items", "revenue", "orders", "avg_basket_value"]


def tag_period(sales: DataFrame, periods: dict, ts_col: str = "order_ts") -> DataFrame:
    """Tag each line with the name of the half-open period holding its time."""
    tag = F.lit(None).cast("string")
    for name, (start, end) in reversed(list(periods.items())):
        inside = (F.col(ts_col) >= ntz(start)) & (F.col(ts_col) < ntz(end))
        tag = F.when(inside, F.lit(name)).otherwise(tag)
    return sales.withColumn("_period", tag).where(F.col("_period").isNotNull())


CURRENT_PERIOD = (dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 1))
PREVIOUS_PERIOD = (dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1))


def period_deltas(sales: DataFrame, current=CURRENT_PERIOD, previous=PREVIOUS_PERIOD) -> DataFrame:
    """The four core KPIs of the current and previous period and their change.

    ``previous`` and ``delta`` are null when the previous period has no line.
    """
    return compare_periods(tag_period(sales, {"current": current, "previous": previous}))


def compare_periods(tagged: DataFrame) -> DataFrame:
    """The KPIs of the lines whose ``_period`` is ``current`` and ``previous``, and their change."""
    per = _kpis_from_orders(_order_level(tagged, ["_period"]), ["_period"])
    long = per.select(
        "_period",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("v")) for k in KPI_NAMES])
        ).alias("_kv"),
    ).select("_period", "_kv.kpi", "_kv.v")
    # The four KPI names always appear, even when neither period has a line.
    names = tagged.sparkSession.range(len(KPI_NAMES)).select(
        F.element_at(F.array(*[F.lit(k) for k in KPI_NAMES]), (F.col("id") + 1).cast("int")).alias("kpi"),
        F.col("id").alias("_order"),
    )
    wide = long.groupBy("kpi").agg(
        F.max(F.when(F.col("_period") == "current", F.col("v"))).alias("current"),
        F.max(F.when(F.col("_period") == "previous", F.col("v"))).alias("previous"),
    )
    out = F.broadcast(names).join(wide, "kpi", "left")
    return out.select(
        "kpi",
        F.coalesce(F.col("current"), F.lit(0.0)).alias("current"),
        F.col("previous"),
        (F.coalesce(F.col("current"), F.lit(0.0)) - F.col("previous")).alias("delta"),
    )


def daily_trend(sales: DataFrame) -> DataFrame:
    day = sales.where(F.col("order_ts").isNotNull()).withColumn("day", F.to_date("order_ts"))
    agg = day.groupBy("day").agg(
        F.sum("amount").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count_distinct("order_id").alias("orders"),
    )
    return agg.withColumn(
        "revenue_per_order",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders")).otherwise(F.lit(0.0)),
    )


def summary_with_total(sales: DataFrame) -> DataFrame:
    """Category totals by quantity, then a grand-total row (a rollup)."""
    rolled = sales.rollup("category").agg(*_sums(), F.grouping("category").alias("_g"))
    labelled = rolled.withColumn(
        "category", F.when(F.col("_g") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("category"))
    )
    order = [F.col("_g").asc(), F.col("quantity").desc(), F.col("category").asc()]
    ranked = labelled.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", "category", "quantity", "amount")


def business_insights(sales: DataFrame) -> DataFrame:
    """Row volume, amount per row, cancellation share and the top district.

    The district count is a grouped aggregate, then a max over the (few)
    districts, so one busy district never lands in a single task.
    """
    totals = sales.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").alias("_amount"),
        F.count_if(F.lower(F.col("status")).contains("cancel")).alias("_cancel"),
    )
    district = (
        sales.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("state").alias("state"))).alias("_top"))
    )
    stacked = totals.select(
        "row_count", "_amount", "_cancel", F.lit(None).cast("string").alias("top_district")
    ).unionByName(
        district.select(
            F.lit(None).cast("bigint").alias("row_count"),
            F.lit(None).cast("decimal(28,4)").alias("_amount"),
            F.lit(None).cast("bigint").alias("_cancel"),
            F.col("_top.state").alias("top_district"),
        )
    )
    one = stacked.agg(
        F.max("row_count").alias("row_count"),
        F.max("_amount").alias("_amount"),
        F.max("_cancel").alias("_cancel"),
        F.max("top_district").alias("top_district"),
    )
    rows = F.col("row_count")
    pct = F.when(rows > 0, F.lit(100.0) * F.col("_cancel") / rows)
    return one.select(
        F.coalesce(rows, F.lit(0).cast("bigint")).alias("row_count"),
        F.when(rows > 0, F.col("_amount").cast("double") / rows).alias("amount_per_row"),
        pct.alias("cancel_pct"),
        (pct > 15).alias("cancel_warning"),
        "top_district",
    )


def timeframe_label(sales: DataFrame) -> DataFrame:
    """``March_2026`` when all times share a month, else ``05Mar_to_02Apr_26``."""
    b = sales.agg(F.min("order_ts").alias("lo"), F.max("order_ts").alias("hi"))
    same_month = F.date_trunc("month", "lo") == F.date_trunc("month", "hi")
    label = (
        F.when(F.col("lo").isNull(), F.lit(""))
        .when(same_month, F.concat(F.date_format("lo", "MMMM"), F.lit("_"), F.date_format("lo", "yyyy")))
        .otherwise(
            F.concat(
                F.date_format("lo", "ddMMM"), F.lit("_to_"), F.date_format("hi", "ddMMM"), F.lit("_"),
                F.date_format("hi", "yy"),
            )
        )
    )
    return b.select(label.alias("label"))


def facet_options(sales: DataFrame) -> DataFrame:
    """Sorted filter choices: categories, sub-categories (under their category),
    identities and sizes.

    One pass over the lines yields all four.  The choices are numbered across
    tasks and then from 1 in each list, so a long list is no single task's work.
    """
    own_sub = ~F.col("sub_category").isin("All", "N/A") & (F.col("sub_category") != F.col("category"))
    choice = lambda facet, value, parent=F.lit(None): F.struct(
        F.lit(facet).alias("facet"), parent.cast("string").alias("parent"), value.alias("value"))
    choices = F.array(
        choice("category", F.col("category")), choice("sub_category", F.when(own_sub, F.col("sub_category")), F.col("category")),
        choice("identity", F.col("identity")), choice("size", F.col("size")))
    options = sales.select(F.inline(choices)).where(F.col("value").isNotNull()).distinct()
    ranked = global_row_number(options, [F.col("facet"), F.col("parent"), F.col("value").cast("binary")], "position")
    lists = ranked.groupBy("facet", "parent").agg(F.min("position").alias("first")).withColumnsRenamed({"facet": "list_facet", "parent": "list_parent"})
    same_list = (F.col("facet") == F.col("list_facet")) & F.col("parent").eqNullSafe(F.col("list_parent"))
    return ranked.join(lists, same_list).select("facet", "parent", "value", (F.col("position") - F.col("first") + 1).alias("position"))


def top_products(ranking: DataFrame, k: int = 10, direction: str = "top") -> DataFrame:
    """The ``k`` best (``top``) or weakest (``bottom``) products of a ranking."""
    if direction not in ("top", "bottom"):
        raise ValueError("direction must be 'top' or 'bottom'")
    order = F.col("rank").asc() if direction == "top" else F.col("rank").desc()
    picked = ranking.orderBy(order).limit(k)
    w = Window.orderBy(order)
    return picked.select(
        F.row_number().over(w).cast("int").alias("position"),
        "item_name", "sku", "category", "quantity", "amount",
    )


def product_rank_range(ranking: DataFrame, lo: int = 11, hi: int = 20) -> DataFrame:
    return ranking.where(F.col("rank").between(lo, hi)).select(
        "rank", "item_name", "sku", "category", "quantity", "amount"
    )


def product_velocity(sales: DataFrame, current=CURRENT_PERIOD, previous=PREVIOUS_PERIOD) -> DataFrame:
    """Up or down against the previous period's best-selling row for the SKU."""
    tagged = tag_period(sales, {"current": current, "previous": previous})
    cur = product_ranking(tagged.where(F.col("_period") == "current"))
    prev = product_ranking(tagged.where(F.col("_period") == "previous"))
    best_prev = prev.groupBy("sku").agg(
        F.min_by(F.col("quantity"), F.struct((-F.col("amount")).alias("a"), F.col("rank").alias("r"))).alias(
            "prev_quantity"
        )
    )
    out = cur.join(best_prev, "sku", "left")
    velocity = (
        F.when(F.col("quantity") > F.col("prev_quantity"), F.lit("up"))
        .when(F.col("quantity") < F.col("prev_quantity"), F.lit("down"))
    )
    return out.select("item_name", "sku", "quantity", "prev_quantity", velocity.alias("velocity"))
