"""Market-basket mining: product pairs bought together and their rules.

A basket is the set of distinct base products of one order.  Lines are first
reduced to distinct (order, product) rows (partially aggregated before the
shuffle), so a basket's size is bounded by the catalog, not by how many
lines an order has.  Those rows are joined to themselves on the order, so a
very large basket can be split over tasks, and the pairs are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartflow.operators.sales import basket_metrics


def basket_items(sales: DataFrame, product_col: str = "base_product") -> DataFrame:
    """``order_id, product`` of every order with more than one line, each product once."""
    items = sales.where(F.col("order_id").isNotNull()).groupBy("order_id", F.col(product_col).alias("product")).agg(
        F.count(F.lit(1)).alias("lines"))
    in_order = F.sum("lines").over(Window.partitionBy("order_id"))
    return items.withColumn("lines", in_order).where("lines > 1").select("order_id", "product")


def _pair_counts(items: DataFrame) -> DataFrame:
    pairs = items.toDF("order_id", "product_a").join(items.toDF("order_id", "product_b"), "order_id").where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("frequency"))


def product_pairs(sales: DataFrame, product_col: str = "base_product") -> DataFrame:
    """How many multi-line orders hold each pair of distinct products.

    Products are compared and ordered as binary strings; ``product_a`` sorts
    first.  Repeats of a product inside one order count once.
    """
    return _pair_counts(basket_items(sales, product_col))


def association_rules(sales: DataFrame, product_col: str = "base_product") -> DataFrame:
    """Support, confidence both ways and lift for every pair bought together.

    With pair count f, N keyed orders (as in basket metrics), M multi-line
    orders and fA, fB the multi-line orders holding each product:
    support = 100 f / N, confidence = 100 f / fA (and / fB),
    lift = (f / M) / max((fA / M) (fB / M), 0.001); two decimals each.
    """
    multi = basket_items(sales, product_col)
    pairs = _pair_counts(multi)
    items = multi.where(F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    # The two totals are scalar subqueries: computed once, no join.
    n_all = basket_metrics(sales).select("total_orders").scalar()
    m = multi.agg(F.count_distinct("order_id")).scalar()
    a = items.select(F.col("product").alias("product_a"), F.col("n").alias("fA"))
    b = items.select(F.col("product").alias("product_b"), F.col("n").alias("fB"))
    joined = pairs.join(a, "product_a").join(b, "product_b")
    f = F.col("frequency")
    fa, fb = F.col("fA"), F.col("fB")
    lift = (f / m) / F.greatest((fa / m) * (fb / m), F.lit(0.001))
    return joined.select(
        "product_a", "product_b", "frequency",
        F.round(F.try_divide(F.lit(100.0) * f, n_all), 2).alias("support"),
        F.round(F.lit(100.0) * f / fa, 2).alias("confidence_ab"),
        F.round(F.lit(100.0) * f / fb, 2).alias("confidence_ba"),
        F.round(lift, 2).alias("lift"),
    )
