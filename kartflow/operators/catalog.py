"""Catalog stock table and the stock-analytics reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartflow.functions.taxonomy import STORAGE_RULEBOOK, classify_by_rulebook, classify_category, classify_subcategory
from kartflow.functions.text import first_number, normalize_sku, split_product_name, trim_ws
from kartflow.operators.sales import MISSING_SKU

LOW_STOCK_UNITS = 10
RISK_FACTOR = 1.5


def _capitalized(c) -> F.Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def _price(c) -> F.Column:
    return F.coalesce(trim_ws(c).try_cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)"))


def _stock(manage, qty) -> F.Column:
    return F.when(manage, F.coalesce(qty, F.lit(0))).otherwise(F.lit(0)).cast("double")


def _blank(c) -> F.Column:
    return F.coalesce(trim_ws(c), F.lit("")) == ""


def build_stock_table(products: DataFrame, variations: DataFrame) -> DataFrame:
    """One classified stock row per sellable item.

    Variable products expand to their published variations (named
    ``parent - first option``) and give no row themselves; every other
    product gives one row.  Blank SKUs become ``P{id}`` or ``P{id}-V{vid}``;
    unmanaged stock counts 0.
    """
    parents = products.where(F.col("type") == "variable").select(
        F.col("id").alias("parent_id"), F.col("name").alias("parent_name")
    )
    var_rows = variations.where(F.col("status") == "publish").join(parents, "parent_id")
    option = F.get(F.col("attributes"), 0)["option"]
    var_out = var_rows.select(
        F.col("id").alias("item_id"),
        F.col("parent_id").alias("product_id"),
        classify_category(F.col("parent_name")).alias("category"),
        F.concat(F.col("parent_name"), F.lit(" - "), F.coalesce(option, F.lit("N/A"))).alias("product"),
        option.alias("size"),
        F.when(_blank(F.col("sku")), F.format_string("P%d-V%d", F.col("parent_id"), F.col("id")))
        .otherwise(F.col("sku")).alias("sku"),
        _stock(F.col("manage_stock"), F.col("stock_quantity")).alias("stock"),
        _price(F.col("price")).alias("price"),
        _capitalized(F.col("stock_status")).alias("status"),
    )
    simple_out = products.where(F.col("type") != "variable").select(
        F.col("id").alias("item_id"),
        F.col("id").alias("product_id"),
        classify_category(F.col("name")).alias("category"),
        F.col("name").alias("product"),
        F.lit(None).cast("string").alias("size"),
        F.when(_blank(F.col("sku")), F.format_string("P%d", F.col("id"))).otherwise(F.col("sku")).alias("sku"),
        _stock(F.col("manage_stock"), F.col("stock_quantity")).alias("stock"),
        _price(F.col("price")).alias("price"),
        _capitalized(F.col("stock_status")).alias("status"),
    )
    return simple_out.unionByName(var_out)


def relevant_products(products: DataFrame, wanted_skus: DataFrame, wanted_titles: DataFrame) -> DataFrame:
    """Catalog products worth fetching stock for.

    Non-variable products always pass.  A variable product passes when its
    SKU equals a wanted SKU or is a prefix of one, or its name is a wanted
    title (trimmed, case-insensitive).  With no wanted value at all, every
    product passes.  Prefix matching is an equi-join: each wanted SKU is
    exploded into its prefixes.
    """
    skus = wanted_skus.select(_norm(F.col(wanted_skus.columns[0])).alias("w")).where(F.col("w").isNotNull() & (F.col("w") != "")).distinct()
    titles = wanted_titles.select(_norm(F.col(wanted_titles.columns[0])).alias("t")).where(F.col("t").isNotNull() & (F.col("t") != "")).distinct()
    prefixes = skus.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length("w")), lambda n: F.substring(F.col("w"), 1, n))).alias("k")
    ).distinct()
    base = products.select("id", "name", "type", "sku")
    variable = base.where(F.col("type") == "variable")
    by_sku = variable.join(prefixes, _norm(F.col("sku")) == F.col("k"), "left_semi")
    by_title = variable.join(titles, _norm(F.col("name")) == F.col("t"), "left_semi")
    wanted_count = (
        skus.select(F.lit(1).alias("x")).unionByName(titles.select(F.lit(1).alias("x"))).agg(F.count(F.lit(1))).scalar()
    )
    no_wish = variable.where(wanted_count == 0)
    others = base.where(F.col("type").isNull() | (F.col("type") != "variable"))
    return others.unionByName(by_sku).unionByName(by_title).unionByName(no_wish).distinct()


def _norm(c) -> F.Column:
    return F.lower(trim_ws(c))


def enrich_stock(stock: DataFrame) -> DataFrame:
    base, split_size = split_product_name(F.col("product"))
    return stock.select(
        "item_id", "category",
        classify_subcategory(F.col("product"), F.col("category")).alias("sub_category"),
        "product",
        base.alias("base_product"),
        F.coalesce(F.col("size"), split_size).alias("size"),
        F.concat(base, F.lit(" ["), F.col("sku"), F.lit("]")).alias("identity"),
        "sku", "stock", "price",
    )


def stock_kpis(stock: DataFrame) -> DataFrame:
    agg = stock.agg(
        F.sum("stock").alias("units"),
        F.count_if(F.col("stock") < LOW_STOCK_UNITS).alias("low_stock_rows"),
        F.sum(F.col("stock") * F.col("price").cast("double")).alias("stock_value"),
        F.count_distinct("sku").alias("sku_count"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        F.coalesce(F.col("units"), F.lit(0.0)).alias("units"),
        "low_stock_rows",
        F.coalesce(F.col("stock_value"), F.lit(0.0)).alias("stock_value"),
        "sku_count",
        F.when(F.col("_rows") > 0, F.col("units") / F.col("sku_count")).alias("avg_units_per_sku"),
    )


def stock_by_category(stock: DataFrame) -> DataFrame:
    with_sub = stock.withColumn("sub_category", classify_subcategory(F.col("product"), F.col("category")))
    cats = with_sub.groupBy("category").agg(F.sum("stock").alias("units")).select(
        F.lit("category").alias("level"), "category", F.col("category").alias("group_name"), "units"
    )
    subs = with_sub.groupBy("category", "sub_category").agg(F.sum("stock").alias("units")).select(
        F.lit("sub_category").alias("level"), "category", F.col("sub_category").alias("group_name"), "units"
    )
    w = Window.partitionBy("level").orderBy(F.col("units").desc(), F.col("group_name").asc(), F.col("category").asc())
    return cats.unionByName(subs).withColumn("position", F.row_number().over(w).cast("int"))


def search_text(stock: DataFrame, query: str = "slim fit", regex: bool = False) -> DataFrame:
    """Stock rows whose product, SKU or category matches ``query`` (any case)."""
    fields = [F.col("product"), F.col("sku"), F.col("category")]
    if query == "":
        hit = F.lit(True)
    elif regex:
        hit = F.lit(False)
        for f in fields:
            hit = hit | F.coalesce(f.rlike("(?i)" + query), F.lit(False))
    else:
        hit = F.lit(False)
        for f in fields:
            hit = hit | F.coalesce(F.lower(f).contains(query.lower()), F.lit(False))
    return stock.where(hit).select("item_id", "product", "sku", "category", "stock")


def stock_risk(ranking: DataFrame, stock: DataFrame) -> DataFrame:
    """Flag products whose stock is below 1.5 x quantity sold."""
    per_sku = stock.groupBy("sku").agg(F.min_by(F.col("stock"), F.col("item_id")).alias("stock"))
    out = ranking.select("item_name", "sku", "quantity").join(per_sku, "sku", "left")
    at_risk = F.when(F.col("stock").isNotNull(), F.col("stock") < F.lit(RISK_FACTOR) * F.col("quantity").cast("double"))
    return out.select("item_name", "sku", "quantity", "stock", at_risk.alias("at_risk"))


def stock_audit(products: DataFrame, variations: DataFrame, rulebook=None) -> DataFrame:
    """Stock audit over simple products and variations.

    Rows of section ``category``: stock total per rulebook label, every label
    listed (0 when nothing matched).  Rows of section ``unmatched``: stocked
    items that no rule matches.
    """
    rules = STORAGE_RULEBOOK if rulebook is None else rulebook
    stock = build_stock_table(products, variations)
    simple_ids = products.where(F.col("type") == "simple").select(F.col("id").alias("item_id"))
    var_ids = variations.select(F.col("id").alias("item_id"))
    kept = stock.join(simple_ids.unionByName(var_ids), "item_id", "left_semi")
    labelled = kept.withColumn("label", classify_by_rulebook(F.col("product"), rules, default=""))
    spark = stock.sparkSession
    labels = spark.createDataFrame([(i, r.label) for i, r in enumerate(rules)], "rule_no int, label string")
    totals = labelled.where(F.col("label") != "").groupBy("label").agg(F.sum("stock").alias("units"))
    cats = F.broadcast(labels).join(totals, "label", "left").select(
        F.lit("category").alias("section"), "label", F.lit(None).cast("string").alias("product"),
        F.coalesce(F.col("units"), F.lit(0.0)).alias("units"),
    )
    unmatched = labelled.where((F.col("label") == "") & (F.col("stock") > 0)).select(
        F.lit("unmatched").alias("section"), F.lit(None).cast("string").alias("label"), "product",
        F.col("stock").alias("units"),
    )
    return cats.unionByName(unmatched)


def load_stock_snapshot(rows: DataFrame) -> DataFrame:
    """The rows of the latest saved snapshot, with numbers parsed."""
    latest = rows.agg(F.max("taken_at").alias("taken_at"))
    kept = rows.join(F.broadcast(latest), "taken_at")
    base, _ = split_product_name(F.col("product"))
    return kept.select(
        "row_id", "taken_at", "category", "product", base.alias("base_product"), "sku",
        first_number(F.col("stock"), "double").alias("stock"),
        first_number(F.col("price"), "decimal(18,4)").alias("price"),
        "status", "size",
    )


def stock_runout(snapshot: DataFrame, sales: DataFrame, days: int = 30) -> DataFrame:
    """How many days each stocked item lasts at its rate of sale before the snapshot.

    Items are SKUs compared by letters and digits only.  ``days_left`` is 0
    when nothing is in stock, and null when nothing was sold in the ``days``
    before the snapshot was taken.
    """
    stocked = snapshot.withColumn("sku_key", normalize_sku("sku")).where(F.col("sku_key") != "").groupBy("sku_key").agg(
        F.min_by("product", "row_id").alias("product"), F.sum("stock").alias("stock"))
    taken = snapshot.agg(F.max("taken_at").cast("timestamp_ntz")).scalar()
    recent = sales.where((F.col("sku") != MISSING_SKU) & (F.col("order_ts") < taken) & (F.col("order_ts") >= taken - F.make_dt_interval(F.lit(days))))
    sold = recent.groupBy(normalize_sku("sku").alias("sku_key")).agg(F.sum("quantity").alias("sold"))
    left = F.when(F.col("stock") <= 0, F.lit(0.0)).when(F.col("sold") > 0, F.col("stock") * days / F.col("sold").cast("double"))
    return stocked.join(sold, "sku_key", "left").select(
        "sku_key", "product", "stock", F.coalesce("sold", F.lit(0)).cast("decimal(22,3)").alias("sold"), left.alias("days_left"))


def bundle_availability(pairs: DataFrame, snapshot: DataFrame, top: int = 5) -> DataFrame:
    """For the most frequent product pairs: share fully in stock and the
    orphan rate (stocked halves of broken pairs over snapshot products)."""
    top_pairs = pairs.orderBy(F.col("frequency").desc(), "product_a", "product_b").limit(top)
    stock = snapshot.groupBy("base_product").agg(F.sum("stock").alias("s"))
    sa = stock.select(F.col("base_product").alias("product_a"), F.col("s").alias("sa"))
    sb = stock.select(F.col("base_product").alias("product_b"), F.col("s").alias("sb"))
    j = top_pairs.join(sa, "product_a", "left").join(sb, "product_b", "left")
    a_in = F.coalesce(F.col("sa") > 0, F.lit(False))
    b_in = F.coalesce(F.col("sb") > 0, F.lit(False))
    orphan = F.when(a_in & ~b_in, F.col("product_a")).when(b_in & ~a_in, F.col("product_b"))
    products = snapshot.agg(F.count_distinct("base_product")).scalar()
    one = j.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(a_in & b_in).alias("_full"),
        F.count_distinct(orphan).alias("_orphans"),
    ).withColumn("_products", products)
    full_pct = F.when(F.col("pairs") > 0, F.lit(100.0) * F.col("_full") / F.col("pairs")).otherwise(F.lit(0.0))
    return one.select(
        F.col("pairs").cast("int").alias("pairs"),
        full_pct.alias("full_pct"),
        (full_pct < 50).alias("critical"),
        F.when(F.col("_products") > 0, F.lit(100.0) * F.col("_orphans") / F.col("_products")).otherwise(F.lit(0.0)).alias("orphan_pct"),
    )
