"""Sales jobs over a tables folder: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartflow.operators import orders as O
from kartflow.operators import sales as S
from kartflow.sources.tables import read_table
from kartflow.session import cut_lineage, fresh_output
from kartflow.sources.sinks import write_table


def order_lines(spark: SparkSession, tables_dir: str, materialize: bool = False) -> DataFrame:
    """Canonical order lines of the landed exports.

    Lazy by default; with ``materialize`` the lines are checkpointed to the
    shared folder once, for jobs that read them from several branches.
    """
    lines = O.ingest_order_exports(read_table(spark, tables_dir, "order_export_lines"))
    return cut_lineage(lines) if materialize else lines


def sales_lines(spark: SparkSession, tables_dir: str, materialize: bool = False) -> DataFrame:
    """Sales lines (optionally checkpointed once for multi-branch jobs)."""
    lines = S.standardize_sales(order_lines(spark, tables_dir))
    return cut_lineage(lines) if materialize else lines


def ingest_order_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the exports as the canonical order-line table and return it."""
    return write_table(order_lines(spark, tables_dir), spark, "order_lines", out_dir)


def audit_order_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit every landed export file; writes the dropped rows with their reason, and the audit."""
    root = out_dir or fresh_output(spark, "audit_order_exports")
    judged = O.judge_export_rows(read_table(spark, tables_dir, "order_export_lines"))
    write_table(judged.where(F.col("reason").isNotNull()), spark, "quarantine", f"{root}/quarantine")
    return write_table(O.audit_order_exports(judged), spark, "audit", f"{root}/audit")


def standardize_sales(spark, tables_dir):
    return sales_lines(spark, tables_dir)


def classify_category(spark, tables_dir):
    names = order_lines(spark, tables_dir).select("item_name").distinct()
    from kartflow.functions.taxonomy import classify_category as cat

    return names.select("item_name", cat(F.col("item_name")).alias("category"))


def classify_subcategory(spark, tables_dir):
    from kartflow.functions.taxonomy import classify_subcategory as sub

    pairs = sales_lines(spark, tables_dir).select("item_name", "category").distinct()
    return pairs.select("item_name", "category", sub(F.col("item_name"), F.col("category")).alias("sub_category"))


def split_product_names(spark, tables_dir):
    from kartflow.functions.text import split_product_name

    names = order_lines(spark, tables_dir).select("item_name").distinct()
    base, size = split_product_name(F.col("item_name"))
    return names.select("item_name", base.alias("base_product"), size.alias("size"))


def category_summary(spark, tables_dir):
    return S.category_summary(sales_lines(spark, tables_dir))


def category_shares(spark, tables_dir):
    return S.category_shares(sales_lines(spark, tables_dir))


def price_drilldown(spark, tables_dir):
    return S.price_drilldown(sales_lines(spark, tables_dir))


def product_ranking(spark, tables_dir):
    return S.product_ranking(sales_lines(spark, tables_dir))


def basket_metrics(spark, tables_dir):
    return S.basket_metrics(sales_lines(spark, tables_dir))


def core_kpis(spark, tables_dir):
    return S.core_kpis(sales_lines(spark, tables_dir))


def metric_snapshot(spark, tables_dir):
    return S.metric_snapshot(sales_lines(spark, tables_dir, materialize=True))


def period_deltas(spark, tables_dir):
    return S.period_deltas(sales_lines(spark, tables_dir))


def daily_trend(spark, tables_dir):
    return S.daily_trend(sales_lines(spark, tables_dir))


def summary_with_total(spark, tables_dir):
    return S.summary_with_total(sales_lines(spark, tables_dir))


def business_insights(spark, tables_dir):
    return S.business_insights(sales_lines(spark, tables_dir))


def timeframe_label(spark, tables_dir):
    return S.timeframe_label(sales_lines(spark, tables_dir))


def facet_options(spark, tables_dir):
    return S.facet_options(sales_lines(spark, tables_dir))


def top_products(spark, tables_dir):
    return S.top_products(S.product_ranking(sales_lines(spark, tables_dir)))


def product_rank_range(spark, tables_dir):
    return S.product_rank_range(S.product_ranking(sales_lines(spark, tables_dir)))


def product_velocity(spark, tables_dir):
    return S.product_velocity(sales_lines(spark, tables_dir, materialize=True))


def distinct_orders(spark, tables_dir):
    return O.distinct_orders(order_lines(spark, tables_dir))


def filter_order_ids(spark, tables_dir):
    return O.filter_order_ids(order_lines(spark, tables_dir)).select("line_seq", "order_id", "item_name", "quantity")


def latest_shipped_orders(spark, tables_dir):
    return O.latest_shipped_orders(order_lines(spark, tables_dir))


def sales_report(spark: SparkSession, tables_dir: str, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """The sales dashboard's report tables, written side by side.

    The sales lines are computed once and checkpointed, then the category
    summary (returned), price drill-down, product ranking, basket metrics
    and core KPIs are written from them.
    """
    from kartflow.functions.times import ntz
    from kartflow.session import fresh_output

    lines = sales_lines(spark, tables_dir)
    if start is not None:
        lines = lines.where(F.col("order_ts") >= ntz(start))
    if end is not None:
        lines = lines.where(F.col("order_ts") < ntz(end))
    lines = cut_lineage(lines)
    root = out_dir or fresh_output(spark, "sales_report")
    for name, table in [
        ("price_drilldown", S.price_drilldown(lines)),
        ("product_ranking", S.product_ranking(lines)),
        ("basket_metrics", S.basket_metrics(lines)),
        ("core_kpis", S.core_kpis(lines)),
    ]:
        write_table(table, spark, name, f"{root}/{name}")
    return write_table(S.category_summary_with_shares(lines), spark, "category_summary", f"{root}/category_summary")


def product_pairs(spark, tables_dir):
    from kartflow.operators.baskets import product_pairs as pairs

    return pairs(sales_lines(spark, tables_dir))


def association_rules(spark, tables_dir):
    from kartflow.operators.baskets import association_rules as rules

    return rules(sales_lines(spark, tables_dir, materialize=True))


# Reference SQL (DuckDB, tables registered as views under their names) for
# the canonical order lines; the queries below build on it.
ORDER_LINES_SQL = r"""
WITH kept AS (
  SELECT * FROM order_export_lines
  WHERE ((order_number IS NOT NULL)::INT + (order_date IS NOT NULL)::INT + (order_status IS NOT NULL)::INT
       + (customer_name IS NOT NULL)::INT + (phone IS NOT NULL)::INT + (shipping_address IS NOT NULL)::INT
       + (city IS NOT NULL)::INT + (state IS NOT NULL)::INT + (item_name IS NOT NULL)::INT + (sku IS NOT NULL)::INT
       + (item_cost IS NOT NULL)::INT + (quantity IS NOT NULL)::INT + (order_total IS NOT NULL)::INT
       + (payment_method IS NOT NULL)::INT + (trx_id IS NOT NULL)::INT) >= 4
    AND NOT coalesce(regexp_matches(lower(order_number), 'total|summary|analytics|chart|metric'), false)
),
firsts AS (
  SELECT *, min(source_file) OVER (PARTITION BY order_number, order_date, order_status, customer_name, phone,
      shipping_address, city, state, item_name, sku, item_cost, quantity, order_total, payment_method, trx_id) AS first_file
  FROM kept
),
deduped AS (SELECT * FROM firsts WHERE source_file = first_file),
trimmed AS (
  SELECT line_seq, order_number, source_file, item_cost, quantity, order_total,
    regexp_replace(order_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t,
    nullif(regexp_replace(order_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS status,
    nullif(regexp_replace(customer_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS customer_name,
    nullif(regexp_replace(phone, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS phone,
    nullif(regexp_replace(shipping_address, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS address,
    nullif(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS city,
    nullif(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS state,
    nullif(regexp_replace(item_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS item_name,
    nullif(regexp_replace(sku, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS sku,
    nullif(regexp_replace(payment_method, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS payment_method,
    nullif(regexp_replace(trx_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS trx_id
  FROM deduped
)
SELECT
  line_seq,
  TRY_CAST(nullif(regexp_replace(order_number, '[^0-9]', '', 'g'), '') AS BIGINT) AS order_id,
  CASE
    WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
      THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$')
      THEN try_strptime(substr(t, 1, 19), '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_matches(t, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$')
      THEN try_strptime(t, '%d/%m/%Y %H:%M')
  END AS order_ts,
  lower(status) AS status, customer_name, phone, address, city, state, item_name, sku,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(item_cost, ',', ''), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(18,4)), 0) AS unit_price,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(quantity, ',', ''), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(12,3)), 0) AS quantity,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(order_total, ',', ''), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(18,4)), 0) AS order_total,
  payment_method, trx_id, source_file
FROM trimmed
"""

# Reference SQL: order lines whose numeric order id lies in [100100, 100199].
FILTER_ORDER_IDS_SQL = (
    "SELECT line_seq, order_id, item_name, quantity FROM (" + ORDER_LINES_SQL + ") o "
    "WHERE order_id BETWEEN 100100 AND 100199"
)

# Reference SQL: one row per order id with the values of its lowest line_seq row.
DISTINCT_ORDERS_SQL = (
    "SELECT order_id, line_seq, order_ts, status, customer_name, phone, order_total, payment_method FROM ("
    "SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_seq) AS rn FROM (" + ORDER_LINES_SQL + ") o "
    "WHERE order_id IS NOT NULL) WHERE rn = 1"
)

# Reference SQL: every shipped line of the 25 most recent shipped orders.
LATEST_SHIPPED_ORDERS_SQL = (
    "WITH o AS (" + ORDER_LINES_SQL + "), s AS (SELECT * FROM o WHERE status = 'shipped' AND order_id IS NOT NULL), "
    "top AS (SELECT order_id FROM s GROUP BY order_id ORDER BY max(order_ts) DESC NULLS LAST, order_id DESC LIMIT 25) "
    "SELECT line_seq, order_id, order_ts, customer_name, phone, item_name, sku, quantity, order_total "
    "FROM s WHERE order_id IN (SELECT order_id FROM top)"
)


def _reference_sql(name: str) -> str:
    import os

    with open(os.path.join(os.path.dirname(__file__), name), encoding="utf-8") as fh:
        return fh.read()


# Reference SQL: sales lines (classification, split names, amount).
def sales_lines_sql(order_lines_sql: str) -> str:
    return _reference_sql("sales_reference.sql").replace("__ORDER_LINES__", order_lines_sql)


SALES_LINES_SQL = sales_lines_sql(ORDER_LINES_SQL)

# Reference SQL: quantity and amount by category and sub-category.
CATEGORY_SUMMARY_SQL = (
    "SELECT category, sub_category, sum(quantity) AS quantity, sum(amount) AS amount FROM ("
    + SALES_LINES_SQL + ") s GROUP BY category, sub_category"
)

# Reference SQL: quantity and amount by category, sub-category and unit price.
PRICE_DRILLDOWN_SQL = (
    "SELECT category, sub_category, unit_price, sum(quantity) AS quantity, sum(amount) AS amount FROM ("
    + SALES_LINES_SQL + ") s GROUP BY category, sub_category, unit_price"
)

# Reference SQL: revenue, quantity and distinct orders per day.
DAILY_TREND_SQL = (
    "SELECT CAST(order_ts AS DATE) AS day, sum(amount) AS revenue, sum(quantity) AS quantity, "
    "count(DISTINCT order_id) AS orders, CASE WHEN count(DISTINCT order_id) > 0 "
    "THEN sum(amount)::DOUBLE / count(DISTINCT order_id) ELSE 0 END AS revenue_per_order FROM ("
    + SALES_LINES_SQL + ") s WHERE order_ts IS NOT NULL GROUP BY CAST(order_ts AS DATE)"
)

# Reference SQL: average basket size and value, order count, attachment rate.
BASKET_METRICS_SQL = (
    "WITH o AS (SELECT order_id, phone, sum(quantity) AS q, sum(amount) AS v, count(item_name) AS n FROM ("
    + SALES_LINES_SQL + ") s WHERE order_id IS NOT NULL AND phone IS NOT NULL GROUP BY order_id, phone) "
    "SELECT coalesce(avg(q)::DOUBLE, 0) AS avg_basket_qty, coalesce(avg(v)::DOUBLE, 0) AS avg_basket_value, "
    "count(*) AS total_orders, coalesce(100.0 * count(*) FILTER (WHERE n > 1) / nullif(count(*), 0), 0) AS attachment_rate FROM o"
)

# Reference SQL: pairs of distinct base products in multi-line orders.
PRODUCT_PAIRS_SQL = (
    "WITH s AS (SELECT * FROM (" + SALES_LINES_SQL + ") x WHERE order_id IS NOT NULL), "
    "m AS (SELECT order_id FROM s GROUP BY order_id HAVING count(*) > 1), "
    "b AS (SELECT DISTINCT order_id, base_product AS p FROM s WHERE order_id IN (SELECT order_id FROM m)) "
    "SELECT x.p AS product_a, y.p AS product_b, count(*) AS frequency FROM b x JOIN b y "
    "ON x.order_id = y.order_id AND x.p::BLOB < y.p::BLOB GROUP BY x.p, y.p"
)

# Reference SQL: items and revenue over all lines; orders and average basket over keyed orders.
CORE_KPIS_SQL = (
    "WITH s AS (" + SALES_LINES_SQL + "), o AS (SELECT order_id, phone, sum(amount) AS v FROM s "
    "WHERE order_id IS NOT NULL AND phone IS NOT NULL GROUP BY order_id, phone) "
    "SELECT (SELECT coalesce(sum(quantity), 0) FROM s) AS items, (SELECT coalesce(sum(amount), 0) FROM s) AS revenue, "
    "(SELECT count(*) FROM o) AS orders, (SELECT coalesce(avg(v)::DOUBLE, 0) FROM o) AS avg_basket_value"
)

# Reference SQL: category totals by quantity, then the grand-total row.
SUMMARY_WITH_TOTAL_SQL = (
    "WITH s AS (" + SALES_LINES_SQL + "), c AS (SELECT category, sum(quantity) AS quantity, sum(amount) AS amount "
    "FROM s GROUP BY category), r AS (SELECT row_number() OVER (ORDER BY quantity DESC, category) AS position, "
    "category, quantity, amount FROM c) "
    "SELECT position, category, quantity, amount FROM r UNION ALL "
    "SELECT (SELECT count(*) FROM c) + 1, 'TOTAL SALES (Summary)', sum(quantity), sum(amount) FROM s"
)

# Reference SQL: products by revenue with the category of their first line.
PRODUCT_RANKING_SQL = (
    "WITH s AS (" + SALES_LINES_SQL + "), p AS (SELECT item_name, sku, sum(quantity) AS quantity, sum(amount) AS amount, "
    "arg_min(category, line_seq) AS category, arg_min(sub_category, line_seq) AS sub_category FROM s GROUP BY item_name, sku) "
    "SELECT row_number() OVER (ORDER BY amount DESC, item_name, sku)::INT AS rank, item_name, sku, category, sub_category, "
    "quantity, amount FROM p"
)

# Reference SQL: the ten best products by revenue.
TOP_PRODUCTS_SQL = (
    "SELECT rank AS position, item_name, sku, category, quantity, amount FROM (" + PRODUCT_RANKING_SQL + ") r WHERE rank <= 10"
)

# Reference SQL: products ranked 11 to 20.
PRODUCT_RANK_RANGE_SQL = (
    "SELECT rank, item_name, sku, category, quantity, amount FROM (" + PRODUCT_RANKING_SQL + ") r WHERE rank BETWEEN 11 AND 20"
)

# Reference SQL: lines of 2026-04-01 through 2026-04-30.
FILTER_DATE_RANGE_SQL = (
    "SELECT line_seq, order_id, order_ts, item_name, category, quantity, amount FROM (" + SALES_LINES_SQL + ") s "
    "WHERE order_ts >= TIMESTAMP '2026-04-01 00:00:00' AND order_ts < TIMESTAMP '2026-05-01 00:00:00'"
)

# Reference SQL: (Jeans or Drop Shoulder) in sizes M and L.
FILTER_HIERARCHY_SQL = (
    "SELECT line_seq, category, sub_category, identity, size, quantity, amount FROM (" + SALES_LINES_SQL + ") s "
    "WHERE (category IN ('Jeans') OR sub_category IN ('Drop Shoulder')) AND size IN ('M', 'L')"
)

# Reference SQL: a label naming the covered period.
TIMEFRAME_LABEL_SQL = (
    "WITH b AS (SELECT min(order_ts) AS lo, max(order_ts) AS hi FROM (" + SALES_LINES_SQL + ") s) "
    "SELECT CASE WHEN lo IS NULL THEN '' WHEN date_trunc('month', lo) = date_trunc('month', hi) "
    "THEN strftime(lo, '%B') || '_' || strftime(lo, '%Y') "
    "ELSE strftime(lo, '%d%b') || '_to_' || strftime(hi, '%d%b') || '_' || strftime(hi, '%y') END AS label FROM b"
)

# Reference SQL: sorted filter choices per facet.
FACET_OPTIONS_SQL = (
    "WITH s AS (" + SALES_LINES_SQL + "), o AS ("
    "SELECT DISTINCT 'category' AS facet, NULL::VARCHAR AS parent, category AS value FROM s WHERE category IS NOT NULL "
    "UNION SELECT DISTINCT 'sub_category', category, sub_category FROM s WHERE sub_category IS NOT NULL "
    "AND sub_category NOT IN ('All', 'N/A') AND sub_category <> category "
    "UNION SELECT DISTINCT 'identity', NULL, identity FROM s WHERE identity IS NOT NULL "
    "UNION SELECT DISTINCT 'size', NULL, size FROM s WHERE size IS NOT NULL) "
    "SELECT facet, parent, value, row_number() OVER (PARTITION BY facet, parent ORDER BY value::BLOB)::INT AS position FROM o"
)

# Reference SQL: row volume, amount per row, cancellation share and top district.
BUSINESS_INSIGHTS_SQL = (
    "WITH s AS (" + SALES_LINES_SQL + "), t AS (SELECT count(*) AS n, sum(amount) AS a, "
    "count(*) FILTER (WHERE contains(lower(status), 'cancel')) AS c FROM s), "
    "d AS (SELECT state FROM s WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 1) "
    "SELECT n AS row_count, CASE WHEN n > 0 THEN a::DOUBLE / n END AS amount_per_row, "
    "CASE WHEN n > 0 THEN 100.0::DOUBLE * c / n END AS cancel_pct, "
    "CASE WHEN n > 0 THEN 100.0::DOUBLE * c / n > 15 END AS cancel_warning, (SELECT state FROM d) AS top_district FROM t"
)

# Reference SQL: support, confidence both ways and lift for every pair.
ASSOCIATION_RULES_SQL = (
    "WITH s AS (SELECT * FROM (" + SALES_LINES_SQL + ") x WHERE order_id IS NOT NULL), "
    "m AS (SELECT order_id FROM s GROUP BY order_id HAVING count(*) > 1), "
    "b AS (SELECT DISTINCT order_id, base_product AS p FROM s WHERE order_id IN (SELECT order_id FROM m)), "
    "pr AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS f FROM b x JOIN b y "
    "ON x.order_id = y.order_id AND x.p::BLOB < y.p::BLOB GROUP BY x.p, y.p), "
    "it AS (SELECT p, count(*) AS n FROM b GROUP BY p), "
    "tot AS (SELECT (SELECT total_orders FROM (" + BASKET_METRICS_SQL + ") q) AS big_n, (SELECT count(*) FROM m) AS big_m) "
    "SELECT product_a, product_b, f AS frequency, round(100.0::DOUBLE * f / big_n, 2) AS support, "
    "round(100.0::DOUBLE * f / a.n, 2) AS confidence_ab, round(100.0::DOUBLE * f / b2.n, 2) AS confidence_ba, "
    "round((f::DOUBLE / big_m) / greatest((a.n::DOUBLE / big_m) * (b2.n::DOUBLE / big_m), 0.001), 2) AS lift "
    "FROM pr JOIN it a ON a.p = pr.product_a JOIN it b2 ON b2.p = pr.product_b, tot"
)

# Reference SQL: category of every distinct item name (null included).
CLASSIFY_CATEGORY_SQL = _reference_sql("category_reference.sql").replace("__ORDER_LINES__", ORDER_LINES_SQL)

# Reference SQL: sub-category of every distinct (item name, category) of the sales lines.
CLASSIFY_SUBCATEGORY_SQL = "SELECT DISTINCT item_name, category, sub_category FROM (" + SALES_LINES_SQL + ") s"

# Reference SQL: base product and size of every distinct item name.
SPLIT_PRODUCT_NAMES_SQL = (
    "SELECT item_name, "
    "regexp_replace(CASE WHEN strpos(item_name, ' - ') > 0 THEN regexp_extract(item_name, '(?s)^(.*) - ', 1) ELSE item_name END, "
    "'^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS base_product, "
    "CASE WHEN strpos(item_name, ' - ') > 0 THEN regexp_replace(regexp_extract(item_name, '(?s)^.* - (.*)$', 1), "
    "'^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') ELSE 'N/A' END AS size "
    "FROM (SELECT DISTINCT item_name FROM (" + ORDER_LINES_SQL + ") o) d"
)

# Reference SQL: each category's share of revenue and quantity.
CATEGORY_SHARES_SQL = (
    "WITH c AS (SELECT category, sum(quantity) AS quantity, sum(amount) AS amount FROM (" + SALES_LINES_SQL + ") s "
    "GROUP BY category), t AS (SELECT sum(quantity) AS tq, sum(amount) AS ta FROM c) "
    "SELECT category, quantity, amount, "
    "CASE WHEN ta > 0 THEN round(CAST(amount AS DECIMAL(38,10)) * 100 / ta, 2)::DOUBLE END AS revenue_pct, "
    "CASE WHEN tq > 0 THEN round(CAST(quantity AS DECIMAL(38,10)) * 100 / tq, 2)::DOUBLE END AS quantity_pct FROM c, t"
)

# Reference SQL: the four KPIs of April 2026 against March 2026.
PERIOD_DELTAS_SQL = (
    "WITH s AS (SELECT *, CASE WHEN order_ts >= TIMESTAMP '2026-04-01' AND order_ts < TIMESTAMP '2026-05-01' THEN 'current' "
    "WHEN order_ts >= TIMESTAMP '2026-03-01' AND order_ts < TIMESTAMP '2026-04-01' THEN 'previous' END AS period FROM ("
    + SALES_LINES_SQL + ") x), "
    "o AS (SELECT period, order_id, phone, sum(amount) AS v FROM s WHERE period IS NOT NULL AND order_id IS NOT NULL "
    "AND phone IS NOT NULL GROUP BY period, order_id, phone), "
    "k AS (SELECT p.period, (SELECT coalesce(sum(quantity), 0) FROM s WHERE s.period = p.period)::DOUBLE AS items, "
    "(SELECT coalesce(sum(amount), 0) FROM s WHERE s.period = p.period)::DOUBLE AS revenue, "
    "(SELECT count(*) FROM o WHERE o.period = p.period)::DOUBLE AS orders, "
    "(SELECT coalesce(avg(v)::DOUBLE, 0) FROM o WHERE o.period = p.period) AS avg_basket_value, "
    "(SELECT count(*) FROM s WHERE s.period = p.period) AS n FROM (VALUES ('current'), ('previous')) p(period)), "
    "u AS (SELECT period, n, 'items' AS kpi, items AS v FROM k UNION ALL SELECT period, n, 'revenue', revenue FROM k "
    "UNION ALL SELECT period, n, 'orders', orders FROM k UNION ALL SELECT period, n, 'avg_basket_value', avg_basket_value FROM k) "
    "SELECT kpi, max(v) FILTER (WHERE period = 'current') AS current, "
    "max(CASE WHEN n > 0 THEN v END) FILTER (WHERE period = 'previous') AS previous, "
    "max(v) FILTER (WHERE period = 'current') - max(CASE WHEN n > 0 THEN v END) FILTER (WHERE period = 'previous') AS delta "
    "FROM u GROUP BY kpi"
)


def _period_ranking_sql(start: str, end: str) -> str:
    """Product ranking over the sales lines of one half-open period."""
    return (
        "WITH s AS (SELECT * FROM (" + SALES_LINES_SQL + f") x WHERE order_ts >= TIMESTAMP '{start}' "
        f"AND order_ts < TIMESTAMP '{end}'), p AS (SELECT item_name, sku, sum(quantity) AS quantity, "
        "sum(amount) AS amount FROM s GROUP BY item_name, sku) "
        "SELECT row_number() OVER (ORDER BY amount DESC, item_name, sku) AS rank, item_name, sku, quantity, amount FROM p"
    )


# Reference SQL: April 2026 products against their best March row by SKU.
PRODUCT_VELOCITY_SQL = (
    "WITH c AS (" + _period_ranking_sql("2026-04-01", "2026-05-01") + "), "
    "p AS (" + _period_ranking_sql("2026-03-01", "2026-04-01") + "), "
    "b AS (SELECT sku, arg_min(quantity, (-amount, rank)) AS prev_quantity FROM p GROUP BY sku) "
    "SELECT c.item_name, c.sku, c.quantity, b.prev_quantity, CASE WHEN c.quantity > b.prev_quantity THEN 'up' "
    "WHEN c.quantity < b.prev_quantity THEN 'down' END AS velocity FROM c LEFT JOIN b USING (sku)"
)

# Reference SQL: the metrics record with per-category maps, as of 2026-05-01.
METRIC_SNAPSHOT_SQL = (
    "WITH s AS (" + SALES_LINES_SQL + "), o AS (SELECT order_id, phone, sum(amount) AS v FROM s "
    "WHERE order_id IS NOT NULL AND phone IS NOT NULL GROUP BY order_id, phone), "
    "c AS (SELECT category, sum(quantity) AS q, sum(amount) AS a FROM s GROUP BY category) "
    "SELECT TIMESTAMP '2026-05-01 00:00:00' AS as_of, "
    "CAST(trunc((SELECT coalesce(sum(quantity), 0) FROM s)) AS BIGINT) AS total_quantity, "
    "(SELECT coalesce(sum(amount), 0) FROM s) AS total_revenue, (SELECT count(*) FROM o) AS total_orders, "
    "(SELECT coalesce(round(CAST(sum(v) AS DECIMAL(38,10)) / count(*), 2)::DOUBLE, 0) FROM o) AS avg_basket_value, "
    "(SELECT coalesce(map_from_entries(list((category, CAST(trunc(q) AS BIGINT)))), MAP {}) FROM c) AS quantity_by_category, "
    "(SELECT coalesce(map_from_entries(list((category, round(a, 2)::DECIMAL(28,2)))), MAP {}) FROM c) AS revenue_by_category"
)

# Reference SQL: the sales report's category summary with shares (no date bounds).
SALES_REPORT_SQL = (
    "WITH c AS (SELECT category, sub_category, sum(quantity) AS quantity, sum(amount) AS amount FROM (" + SALES_LINES_SQL + ") s "
    "GROUP BY category, sub_category), t AS (SELECT sum(quantity) AS tq, sum(amount) AS ta FROM c) "
    "SELECT category, sub_category, quantity, amount, "
    "CASE WHEN ta > 0 THEN round(CAST(amount AS DECIMAL(38,10)) * 100 / ta, 2)::DOUBLE END AS revenue_share, "
    "CASE WHEN tq > 0 THEN round(CAST(quantity AS DECIMAL(38,10)) * 100 / tq, 2)::DOUBLE END AS quantity_share FROM c, t"
)

# Reference SQL: lines in Sylhet, or every line when there is none.
FILTER_OR_ALL_SQL = (
    "WITH s AS (" + SALES_LINES_SQL + ") SELECT line_seq, city, item_name, amount FROM s "
    "WHERE city = 'Sylhet' OR NOT EXISTS (SELECT 1 FROM s WHERE city = 'Sylhet')"
)
