"""Customer jobs over a tables folder: ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kartflow.operators import customers as C
from kartflow.operators.deliveries import extract_deliveries
from kartflow.operators.orders import distinct_orders
from kartflow.operators.parcels import PAID_KEYWORDS
from kartflow.plans.deliveries import EXTRACT_DELIVERIES_SQL, documents
from kartflow.plans.live import MERGE_ORDER_FEEDS_SQL, STORE_ORDER_LINES_SQL, merge_order_feeds, store_order_lines
from kartflow.plans.sales import DISTINCT_ORDERS_SQL, ORDER_LINES_SQL, order_lines
from kartflow.sources.sinks import write_table
from kartflow.sources.tables import read_table


def customer_cohorts(spark, tables_dir):
    """Do customers come back?  Cohorts by first month, with later orders per month."""
    return C.customer_cohorts(distinct_orders(order_lines(spark, tables_dir)))


def cod_risk(spark, tables_dir):
    """Parcels that the customers of unpaid live orders accepted and returned, to decide who pays in advance."""
    records = extract_deliveries(documents(spark, tables_dir))
    return C.cod_risk(merge_order_feeds(spark, tables_dir), records, read_table(spark, tables_dir, "delivery_dumps"))


def order_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One history of all order lines, exported or polled, in their newest version; writes the table."""
    return write_table(C.order_history(order_lines(spark, tables_dir), store_order_lines(spark, tables_dir)), spark, "order_history", out_dir)


def _customer_sql(phone: str) -> str:
    digits = f"regexp_replace(coalesce({phone}, ''), '\\P{{Nd}}', '', 'g')"
    return f"CASE WHEN {digits} = '' THEN '' ELSE regexp_replace(regexp_replace({digits}, '^88', ''), '^([^0]|$)', '0\\1') END"


def _trimmed(column: str) -> str:
    return f"nullif(regexp_replace({column}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'), '')"


# Reference SQL (DuckDB): customers per month of first order and month of order.
CUSTOMER_COHORTS_SQL = (
    "WITH o AS (SELECT " + _customer_sql("phone") + " AS c, date_trunc('month', order_ts)::DATE AS month, order_total FROM (" + DISTINCT_ORDERS_SQL + ") d "
    "WHERE order_ts IS NOT NULL), f AS (SELECT c, min(month) AS cohort FROM o WHERE c <> '' GROUP BY c), "
    "n AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort) "
    "SELECT cohort, month, count(DISTINCT c) AS customers, count(*) AS orders, sum(order_total) AS revenue, count(DISTINCT c) / any_value(size) AS retention "
    "FROM o JOIN f USING (c) JOIN n USING (cohort) GROUP BY cohort, month"
)

# Reference SQL (DuckDB): unpaid live orders with their customers' earlier parcels.
COD_RISK_SQL = (
    "WITH o AS (SELECT DISTINCT order_id, status, " + _customer_sql("phone") + " AS customer, greatest(coalesce(order_total, 0), 0) AS to_collect FROM ("
    + MERGE_ORDER_FEEDS_SQL + ") f WHERE status IN ('processing', 'on-hold', 'pending', 'confirmed') AND NOT regexp_matches("
    "lower(coalesce(payment_method, '')), '__PAID__')), "
    "r AS (SELECT e.*, row_number() OVER (PARTITION BY consignment_id ORDER BY pasted_at DESC, doc_id DESC, record_no DESC) AS rn FROM ("
    + EXTRACT_DELIVERIES_SQL + ") e JOIN (SELECT doc_id, pasted_at FROM delivery_dumps) d USING (doc_id)), "
    "s AS (SELECT " + _customer_sql("phone") + " AS customer, lower(trim(split_part(delivery_status, ';', 1))) AS st, charge FROM r WHERE rn = 1), "
    "p AS (SELECT customer, count(*) AS n, count(*) FILTER (WHERE st = 'delivered') AS d, count(*) FILTER (WHERE st IN ('returned', 'paid return')) AS b, "
    "sum(charge) FILTER (WHERE st IN ('returned', 'paid return')) AS c FROM s GROUP BY customer) "
    "SELECT order_id, status, customer, to_collect, CASE WHEN customer <> '' THEN coalesce(n, 0) END AS parcels, "
    "CASE WHEN customer <> '' THEN coalesce(d, 0) END AS delivered, CASE WHEN customer <> '' THEN coalesce(b, 0) END AS returned, "
    "CASE WHEN customer <> '' THEN coalesce(c, 0) END AS return_charges FROM o LEFT JOIN p USING (customer)"
).replace("__PAID__", "|".join(PAID_KEYWORDS))

# Reference SQL (DuckDB): order lines of exports and polls, each order from its newer source.
ORDER_HISTORY_SQL = (
    "WITH e AS (SELECT *, TRY_CAST(regexp_extract(source_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day FROM (" + ORDER_LINES_SQL + ") a), "
    "s AS (SELECT * FROM (" + STORE_ORDER_LINES_SQL + ") b), "
    "x AS (SELECT order_id, max(day) + INTERVAL 1 DAY - INTERVAL 6 HOUR AS known FROM e GROUP BY order_id), "
    "y AS (SELECT order_id, max(epoch_us(polled_at)) AS known FROM s GROUP BY order_id), "
    "k AS (SELECT order_id, x.known IS NULL OR y.known >= epoch_us(x.known) AS poll FROM x JOIN y USING (order_id)) "
    "SELECT 'export' AS source, order_id, line_seq, NULL::INT AS item_pos, order_ts, status, customer_name, phone, address, city, state, item_name, sku, "
    "unit_price, quantity, order_total, payment_method, trx_id FROM e WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM k WHERE poll) "
    "UNION ALL SELECT 'store', order_id, NULL, item_pos, order_ts, lower(" + _trimmed("status") + "), "
    + ", ".join(_trimmed(c) for c in ("customer_name", "phone", "address", "city", "state", "item_name", "sku")) +
    ", coalesce(unit_price, 0), coalesce(quantity, 0), coalesce(order_total, 0), " + _trimmed("payment_method") + ", " + _trimmed("trx_id") +
    " FROM s WHERE order_id NOT IN (SELECT order_id FROM k WHERE NOT poll)"
)
