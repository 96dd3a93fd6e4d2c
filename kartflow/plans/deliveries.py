"""Delivery-record jobs over a tables folder: ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kartflow.operators import deliveries as D
from kartflow.operators.orders import distinct_orders
from kartflow.plans.sales import order_lines
from kartflow.sources.sinks import write_table
from kartflow.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pasted documents, read whole: one row per document."""
    return read_table(spark, tables_dir, "delivery_dumps").select("doc_id", "text")


def extract_deliveries_strict(spark, tables_dir):
    return D.extract_deliveries_strict(documents(spark, tables_dir))


def extract_deliveries_loose(spark, tables_dir):
    return D.extract_deliveries_loose(documents(spark, tables_dir))


def extract_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every pasted document and write the delivery-record table."""
    return write_table(D.extract_deliveries(documents(spark, tables_dir)), spark, "deliveries", out_dir)


def reconcile_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the courier's consignments with the shop's orders and write the result."""
    orders = distinct_orders(order_lines(spark, tables_dir))
    records = D.extract_deliveries(documents(spark, tables_dir))
    found = D.reconcile_deliveries(records, read_table(spark, tables_dir, "delivery_dumps"), orders)
    return write_table(found, spark, "reconciliation", out_dir)


# Reference SQL (DuckDB): loose delivery records, fields found by pattern in each record's text.
EXTRACT_DELIVERIES_LOOSE_SQL = r"""
WITH r AS (
  SELECT doc_id, regexp_extract_all(text, '(DD[0-9]{6}[A-Z0-9]+)', 1) AS ids,
    string_split_regex(text, 'DD[0-9]{6}[A-Z0-9]+') AS parts FROM delivery_dumps
),
e AS (SELECT doc_id, unnest(range(len(ids))) AS i, ids, parts FROM r),
b AS (SELECT doc_id, i::INT AS record_no, ids[i + 1] AS consignment_id, trim(parts[i + 2]) AS body FROM e),
f AS (
  SELECT *, regexp_extract(body, '\b([0-9]{6})\b', 1) AS order_id,
    regexp_extract(body, '(Northwind Online|w NORTHWIND CITY OUTLET|c NORTHWIND EAST OUTLET)', 1) AS store FROM b
),
g AS (
  SELECT *, list_filter(list_transform(string_split_regex(body, '\r?\n'), lambda x: trim(x)), lambda l:
    l <> '' AND NOT regexp_matches(l, '^01[0-9]{9}') AND NOT regexp_matches(l, '^\p{Nd}+$')
    AND NOT list_contains(['At Delivery Hub', 'Paid Return', 'Urgent Delivery Requested', 'Returned'], l)
    AND NOT (contains(lower(l), 'type:') OR contains(lower(l), 'parcel') OR contains(lower(l), 'cod')
      OR contains(lower(l), 'charge') OR contains(lower(l), 'discount') OR contains(lower(l), 'paid')
      OR contains(lower(l), 'unpaid') OR contains(lower(l), 'view pod') OR contains(lower(l), 'action')
      OR contains(lower(l), 'updated on'))
    AND NOT (store <> '' AND contains(lower(l), lower(store)))
    AND NOT (order_id <> '' AND contains(lower(l), order_id))) AS info FROM f
)
SELECT doc_id, record_no, consignment_id, order_id, store, coalesce(info[1], '') AS recipient_name,
  array_to_string(info[2:], ', ') AS address, regexp_extract(body, '(01[0-9]{9})', 1) AS phone,
  regexp_extract(body, '(At Delivery Hub|Paid Return|Urgent Delivery Requested|Returned)', 1) AS delivery_status,
  regexp_extract(body, 'Updated on\s*([0-9/]+)', 1) AS status_updated_on,
  coalesce(TRY_CAST(nullif(replace(regexp_extract(body, 'COD\s*৳?\s*([0-9][0-9,]*(\.[0-9]+)?)', 1), ',', ''), '') AS DECIMAL(18,4)), 0) AS cod_amount,
  coalesce(TRY_CAST(nullif(replace(regexp_extract(body, 'Charge\s*৳?\s*([0-9][0-9,]*(\.[0-9]+)?)', 1), ',', ''), '') AS DECIMAL(18,4)), 0) AS charge,
  coalesce(TRY_CAST(nullif(replace(regexp_extract(body, 'Discount\s*৳?\s*([0-9][0-9,]*(\.[0-9]+)?)', 1), ',', ''), '') AS DECIMAL(18,4)), 0) AS discount,
  CASE WHEN contains(body, 'Paid') AND NOT contains(body, 'Unpaid') THEN 'Paid' ELSE 'Unpaid' END AS payment_status
FROM g
"""

# Reference SQL (DuckDB): strict delivery records read by line position.
EXTRACT_DELIVERIES_STRICT_SQL = r"""
WITH l AS (
  SELECT doc_id, unnest(string_split_regex(text, '\r?\n')) AS raw, unnest(range(len(string_split_regex(text, '\r?\n')))) AS pos
  FROM delivery_dumps
),
k AS (
  SELECT doc_id, pos, trim(raw) AS line FROM l
  WHERE trim(raw) <> '' AND trim(raw) NOT IN ('Cons. ID', 'Order ID', 'Store', 'Recipient Info', 'Delivery Status', 'Amount', 'Payment', 'Action')
),
n AS (
  SELECT *, sum(CASE WHEN regexp_matches(line, '^[A-Z]{2}[0-9]{6}[A-Z0-9]+$') THEN 1 ELSE 0 END)
    OVER (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec FROM k
),
g AS (SELECT doc_id, rec, list(line ORDER BY pos) AS ls FROM n WHERE rec > 0 GROUP BY doc_id, rec),
b AS (
  SELECT doc_id, (rec - 1)::INT AS record_no, ls[1] AS consignment_id,
    CASE WHEN starts_with(coalesce(ls[2], ''), 'Type') THEN ls[3:] ELSE ls[2:] END AS b FROM g
),
a AS (SELECT *, b[7:] AS after FROM b),
u AS (SELECT *, coalesce(list_position(list_transform(after, lambda x: starts_with(x, 'Updated on')), true), 0) AS u FROM a),
v AS (
  SELECT *, CASE WHEN u > 0 THEN after[1:u - 1] ELSE after END AS st,
    CASE WHEN u > 0 THEN after[u + 1:] ELSE [] END AS tl,
    CASE WHEN u > 0 THEN trim(substr(after[u], 11)) ELSE '' END AS upd FROM u
)
SELECT doc_id, record_no, consignment_id, coalesce(b[1], '') AS type, coalesce(b[2], '') AS order_id,
  coalesce(b[3], '') AS store, coalesce(b[4], '') AS recipient_name, coalesce(b[5], '') AS address,
  coalesce(b[6], '') AS phone, array_to_string(st, '; ') AS delivery_status, upd AS status_updated_on,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(tl[1], ',', ''), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(18,4)), 0) AS cod_amount,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(tl[2], ',', ''), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(18,4)), 0) AS charge,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(tl[3], ',', ''), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(18,4)), 0) AS discount,
  coalesce(tl[4], '') AS payment_status,
  array_to_string(list_filter(tl[5:], lambda x: NOT starts_with(x, 'Type')), ', ') AS action
FROM v
"""

# Reference SQL: strict records per document, loose ones where strict finds none.
EXTRACT_DELIVERIES_SQL = (
    "WITH s AS (SELECT * FROM (" + EXTRACT_DELIVERIES_STRICT_SQL + ") a), lo AS (SELECT * FROM (" + EXTRACT_DELIVERIES_LOOSE_SQL
    + ") b) SELECT doc_id, record_no, 'strict' AS parser, consignment_id, type, order_id, store, recipient_name, address, "
    "phone, delivery_status, status_updated_on, cod_amount, charge, discount, payment_status, action FROM s UNION ALL "
    "SELECT doc_id, record_no, 'loose', consignment_id, '', order_id, store, recipient_name, address, phone, delivery_status, "
    "status_updated_on, cod_amount, charge, discount, payment_status, '' FROM lo WHERE doc_id NOT IN (SELECT doc_id FROM s)"
)
