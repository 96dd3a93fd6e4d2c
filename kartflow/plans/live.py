"""Live-feed and shift jobs over a tables folder: ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartflow.functions.times import ntz
from kartflow.operators import live as L
from kartflow.operators import shifts as H
from kartflow.plans.sales import SALES_LINES_SQL, sales_lines, sales_lines_sql
from kartflow.session import cut_lineage, fresh_output
from kartflow.sources.sinks import write_table
from kartflow.sources.tables import read_table


def store_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ingest_store_orders(read_table(spark, tables_dir, "store_orders"))


def ingest_store_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten the latest version of every polled order and write it."""
    return write_table(store_order_lines(spark, tables_dir), spark, "store_order_lines", out_dir)


def merge_order_feeds(spark, tables_dir):
    return L.merge_order_feeds(store_order_lines(spark, tables_dir))


def status_counts(spark, tables_dir):
    return L.status_counts(merge_order_feeds(spark, tables_dir))


def backlog_age(spark, tables_dir):
    return L.backlog_age(merge_order_feeds(spark, tables_dir))


def holidays(spark, tables_dir):
    return H.holiday_calendar(read_table(spark, tables_dir, "holiday_ranges"))


def holiday_calendar(spark, tables_dir):
    return holidays(spark, tables_dir)


def shift_bounds(spark, tables_dir):
    return H.shift_bounds(holidays(spark, tables_dir), H.day_range(spark))


def _bounds_of(spark, tables_dir, as_of):
    day = spark.range(1).select(F.to_date(ntz(as_of)).alias("day"))
    return H.shift_bounds(holidays(spark, tables_dir), day)


def shift_partitions(spark, tables_dir, as_of=L.DEFAULT_AS_OF):
    return L.shift_partitions(merge_order_feeds(spark, tables_dir), _bounds_of(spark, tables_dir, as_of), as_of)


def live_shift_report(spark: SparkSession, tables_dir: str, as_of=L.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """What the current shift sells by category against the previous shift; writes that and both shifts' KPIs."""
    feed = L.merge_order_feeds(store_order_lines(spark, tables_dir), as_of)
    flagged = cut_lineage(L.flag_shifts(feed, _bounds_of(spark, tables_dir, as_of)).where("active or previous"))
    by_category, kpis = L.compare_shifts(flagged)
    root = out_dir or fresh_output(spark, "live_shift_report")
    write_table(kpis, spark, "kpis", f"{root}/kpis")
    return write_table(by_category, spark, "categories", f"{root}/categories")


def status_flow(spark, tables_dir):
    """How long orders stay in each status, and which follows."""
    return L.status_flow(read_table(spark, tables_dir, "store_orders"))


def shift_history(spark, tables_dir):
    return H.shift_history(sales_lines(spark, tables_dir), holidays(spark, tables_dir))


# Reference SQL (DuckDB): non-dispatch days from the holiday edits.
HOLIDAY_CALENDAR_SQL = r"""
WITH e AS (SELECT lower(trim(action)) AS a, start_day, end_day FROM holiday_ranges),
added AS (
  SELECT unnest(generate_series(start_day, end_day, INTERVAL 1 DAY))::DATE AS day FROM e WHERE a = 'add' AND end_day >= start_day
  UNION ALL SELECT start_day AS day FROM e WHERE a = 'mark'
),
cleared AS (
  SELECT unnest(generate_series(start_day, end_day, INTERVAL 1 DAY))::DATE AS day FROM e WHERE a = 'clear' AND end_day >= start_day
)
SELECT DISTINCT day FROM added WHERE day NOT IN (SELECT day FROM cleared)
"""

# Reference SQL (DuckDB): shift bounds for every day of 2026-01-01 .. 2026-04-30.
SHIFT_BOUNDS_SQL = r"""
WITH hol AS (""" + HOLIDAY_CALENDAR_SQL + r"""),
days AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-04-30', INTERVAL 1 DAY))::DATE AS day),
b AS (
  SELECT day, day + INTERVAL 17 HOUR + INTERVAL 30 MINUTE AS cutoff,
    CASE WHEN isodow(day - 1) = 5 OR (day - 1) IN (SELECT day FROM hol) THEN 2 ELSE 1 END AS back
  FROM days
),
s AS (SELECT day, cutoff, cutoff - back * INTERVAL 1 DAY AS shift_start FROM b)
SELECT day, cutoff, shift_start,
  shift_start - (CASE WHEN isodow(CAST(shift_start AS DATE) - 1) = 5
                        OR (CAST(shift_start AS DATE) - 1) IN (SELECT day FROM hol) THEN 2 ELSE 1 END) * INTERVAL 1 DAY
    AS previous_start,
  (cutoff - shift_start) > INTERVAL 28 HOUR AS merged
FROM s
"""

# Reference SQL (DuckDB): line items of each order's latest polled version.
STORE_ORDER_LINES_SQL = r"""
WITH m AS (SELECT id, max(polled_at) AS mp FROM store_orders GROUP BY id),
t AS (SELECT DISTINCT ON (s.id) s.* FROM store_orders s JOIN m ON s.id = m.id AND s.polled_at = m.mp),
e AS (SELECT t.*, unnest(range(len(line_items))) AS pos FROM t),
x AS (SELECT e.*, regexp_replace(date_created, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS dc, line_items[pos + 1] AS it FROM e)
SELECT id AS order_id, pos::INT AS item_pos, it.id AS line_id,
  CASE
    WHEN regexp_matches(dc, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(dc, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_matches(dc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$')
      THEN try_strptime(substr(dc, 1, 19), '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_matches(dc, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$') THEN try_strptime(dc, '%d/%m/%Y %H:%M')
  END AS order_ts,
  status, trim(concat_ws(' ', coalesce(billing.first_name, ''), coalesce(billing.last_name, ''))) AS customer_name,
  billing.phone AS phone, billing.state AS state, shipping.address_1 AS address, shipping.city AS city,
  it.name AS item_name, it.sku AS sku, CAST(it.price AS DECIMAL(18,4)) AS unit_price,
  CAST(it.quantity AS DECIMAL(12,3)) AS quantity,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(total, ',', ''), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(18,4)), 0) AS order_total,
  payment_method_title AS payment_method, nullif(transaction_id, '') AS trx_id, polled_at
FROM x
"""

# Reference SQL: the live working set for 2026-04-30 20:00.
MERGE_ORDER_FEEDS_SQL = (
    "WITH l AS (" + STORE_ORDER_LINES_SQL + "), u AS ("
    "SELECT *, 0 AS feed FROM l WHERE order_ts >= TIMESTAMP '2026-04-25 17:30:00' AND order_ts < TIMESTAMP '2026-05-01 00:00:00' "
    "AND status IN ('processing', 'completed', 'shipped', 'on-hold', 'pending', 'confirmed') "
    "UNION ALL SELECT *, 1 AS feed FROM l WHERE status IN ('on-hold', 'pending', 'confirmed')), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY order_id, item_name ORDER BY feed, item_pos) AS rn FROM u) "
    "SELECT order_id, item_pos, order_ts, status, customer_name, phone, item_name, sku, unit_price, quantity, order_total, "
    "payment_method, CASE WHEN feed = 0 THEN 'recent' ELSE 'open' END AS feed FROM r WHERE rn = 1"
)

# Reference SQL: banner numbers over the working set.
STATUS_COUNTS_SQL = (
    "SELECT count(DISTINCT order_id) AS orders, coalesce(sum(quantity * unit_price), 0) AS revenue, "
    "count(DISTINCT order_id) FILTER (WHERE status IN ('processing', 'on-hold', 'pending')) AS open_orders FROM ("
    + MERGE_ORDER_FEEDS_SQL + ") f"
)

# Reference SQL: age of the oldest backlog order at 2026-04-30 20:00.
BACKLOG_AGE_SQL = (
    "WITH b AS (SELECT min(order_ts) AS oldest_ts FROM (" + MERGE_ORDER_FEEDS_SQL + ") f "
    "WHERE status IN ('on-hold', 'pending') OR (status = 'processing' AND order_ts > TIMESTAMP '2026-04-30 17:45:00')), "
    "a AS (SELECT oldest_ts, date_diff('second', oldest_ts, TIMESTAMP '2026-04-30 20:00:00') AS age FROM b) "
    "SELECT oldest_ts, age AS age_seconds, CAST(trunc(age / 3600) AS BIGINT) AS hours, "
    "CAST(trunc((age % 3600) / 60) AS BIGINT) AS minutes, coalesce(trunc(age / 3600) >= 12, false) AS alert FROM a"
)

# Reference SQL: active / previous / backlog flags at 2026-04-30 20:00.
SHIFT_PARTITIONS_SQL = (
    "WITH bd AS (SELECT * FROM (" + SHIFT_BOUNDS_SQL + ") q WHERE day = DATE '2026-04-30'), f AS ("
    + MERGE_ORDER_FEEDS_SQL + ") "
    "SELECT order_id, item_pos, status, order_ts, "
    "coalesce((status IN ('completed', 'shipped', 'pending') AND order_ts >= bd.shift_start AND order_ts <= bd.cutoff + INTERVAL 30 MINUTE) "
    "OR (status = 'processing' AND order_ts <= bd.cutoff + INTERVAL 15 MINUTE) OR status = 'confirmed', false) AS active, "
    "coalesce(status IN ('completed', 'shipped') AND order_ts >= bd.previous_start AND order_ts < bd.shift_start, false) AS previous, "
    "coalesce(status IN ('on-hold', 'pending') OR (status = 'processing' AND order_ts > bd.cutoff + INTERVAL 15 MINUTE), false) AS backlog, "
    "'Today' AS default_view FROM f, bd"
)

# Reference SQL (DuckDB): every polled line once, with the values of its earliest poll.
STREAM_ORDER_LINES_SQL = r"""
WITH e AS (SELECT s.*, unnest(range(len(line_items))) AS pos FROM store_orders s),
x AS (SELECT e.*, line_items[pos + 1] AS it, regexp_replace(date_created, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS dc FROM e),
f AS (
  SELECT id AS order_id, it.id AS line_id, pos::INT AS item_pos,
    CASE
      WHEN regexp_matches(dc, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(dc, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_matches(dc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$')
        THEN try_strptime(substr(dc, 1, 19), '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_matches(dc, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$') THEN try_strptime(dc, '%d/%m/%Y %H:%M')
    END AS order_ts,
    status, billing.phone AS phone, it.name AS item_name, it.sku AS sku, CAST(it.price AS DECIMAL(18,4)) AS unit_price,
    CAST(it.quantity AS DECIMAL(12,3)) AS quantity, polled_at
  FROM x
)
SELECT DISTINCT ON (order_id, line_id) * FROM f ORDER BY order_id, line_id, polled_at
"""

# Reference SQL: the latest state of every order.
STREAM_ORDER_STATE_SQL = r"""
WITH m AS (SELECT id, max(polled_at) AS mp FROM store_orders GROUP BY id),
t AS (SELECT DISTINCT ON (s.id) s.* FROM store_orders s JOIN m ON s.id = m.id AND s.polled_at = m.mp),
x AS (SELECT t.*, regexp_replace(date_created, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS dc FROM t)
SELECT id AS order_id, status,
  CASE
    WHEN regexp_matches(dc, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(dc, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_matches(dc, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$')
      THEN try_strptime(substr(dc, 1, 19), '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_matches(dc, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$') THEN try_strptime(dc, '%d/%m/%Y %H:%M')
  END AS order_ts,
  coalesce(TRY_CAST(nullif(regexp_extract(replace(total, ',', ''), '[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)', 0), '') AS DECIMAL(18,4)), 0) AS order_total,
  payment_method_title AS payment_method, len(line_items)::INT AS item_count, polled_at
FROM x
"""


def _shift_calendar_sql(days_sql: str) -> str:
    """Calendar (day -> shift day, first merged day) around the given days."""
    return (
        "hol AS (" + HOLIDAY_CALENDAR_SQL + "), "
        "rng AS (SELECT min(day) - 60 AS lo, max(day) + 60 AS hi FROM (" + days_sql + ") q), "
        "cal0 AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM rng), "
        "cal1 AS (SELECT day, isodow(day) = 5 OR day IN (SELECT day FROM hol) AS off FROM cal0), "
        "cal AS (SELECT day, min(CASE WHEN NOT off THEN day END) OVER (ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) "
        "AS shift_day, max(CASE WHEN NOT off THEN day END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) "
        "AS prev_work FROM cal1)"
    )


# Reference SQL: running totals per shift day over the streamed lines.
STREAM_SHIFT_TOTALS_SQL = (
    "WITH l AS (SELECT *, CAST(order_ts + INTERVAL 390 MINUTE AS DATE) AS d0 FROM (" + STREAM_ORDER_LINES_SQL + ") q "
    "WHERE order_ts IS NOT NULL), " + _shift_calendar_sql("SELECT d0 AS day FROM l") + " "
    "SELECT cal.shift_day, count(*) AS lines, sum(quantity) AS quantity, sum(unit_price * quantity) AS revenue "
    "FROM l JOIN cal ON cal.day = l.d0 GROUP BY cal.shift_day"
)

# Reference SQL: orders, items and revenue per past shift, off days merged forward.
SHIFT_HISTORY_SQL = (
    "WITH l AS (SELECT *, CAST(order_ts + INTERVAL 390 MINUTE AS DATE) AS d0 FROM (" + SALES_LINES_SQL + ") q "
    "WHERE order_ts IS NOT NULL), " + _shift_calendar_sql("SELECT d0 AS day FROM l") + ", "
    "starts AS (SELECT day AS shift_day, prev_work + 1 AS first_day FROM cal WHERE shift_day = day) "
    "SELECT c.shift_day, CAST(st.first_day AS TIMESTAMP) + INTERVAL 17 HOUR + INTERVAL 30 MINUTE - INTERVAL 1 DAY AS shift_start, "
    "CAST(c.shift_day AS TIMESTAMP) + INTERVAL 17 HOUR + INTERVAL 30 MINUTE AS cutoff, count(DISTINCT l.order_id) AS orders, "
    "sum(l.quantity) AS items, sum(l.amount) AS revenue "
    "FROM l JOIN cal c ON c.day = l.d0 JOIN starts st ON st.shift_day = c.shift_day GROUP BY c.shift_day, st.first_day"
)

# Reference SQL: what the shift at 2026-04-30 20:00 sells by category against the previous one.
LIVE_SHIFT_REPORT_SQL = (
    "WITH fl AS (" + SHIFT_PARTITIONS_SQL + "), sl AS (" + sales_lines_sql(
        "SELECT fe.order_id * 1000 + fe.item_pos AS line_seq, fe.order_id, fe.order_ts, fe.status, customer_name, phone, NULL AS address, NULL AS city, "
        "NULL AS state, item_name, sku, coalesce(unit_price, 0) AS unit_price, coalesce(quantity, 0) AS quantity, order_total, payment_method, "
        "NULL AS trx_id FROM (" + MERGE_ORDER_FEEDS_SQL + ") fe") + ") "
    "SELECT category, sub_category, coalesce(sum(quantity) FILTER (WHERE active), 0) AS quantity, coalesce(sum(amount) FILTER (WHERE active), 0) AS amount, "
    "coalesce(sum(quantity) FILTER (WHERE previous), 0) AS prev_quantity, coalesce(sum(amount) FILTER (WHERE previous), 0) AS prev_amount "
    "FROM sl JOIN fl ON sl.line_seq = fl.order_id * 1000 + fl.item_pos WHERE active OR previous GROUP BY category, sub_category"
)

# Reference SQL: stays of orders in each status, by the status that follows.
STATUS_FLOW_SQL = r"""
WITH p AS (SELECT DISTINCT id, polled_at, status FROM store_orders),
g AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY polled_at, status::BLOB)
    - row_number() OVER (PARTITION BY id, status ORDER BY polled_at) AS run FROM p
),
s AS (SELECT id, status, min(polled_at) AS since FROM g GROUP BY id, status, run),
n AS (
  SELECT id, status, lead(status) OVER w AS next_status, epoch_us(lead(since) OVER w) - epoch_us(since) AS us
  FROM s WINDOW w AS (PARTITION BY id ORDER BY since, status::BLOB)
)
SELECT status, next_status, count(*) AS stays, count(DISTINCT id) AS orders, median(us / 3.6e9) AS median_hours, max(us / 3.6e9) AS longest_hours
FROM n GROUP BY status, next_status
"""
