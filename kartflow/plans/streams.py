"""Streaming jobs over a tables folder: ``(spark, tables_dir)``.

Each call runs its stream over everything landed so far (available-now
trigger) from a checkpoint in the shared folder, then returns the current
result table.
"""

from __future__ import annotations

from kartflow.plans.live import SHIFT_BOUNDS_SQL, STREAM_ORDER_LINES_SQL, holidays
from kartflow.session import fresh_output
from kartflow.streaming import orders as ST


def _source(tables_dir: str) -> str:
    # A pattern, since a stream's plain path must be a folder; this also matches a table that is one file.
    return tables_dir.rstrip("/") + "/store_orders.parque[t]"


def stream_order_lines(spark, tables_dir, work_dir=None):
    work = work_dir or fresh_output(spark, "stream_order_lines")
    return ST.stream_order_lines(spark, _source(tables_dir), work)


def stream_shift_totals(spark, tables_dir, work_dir=None):
    work = work_dir or fresh_output(spark, "stream_shift_totals")
    return ST.stream_shift_totals(spark, _source(tables_dir), holidays(spark, tables_dir), work)


def stream_intake_by_hour(spark, tables_dir, work_dir=None):
    work = work_dir or fresh_output(spark, "stream_intake_by_hour")
    return ST.stream_intake_by_hour(spark, _source(tables_dir), holidays(spark, tables_dir), work)


def stream_order_state(spark, tables_dir, work_dir=None):
    work = work_dir or fresh_output(spark, "stream_order_state")
    return ST.stream_order_state(spark, _source(tables_dir), holidays(spark, tables_dir), work)


# Reference SQL (DuckDB): intake per hour of the shift that closes on 2026-04-30.
INTAKE_BY_HOUR_SQL = (
    "WITH l AS (" + STREAM_ORDER_LINES_SQL + "), b AS (SELECT * FROM (" + SHIFT_BOUNDS_SQL + ") s WHERE day = DATE '2026-04-30'), "
    "h AS (SELECT l.*, shift_start + to_hours(CAST(floor(epoch(order_ts - shift_start) / 3600) AS INT)) AS hour_start "
    "FROM l, b WHERE order_ts >= shift_start AND order_ts < cutoff) "
    "SELECT hour_start, count(DISTINCT order_id) AS orders, count(*) AS lines, coalesce(sum(quantity), 0) AS quantity, "
    "coalesce(sum(unit_price * quantity), 0) AS revenue FROM h GROUP BY hour_start"
)
