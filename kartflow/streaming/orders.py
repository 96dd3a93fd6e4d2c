"""Structured Streaming over the polled order feed.

Four continuous jobs, each checkpointed in the shared folder so a stopped
job resumes where it left off:

* ``stream_order_lines``  - flatten every poll and keep each (order, line)
  with the values of its earliest poll;
* ``stream_shift_totals`` - intake per 17:30-to-17:30 dispatch shift, off days
  merged into the next working day, brought up to date by each batch;
* ``stream_intake_by_hour`` - the current shift's intake per hour, likewise;
* ``stream_order_state``  - the latest version of every order (open orders
  never expire), with shift views and KPIs after each batch.

Lines and orders are kept in parts of consecutive order ids (``PartTable``).
Totals are sums over the parts: a batch computes those of the parts that it
changed anew, so a line whose earlier poll arrives late leaves no trace of
its former values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartflow.operators import live as L
from kartflow.operators import shifts as H
from kartflow.sources.tables import SCHEMAS
from kartflow.streaming.parts import PartSums, PartTable, part_of

LINE_VALUES = ["item_pos", "order_ts", "status", "phone", "item_name", "sku", "unit_price", "quantity", "polled_at"]


def order_stream(spark: SparkSession, source: str, files_per_batch: int = 100) -> DataFrame:
    """Landed order pages as a stream, with the declared document schema.

    ``source`` is the landing folder or a pattern of folders and files.
    """
    return spark.readStream.schema(SCHEMAS["store_orders"]).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _run(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Run (or resume) a stream to the end of the landed data."""
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def earliest_lines(lines: DataFrame) -> DataFrame:
    """Per (order, line) the values of the earliest poll."""
    picked = lines.groupBy("part", "order_id", "line_id").agg(F.min_by(F.struct(*LINE_VALUES), F.col("polled_at")).alias("_v"))
    return picked.select("part", "order_id", "line_id", "_v.*")


def _follow_lines(spark: SparkSession, source: str, work_dir: str, files_per_batch: int,
                  after: Callable[[DataFrame, int], None] = lambda changed, batch_id: None) -> DataFrame:
    """Keep the line table current; ``after`` gets the parts that each batch rewrote.  Returns the table."""
    table = PartTable(spark, work_dir, "lines", earliest_lines)
    lines = L.flatten_orders(order_stream(spark, source, files_per_batch)).select(
        part_of("order_id").alias("part"), "order_id", "line_id", *LINE_VALUES)
    _run(lines, f"{work_dir}/checkpoint-lines", lambda batch, batch_id: after(table.merge(batch, batch_id), batch_id))
    return table.current(lines.schema)


def stream_order_lines(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Run (or resume) the line-ingest stream to the end of the landed data
    and return the current deduplicated line table."""
    return _follow_lines(spark, source, work_dir, files_per_batch).drop("part")


def shift_day_of(order_ts, holiday_days) -> F.Column:
    """Dispatch shift day of an order time: date(ts + 6h30m), moved forward
    past Fridays and holidays.  ``holiday_days`` is an array column; a run of
    off days is at most twice the holiday count plus a week, which bounds
    the search exactly."""
    start = F.to_date(order_ts + F.expr(H.SHIFT_DAY_OFFSET))
    span = F.size(holiday_days) * 2 + 8
    days = F.transform(F.sequence(F.lit(0), span), lambda i: F.date_add(start, i))
    working = F.filter(days, lambda d: (F.weekday(d) != H.FRIDAY) & ~F.array_contains(holiday_days, d))
    return F.get(working, 0)


def shift_totals(lines: DataFrame, holidays: DataFrame, *by: str) -> DataFrame:
    """Lines, quantity and revenue per shift day (and per ``by``).

    Each distinct order day finds its shift day once, from the holiday set (a
    one-row subquery); the lines join that short calendar.
    """
    offset = F.expr(H.SHIFT_DAY_OFFSET)
    timed = lines.where(F.col("order_ts").isNotNull()).withColumn("day", F.to_date(F.col("order_ts") + offset))
    per_day = timed.groupBy("day", *by).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum(F.col("unit_price") * F.col("quantity")), F.lit(0)).alias("revenue"))
    hol = holidays.agg(F.coalesce(F.collect_set("day"), F.array().cast("array<date>"))).scalar()
    start_of_day = F.col("day").cast("timestamp_ntz") - offset
    shifts = per_day.withColumn("_hol", hol).withColumn("shift_day", shift_day_of(start_of_day, F.col("_hol")))
    return _add_up(shifts, "shift_day", *by)


def _add_up(totals: DataFrame, *by: str) -> DataFrame:
    """Totals summed per ``by``; those of orders too, where there are any."""
    orders = [F.sum("orders").alias("orders")] if "orders" in totals.columns else []
    return totals.groupBy(*by).agg(
        *orders, F.sum("lines").alias("lines"), F.sum("quantity").cast("decimal(22,3)").alias("quantity"),
        F.sum("revenue").cast("decimal(31,7)").alias("revenue"))


def _stream_totals(spark: SparkSession, source: str, work_dir: str, name: str, key: str, totals: Callable[[DataFrame], DataFrame],
                   files_per_batch: int) -> DataFrame:
    """Follow the lines and, after each batch, write ``totals`` (per ``key`` and part) added up per ``key``; returns the last."""
    parts = PartSums(spark, work_dir, f"{name}-parts")

    def after(changed: DataFrame, batch_id: int) -> None:
        current = parts.replace(totals(changed), changed, batch_id)
        _add_up(current, key).coalesce(1).write.mode("overwrite").parquet(f"{work_dir}/{name}/batch_id={batch_id}")

    _follow_lines(spark, source, work_dir, files_per_batch, after)
    written = spark.read.parquet(f"{work_dir}/{name}")
    return written.where(F.col("batch_id") == written.agg(F.max("batch_id")).first()[0]).drop("batch_id")


def stream_shift_totals(spark: SparkSession, source: str, holidays: DataFrame, work_dir: str, files_per_batch: int = 100) -> DataFrame:
    """Run (or resume) the stream to the end of the landed data, writing the
    totals per shift day after each batch (under its id); returns the last.

    A line counts with the values of its earliest poll, even if that arrives last.
    """
    return _stream_totals(spark, source, work_dir, "totals", "shift_day", lambda lines: shift_totals(lines, holidays, "part"), files_per_batch)


def intake_by_hour(lines: DataFrame, shift: DataFrame, *by: str) -> DataFrame:
    """Orders, lines, quantity and revenue per hour of one shift (and per ``by``), counted from its start.

    ``shift`` is its one row of shift bounds.  Missing numbers count as 0.
    """
    timed = lines.withColumn("start", shift.select("shift_start").scalar()).withColumn("cutoff", shift.select("cutoff").scalar())
    timed = timed.where((F.col("order_ts") >= F.col("start")) & (F.col("order_ts") < F.col("cutoff")))
    passed = F.col("order_ts") - F.col("start")
    hour = F.extract(F.lit("DAY"), passed) * 24 + F.extract(F.lit("HOUR"), passed)
    quantity, revenue = F.sum("quantity"), F.sum(F.col("unit_price") * F.col("quantity"))
    return timed.groupBy((F.col("start") + F.make_dt_interval(hours=hour)).alias("hour_start"), *by).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        F.coalesce(quantity, F.lit(0)).cast("decimal(22,3)").alias("quantity"),
        F.coalesce(revenue, F.lit(0)).cast("decimal(31,7)").alias("revenue"))


def stream_intake_by_hour(spark: SparkSession, source: str, holidays: DataFrame, work_dir: str, as_of=L.DEFAULT_AS_OF,
                          files_per_batch: int = 100) -> DataFrame:
    """Run (or resume) the stream to the end of the landed data, writing the
    current shift's hourly intake after each batch (under its id); returns the last.

    A line counts with the values of its earliest poll, even if that arrives
    last.  All lines of an order lie in one part, so distinct orders add up.
    """
    shift = H.shift_bounds(holidays, spark.range(1).select(F.to_date(L.ntz(as_of)).alias("day")))
    return _stream_totals(spark, source, work_dir, "hours", "hour_start", lambda lines: intake_by_hour(lines, shift, "part"), files_per_batch)


STATE_VALUES = ["status", "order_ts", "order_total", "payment_method", "item_count", "polled_at"]


def latest_order_state(versions: DataFrame) -> DataFrame:
    """Per order the values of its latest poll."""
    picked = versions.groupBy("part", "order_id").agg(
        F.max_by(F.struct(*STATE_VALUES, "items"), F.struct("polled_at", "status", "order_total")).alias("_v"))
    return picked.select("part", "order_id", "_v.*")


def _order_versions(docs: DataFrame) -> DataFrame:
    return docs.select(
        part_of("id").alias("part"), F.col("id").alias("order_id"), "status",
        L.parse_wall_clock(F.col("date_created")).alias("order_ts"),
        L.first_number(F.col("total"), "decimal(18,4)").alias("order_total"),
        F.col("payment_method_title").alias("payment_method"),
        F.size("line_items").cast("int").alias("item_count"),
        "polled_at",
        F.aggregate("line_items", F.lit(0).cast("long"), lambda n, line: n + F.coalesce(line["quantity"], F.lit(0))).alias("items"),
    )


def stream_order_state(spark: SparkSession, source: str, holidays: DataFrame, work_dir: str,
                       as_of=L.DEFAULT_AS_OF, files_per_batch: int = 100) -> DataFrame:
    """Maintain the latest state of every order; returns the current state table.

    Each batch also writes, under its id, the shift partitions of the orders in
    the parts that it changed and the four core KPIs of all orders.
    """
    table = PartTable(spark, work_dir, "state", latest_order_state)
    kpi_parts = PartSums(spark, work_dir, "kpi-parts")
    bounds = H.shift_bounds(holidays, spark.range(1).select(F.to_date(L.ntz(as_of)).alias("day")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changed = table.merge(batch, batch_id)
        feed = changed.select("order_id", F.lit(0).alias("item_pos"), "status", "order_ts")
        L.shift_partitions(feed, bounds, as_of).write.mode("overwrite").parquet(f"{work_dir}/partitions/batch_id={batch_id}")
        sums = changed.groupBy("part").agg(F.sum("items").alias("items"), F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("orders"))
        revenue, orders = F.coalesce(F.sum("revenue"), F.lit(0)), F.coalesce(F.sum("orders"), F.lit(0))
        kpi_parts.replace(sums, changed, batch_id).agg(
            F.coalesce(F.sum("items"), F.lit(0)).alias("items"), revenue.alias("revenue"), orders.alias("orders"),
            F.coalesce(F.try_divide(revenue.cast("double"), orders), F.lit(0.0)).alias("avg_basket_value"),
        ).write.mode("overwrite").parquet(f"{work_dir}/kpis/batch_id={batch_id}")

    versions = _order_versions(order_stream(spark, source, files_per_batch))
    _run(versions, f"{work_dir}/checkpoint-state", on_batch)
    return table.current(versions.schema).select("order_id", *STATE_VALUES)
