"""Landing order-line exports into one typed, canonical order-line table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kartflow.functions.text import clean_text, digits_as_bigint, first_number, parse_wall_clock, trim_ws
from kartflow.sources.tables import ORDER_EXPORT_TEXT_COLUMNS

# Order numbers of summary rows that exports mix in among real lines.
JUNK_ORDER_WORDS = ["total", "summary", "analytics", "chart", "metric"]
# A row needs at least this many filled cells among the exported columns.
MIN_FILLED_CELLS = 4

ORDER_LINE_COLUMNS = [
    "line_seq", "order_id", "order_ts", "status", "customer_name", "phone", "address",
    "city", "state", "item_name", "sku", "unit_price", "quantity", "order_total",
    "payment_method", "trx_id", "source_file",
]


def is_junk(columns=None, min_filled: int = MIN_FILLED_CELLS) -> F.Column:
    """Whether a row is near-empty or a summary row (``Total``, ``Summary (...)``)."""
    columns = ORDER_EXPORT_TEXT_COLUMNS if columns is None else columns
    filled = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in columns])
    number = F.lower(F.col("order_number"))
    is_summary = reduce(lambda a, b: a | b, [number.contains(w) for w in JUNK_ORDER_WORDS])
    return (filled < min_filled) | F.coalesce(is_summary, F.lit(False))


def drop_junk_rows(raw: DataFrame, columns=None, min_filled: int = MIN_FILLED_CELLS) -> DataFrame:
    return raw.where(~is_junk(columns, min_filled))


def drop_reexported_rows(raw: DataFrame, columns=None, file_col: str = "source_file") -> DataFrame:
    """Keep a row only if no identical row landed in an earlier-sorting file.

    Copies inside one file stay (an order can list one item on two lines).
    One window per distinct row holds its first file: one scan, one shuffle.
    The hash comes first among the keys so that sorting seldom compares texts.
    """
    return raw.withColumn("_first_file", _first_file(columns, file_col)).where(F.col("_first_file") == F.col(file_col)).drop("_first_file")


def _first_file(columns, file_col: str, *apart: F.Column) -> F.Column:
    """The earliest-sorting file that holds the same row (and the same ``apart``)."""
    columns = ORDER_EXPORT_TEXT_COLUMNS if columns is None else columns
    return F.min(file_col).over(Window.partitionBy(*apart, F.xxhash64(*columns), *columns))


def conform_order_lines(raw: DataFrame) -> DataFrame:
    """Type and rename raw export columns into the canonical order line."""
    return raw.select(
        "line_seq",
        digits_as_bigint("order_number").alias("order_id"),
        parse_wall_clock("order_date").alias("order_ts"),
        F.lower(clean_text("order_status")).alias("status"),
        clean_text("customer_name").alias("customer_name"),
        clean_text("phone").alias("phone"),
        clean_text("shipping_address").alias("address"),
        clean_text("city").alias("city"),
        clean_text("state").alias("state"),
        clean_text("item_name").alias("item_name"),
        clean_text("sku").alias("sku"),
        first_number("item_cost", "decimal(18,4)").alias("unit_price"),
        first_number("quantity", "decimal(12,3)").alias("quantity"),
        first_number("order_total", "decimal(18,4)").alias("order_total"),
        clean_text("payment_method").alias("payment_method"),
        clean_text("trx_id").alias("trx_id"),
        "source_file",
    )


def ingest_order_exports(raw: DataFrame) -> DataFrame:
    """Raw export lines -> canonical order lines (junk and re-exports dropped)."""
    return conform_order_lines(drop_reexported_rows(drop_junk_rows(raw)))


def judge_export_rows(raw: DataFrame) -> DataFrame:
    """The raw rows with ``reason``: ``junk`` or ``repeated`` where ingestion drops them, else null."""
    junk = is_junk()
    first = _first_file(None, "source_file", junk)
    return raw.withColumn("_first_file", first).withColumn(
        "reason", F.when(junk, F.lit("junk")).when(F.col("_first_file") < F.col("source_file"), F.lit("repeated"))).drop("_first_file")


def audit_order_exports(judged: DataFrame) -> DataFrame:
    """Per export file: rows landed, dropped and kept, and kept rows with values that cannot be read."""
    has_text = lambda c: F.coalesce(trim_ws(c) != "", F.lit(False))
    unread = lambda c: has_text(c) & ~F.regexp_replace(c, ",", "").rlike("[0-9]")
    kept = F.col("reason").isNull()
    return judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(F.col("reason") == "junk").alias("junk"),
        F.count_if(F.col("reason") == "repeated").alias("repeated"), F.count_if(kept).alias("kept"),
        F.count_if(kept & digits_as_bigint("order_number").isNull()).alias("no_order_id"),
        F.count_if(kept & has_text("order_date") & parse_wall_clock("order_date").isNull()).alias("bad_dates"),
        F.count_if(kept & (unread("item_cost") | unread("quantity") | unread("order_total"))).alias("bad_numbers"))


def distinct_orders(lines: DataFrame) -> DataFrame:
    """One row per order id: the values of its lowest-``line_seq`` row."""
    keep = ["line_seq", "order_ts", "status", "customer_name", "phone", "order_total", "payment_method"]
    first = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.struct(*keep)).alias("_first"))
    )
    return first.select("order_id", *[F.col("_first." + c).alias(c) for c in keep])


def filter_order_ids(lines: DataFrame, lo: int = 100100, hi: int = 100199) -> DataFrame:
    """Order lines whose numeric order id lies in ``[lo, hi]``."""
    return lines.where(F.col("order_id").between(lo, hi))


def latest_shipped_orders(lines: DataFrame, n: int = 25) -> DataFrame:
    """Every shipped line of the ``n`` most recent shipped orders.

    An order's time is its greatest non-null ``order_ts``; orders without one
    come last; ties go to the greater order id.
    """
    shipped = lines.where((F.col("status") == "shipped") & F.col("order_id").isNotNull())
    newest = (
        shipped.groupBy("order_id")
        .agg(F.max("order_ts").alias("_ts"))
        .orderBy(F.col("_ts").desc_nulls_last(), F.col("order_id").desc())
        .limit(n)
        .select("order_id")
    )
    return shipped.join(F.broadcast(newest), "order_id", "left_semi").select(
        "line_seq", "order_id", "order_ts", "customer_name", "phone", "item_name", "sku",
        "quantity", "order_total",
    )
