"""Declared schemas and readers for the shop's landed tables.

Every table is read with its schema declared up front (no inference), so a
malformed file fails loudly and column pruning and filter pushdown reach the
Parquet scan.  ``tables_dir`` is the folder holding one ``<name>.parquet``
per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

ORDER_EXPORT_TEXT_COLUMNS = [
    "order_number", "order_date", "order_status", "customer_name", "phone",
    "shipping_address", "city", "state", "item_name", "sku", "item_cost",
    "quantity", "order_total", "payment_method", "trx_id",
]

# What the CSV reader puts into empty cells before it makes them null; not a text that a cell could hold.
EMPTY_CELL = "\u0001empty\u0001"

SCHEMAS = {
    "order_export_lines": T.StructType(
        [T.StructField("line_seq", T.LongType())]
        + [T.StructField(c, S) for c in ORDER_EXPORT_TEXT_COLUMNS]
        + [T.StructField("source_file", S)]
    ),
    "store_orders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("date_created", S),
        T.StructField("status", S),
        T.StructField("total", S),
        T.StructField("payment_method_title", S),
        T.StructField("transaction_id", S),
        T.StructField("billing", T.StructType([
            T.StructField("first_name", S), T.StructField("last_name", S),
            T.StructField("phone", S), T.StructField("state", S),
        ])),
        T.StructField("shipping", T.StructType([
            T.StructField("address_1", S), T.StructField("city", S),
        ])),
        T.StructField("line_items", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()), T.StructField("name", S),
            T.StructField("sku", S), T.StructField("price", T.DoubleType()),
            T.StructField("quantity", T.LongType()),
        ]))),
        T.StructField("polled_at", T.TimestampType()),
    ]),
    "catalog_products": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", S),
        T.StructField("type", S), T.StructField("status", S), T.StructField("sku", S),
        T.StructField("price", S), T.StructField("regular_price", S),
        T.StructField("manage_stock", T.BooleanType()),
        T.StructField("stock_quantity", T.LongType()),
        T.StructField("stock_status", S),
        T.StructField("date_modified", T.TimestampNTZType()),
    ]),
    "catalog_variations": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("parent_id", T.LongType()),
        T.StructField("status", S), T.StructField("sku", S),
        T.StructField("price", S), T.StructField("regular_price", S),
        T.StructField("manage_stock", T.BooleanType()),
        T.StructField("stock_quantity", T.LongType()),
        T.StructField("stock_status", S),
        T.StructField("attributes", T.ArrayType(T.StructType([
            T.StructField("name", S), T.StructField("option", S),
        ]))),
    ]),
    "branch_stock": T.StructType([
        T.StructField("row_id", T.LongType()), T.StructField("location", S),
        T.StructField("source_file", S), T.StructField("title", S),
        T.StructField("size", S), T.StructField("sku", S), T.StructField("quantity", S),
    ]),
    "stock_snapshot_rows": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("taken_at", T.TimestampNTZType()),
        T.StructField("category", S), T.StructField("product", S), T.StructField("sku", S),
        T.StructField("stock", S), T.StructField("price", S),
        T.StructField("status", S), T.StructField("size", S),
    ]),
    "stock_locations": T.StructType([
        T.StructField("location", S), T.StructField("priority", T.IntegerType()),
        T.StructField("city", S),
    ]),
    "courier_areas": T.StructType([
        T.StructField("city_id", T.LongType()), T.StructField("city_name", S),
        T.StructField("zones", T.ArrayType(T.StructType([
            T.StructField("zone_id", T.LongType()), T.StructField("zone_name", S),
            T.StructField("areas", T.ArrayType(T.StructType([
                T.StructField("area_id", T.LongType()), T.StructField("area_name", S),
            ]))),
        ]))),
    ]),
    "holiday_ranges": T.StructType([
        T.StructField("entry_id", T.LongType()), T.StructField("start_day", T.DateType()),
        T.StructField("end_day", T.DateType()), T.StructField("action", S),
        T.StructField("note", S),
    ]),
    "delivery_dumps": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("pasted_at", T.TimestampNTZType()),
        T.StructField("text", S),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_export_files(spark: SparkSession, folder: str, multi_line: bool = True) -> DataFrame:
    """Order exports landed as CSV files with header rows, as raw export lines.

    Each export has its own folder ``source_file=<name>`` below ``folder``, so a
    line knows its export from where it was read.  Every cell is read as text and
    unchanged; an empty cell is null, a quoted empty one is empty text.

    A file can be split over tasks only with ``multi_line=False``, for exports
    whose cells hold no line breaks.
    """
    schema = SCHEMAS["order_export_lines"]
    reader = spark.read.schema(T.StructType([T.StructField(name, S) for name in schema.names]))
    cells = reader.csv(folder, header=True, enforceSchema=False, escape='"', multiLine=multi_line, nullValue=EMPTY_CELL, emptyValue="")
    return cells.withColumn("line_seq", cells["line_seq"].cast("long"))
