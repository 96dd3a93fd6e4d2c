"""Row filters for the sales and stock views, and column profiling that
decides which filters an export can offer."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kartflow.functions.text import parse_wall_clock, trim_ws
from kartflow.functions.times import day_literal

SKIPPED_COLUMNS = ["filter_identity", "clean_product", "display_name", "label"]
IDENTIFIER_WORDS = [
    "id", "phone", "mobile", "cell", "address", "street", "url", "email", "zip", "postal",
    "lat", "lon", "longitude", "latitude",
]
DATE_SHARE = 0.7
MAX_CATEGORIES = 50


def filter_date_range(sales: DataFrame, start=dt.date(2026, 4, 1), end=dt.date(2026, 4, 30)) -> DataFrame:
    """Lines from ``start`` 00:00 up to (not including) the day after ``end``."""
    lo = day_literal(start).cast("timestamp_ntz")
    hi = F.date_add(day_literal(end), 1).cast("timestamp_ntz")
    return sales.where((F.col("order_ts") >= lo) & (F.col("order_ts") < hi))


def _in(col: str, values) -> Column:
    return F.col(col).isin(list(values)) if values else F.lit(True)


def filter_hierarchy(sales: DataFrame, categories=("Jeans",), sub_categories=("Drop Shoulder",),
                     identities=(), sizes=("M", "L")) -> DataFrame:
    """(category or sub-category selected) and identity and size selected;
    an empty list selects everything, and both category lists empty pass all."""
    if categories or sub_categories:
        first = F.lit(False)
        if categories:
            first = first | F.col("category").isin(list(categories))
        if sub_categories:
            first = first | F.col("sub_category").isin(list(sub_categories))
    else:
        first = F.lit(True)
    cond = first & _in("identity", identities) & _in("size", sizes)
    return sales.where(F.coalesce(cond, F.lit(False)))


def filter_or_all(df: DataFrame, predicate) -> DataFrame:
    """Rows where ``predicate`` holds; every row when it holds for none or
    cannot be evaluated (e.g. it names a missing column).

    Whether anything matched is one boolean aggregate, used as a scalar
    subquery.
    """
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    try:
        flagged = df.withColumn("_hit", F.coalesce(pred.cast("boolean"), F.lit(False)))
    except AnalysisException:
        return df
    any_hit = flagged.agg(F.bool_or("_hit")).scalar()
    return flagged.where(F.col("_hit") | ~F.coalesce(any_hit, F.lit(False))).drop("_hit")


def _parses_as_date(c) -> Column:
    s = trim_ws(c)
    date_only = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & s.try_cast("date").isNotNull()
    return date_only | parse_wall_clock(s).isNotNull()


def profile_columns(df: DataFrame) -> DataFrame:
    """Label columns ``date``, ``numeric`` or ``categorical`` for filtering.

    Native types decide first.  Text columns with identifier-like names are
    skipped; other text is a date when over 70% of its values parse as one,
    else categorical when it has few distinct values.
    """
    labels, text_cols = {}, []
    for field in df.schema.fields:
        name = field.name
        low = name.lower()
        if name.startswith("_") or low in SKIPPED_COLUMNS:
            continue
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            labels[name] = "date"
        elif isinstance(field.dataType, T.NumericType):
            labels[name] = "numeric"
        elif isinstance(field.dataType, T.StringType):
            if not any(w in low for w in IDENTIFIER_WORDS):
                text_cols.append(name)
    fixed = df.sparkSession.createDataFrame([(k, v) for k, v in labels.items()], "column_name string, kind string")
    if not text_cols:
        return fixed
    # every column's values in one pass: each distinct value is counted once and read as a date once
    stacked = df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols))))
    values = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.when(F.col("value").isNotNull(), F.col("n"))
    stats = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(filled), F.lit(0)).alias("filled"), F.count("value").alias("distinct"),
        F.coalesce(F.sum(F.when(_parses_as_date(F.col("value")), F.col("n"))), F.lit(0)).alias("dates"))
    limit = F.least(F.lit(MAX_CATEGORIES), F.greatest(F.lit(2), F.floor(F.col("rows") * 0.3)))
    kind = F.when((F.col("filled") > 0) & (F.col("dates") > F.col("filled") * DATE_SHARE), F.lit("date")).when(
        F.col("distinct") < limit, F.lit("categorical"))
    # a table without rows has no value to count: all its text columns are categorical
    empty = df.sparkSession.createDataFrame([(c,) for c in text_cols], "column_name string").join(stats, "column_name", "left")
    return fixed.unionByName(empty.select("column_name", F.when(F.col("rows").isNull(), F.lit("categorical")).otherwise(kind).alias("kind")).where(
        F.col("kind").isNotNull()))


def filter_by_profile(df: DataFrame, profile_rows, spec: dict) -> DataFrame:
    """Apply date ranges, value lists and inclusive numeric ranges, only on
    columns the profile labelled with the matching kind.  The filters apply
    one after the other; one that matches none of the rows left is passed over.

    ``profile_rows`` is the small (one row per column) output of
    ``profile_columns`` as ``[(column, kind)]``; ``spec`` maps a column to
    ``("date", start, end)``, ``("values", [..])`` or ``("numeric", lo, hi)``.
    """
    kinds, conditions = dict(profile_rows), []
    for col, rule in spec.items():
        kind = kinds.get(col)
        if rule[0] == "date" and kind == "date":
            ts = F.col(col) if not isinstance(df.schema[col].dataType, T.StringType) else F.coalesce(
                parse_wall_clock(F.col(col)), trim_ws(F.col(col)).try_cast("date").cast("timestamp_ntz")
            )
            conditions.append(F.to_date(ts).between(day_literal(rule[1]), day_literal(rule[2])))
        elif rule[0] == "values" and kind == "categorical":
            conditions.append(F.col(col).isin(list(rule[1])))
        elif rule[0] == "numeric" and kind == "numeric":
            conditions.append(F.col(col).between(rule[1], rule[2]))
    return filter_each_or_all(df, conditions)


def filter_each_or_all(df: DataFrame, conditions: list[Column]) -> DataFrame:
    """Apply the conditions one after the other, passing over those that none of the rows left meets.

    Which ones those are follows from the combinations of conditions that rows
    meet, so the table is read once for all conditions and once for the rows.
    """
    if not conditions:
        return df
    marked = df.withColumn("_met", F.array(*(F.coalesce(c, F.lit(False)) for c in conditions)))
    start = F.struct(F.col("left"), F.array().cast("array<int>").alias("used"))

    def apply(state, i):
        met = F.filter(state["left"], lambda combination: F.get(combination, i))
        return F.when(F.size(met) > 0, F.struct(met.alias("left"), F.concat(state["used"], F.array(i)).alias("used"))).otherwise(state)

    numbers = F.array(*(F.lit(i) for i in range(len(conditions))))
    used = marked.agg(F.collect_set("_met").alias("left")).select(F.aggregate(numbers, start, apply, lambda state: state["used"])).scalar()
    return marked.withColumn("_used", used).where(F.forall("_used", lambda i: F.get("_met", i))).drop("_met", "_used")
