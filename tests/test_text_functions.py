import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kartflow.functions.geo import extract_zone, normalize_city
from kartflow.functions.text import (
    first_number, format_contact, normalize_phone, parse_wall_clock, split_product_name, title_case,
)


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_title_case_breaks_at_non_letters(spark):
    out = _one_col(spark, ["sher-e-bangla nagar", "cox's bazar", "MIRPUR 10", None, ""], title_case)
    assert out == ["Sher-E-Bangla Nagar", "Cox'S Bazar", "Mirpur 10", None, ""]


def test_first_number(spark):
    vals = ["1250", "1,250.00", "Tk. 1,250", "৳1250", "n/a", "-1", "2.0", None, ""]
    out = _one_col(spark, vals, lambda c: first_number(c))
    assert out == [Decimal("1250"), Decimal("1250"), Decimal("1250"), Decimal("1250"), Decimal("0"),
                   Decimal("-1"), Decimal("2"), Decimal("0"), Decimal("0")]


def test_parse_wall_clock_formats(spark):
    vals = ["2026-03-04 14:22:10", "2026-03-04T14:22:10+06:00", "04/03/2026 14:22", "not available",
            None, "2026-02-30 10:00:00", "2026-03-04"]
    out = _one_col(spark, vals, parse_wall_clock)
    want = dt.datetime(2026, 3, 4, 14, 22, 10)
    assert out == [want, want, dt.datetime(2026, 3, 4, 14, 22), None, None, None, None]


def test_normalize_phone_examples_and_idempotence(spark):
    vals = ["+8801000000108", "1000000108", "01000-000108", None, "abc"]
    out = _one_col(spark, vals, normalize_phone)
    assert out == ["8801000000108", "01000000108", "01000000108", "", ""]
    again = _one_col(spark, out, normalize_phone)
    assert again == out


def test_normalize_city(spark):
    vals = ["BD-13", "BD-10", "bd13", "chattogram", "brahmanbaria", "some city", None, " Narsinghdi "]
    out = _one_col(spark, vals, normalize_city)
    assert out == ["Dhaka", "Chattogram", "Dhaka", "Chittagong", "B. Baria", "Some City", "", "Narshingdi"]


def test_extract_zone_list_order(spark):
    vals = ["Sector 4, Uttara, Dhaka", "House 1, Uttara West", "", None, "nan", "Banani and Mirpur", "Mirpur10"]
    out = _one_col(spark, vals, extract_zone)
    assert out == ["Uttara", "Uttara", "", "", "", "Mirpur", ""]


def test_split_product_name(spark):
    df = spark.createDataFrame([("Drop Shoulder - Black - L",), ("Plain Product",), (None,)], "n string")
    base, size = split_product_name(F.col("n"))
    rows = df.select(base, size).collect()
    assert [tuple(r) for r in rows] == [("Drop Shoulder - Black", "L"), ("Plain Product", "N/A"), (None, "N/A")]


def test_format_contact(spark):
    vals = ["john  smith", "HOUSE 5,, road 3 ,dhaka", "Rahim McDonald", " , ", "  ", None, "st."]
    out = _one_col(spark, vals, format_contact)
    assert out == ["John Smith", "House 5, Road 3, Dhaka", "Rahim McDonald", "", "", "", "St."]
