"""Text cleaning expressions shared by every job.

All functions take and return Columns and run inside Spark's generated
code; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a string.
_OUTER_WS = r"(?U)^\s+|\s+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Trim Unicode white space (tabs, no-break spaces, ...) at both ends."""
    return F.regexp_replace(col_(c), _OUTER_WS, "")


def clean_text(c) -> Column:
    """Trimmed text with the empty string turned into null."""
    return F.nullif(trim_ws(c), F.lit(""))


def collapse_ws(c) -> Column:
    """Runs of white space become one space; the ends are trimmed."""
    return trim_ws(F.regexp_replace(col_(c), r"(?U)\s+", " "))


def title_case(c) -> Column:
    """Upper-case a letter at the start or after a non-letter, lower the rest.

    ``initcap`` only breaks words at spaces (``Sher-e-bangla``); this splits
    the text into letter and non-letter runs and capitalizes each letter run,
    so ``cox's bazar`` becomes ``Cox'S Bazar`` and ``sher-e-bangla`` becomes
    ``Sher-E-Bangla``.
    """
    runs = F.regexp_extract_all(col_(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))),
    )
    return F.when(col_(c).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def first_number(c, dtype: str = "decimal(18,4)") -> Column:
    """First signed number in the text after removing commas, else 0.

    ``Tk. 1,250`` -> 1250, ``৳1250`` -> 1250, ``2.0`` -> 2, ``n/a`` -> 0,
    ``-1`` -> -1.  Only ASCII digits count as number digits.
    """
    no_commas = F.regexp_replace(col_(c), ",", "")
    token = F.regexp_extract(no_commas, r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", 0)
    return F.coalesce(F.nullif(token, F.lit("")).try_cast(dtype), F.lit(0).cast(dtype))


def digits_as_bigint(c) -> Column:
    """All ASCII digits of the text as a bigint (``#100234`` -> 100234), else null."""
    digits = F.regexp_replace(col_(c), r"[^0-9]", "")
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def parse_wall_clock(c) -> Column:
    """Parse an export timestamp as shop wall clock (timestamp_ntz).

    Accepted: ``yyyy-MM-dd HH:mm:ss``; ISO ``yyyy-MM-ddTHH:mm:ss`` with an
    optional fraction and offset (the offset is dropped, the wall clock
    kept); ``dd/MM/yyyy HH:mm``.  Anything else, or an impossible date,
    gives null.  The shape is checked by one pattern each, then the text is
    cast (casting to timestamp_ntz keeps the wall clock and ignores zones).
    """
    s = trim_ws(c)
    space_form = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    iso_form = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(?:Z|[+-][0-9]{2}:?[0-9]{2})?$"
    dmy_form = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
    return (
        F.when(s.rlike(space_form), s.try_cast("timestamp_ntz"))
        .when(s.rlike(iso_form), F.regexp_extract(s, iso_form, 1).try_cast("timestamp_ntz"))
        .when(s.rlike(dmy_form), F.regexp_replace(s, dmy_form, "$3-$2-$1 $4:$5:00").try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def normalize_phone(c) -> Column:
    """Digits-only customer key.

    Every non-digit is removed (Unicode digits count as digits); nothing left
    or null gives ''.  A leading ``0`` is added unless the digits already
    start with ``0`` or ``88``.  Idempotent.
    """
    digits = F.coalesce(F.regexp_replace(col_(c), r"(?U)\D", ""), F.lit(""))
    return (
        F.when(digits == "", F.lit(""))
        .when(digits.startswith("0") | digits.startswith("88"), digits)
        .otherwise(F.concat(F.lit("0"), digits))
    )


def customer_phone(c) -> Column:
    """Phone number as a customer's key, whether typed with country code or not.

    ``+8801000000108``, ``1000000108`` and ``01000-000108`` are one customer;
    no digits or null gives ''.
    """
    local = F.regexp_replace(normalize_phone(c), "^88", "")
    return F.when(normalize_phone(c) == "", F.lit("")).when(local.startswith("0"), local).otherwise(F.concat(F.lit("0"), local))


def normalize_sku(c) -> Column:
    """SKU join key: ASCII letters and digits only, upper-cased ('' when none)."""
    return F.upper(F.coalesce(F.regexp_replace(col_(c), r"[^A-Za-z0-9]", ""), F.lit("")))


def normalize_size(c) -> Column:
    """Size join key: trimmed, trailing ``.0`` removed; no-size spellings -> null."""
    s = F.regexp_replace(trim_ws(c), r"\.0$", "")
    return F.when(
        s.isNull() | (s == "") | F.lower(s).isin("no_size", "no size", "nosize", "no-size"),
        F.lit(None).cast("string"),
    ).otherwise(s)


def split_last_dash(c):
    """(base, size) split at the last ' - '; size is null when there is none."""
    name = col_(c)
    has_sep = F.instr(name, " - ") > 0
    base = F.when(has_sep, F.regexp_extract(name, r"(?s)^(.*) - ", 1)).otherwise(name)
    size = F.when(has_sep, F.regexp_extract(name, r"(?s)^.* - (.*)$", 1))
    return base, size


def split_product_name(c):
    """(base_product, size) of a product name.

    Split at the last ' - '; both parts trimmed.  Without a separator the base
    is the whole name trimmed and the size 'N/A'; a null name gives a null base
    and size 'N/A'.
    """
    base, size = split_last_dash(c)
    return trim_ws(base), F.coalesce(trim_ws(size), F.lit("N/A"))


def base_product(c) -> Column:
    return split_product_name(c)[0]


def format_contact(c) -> Column:
    """Tidy a name or address for a message.

    White space and repeated commas become single ones.  Words typed in one
    case only get a capital first letter; words in mixed case stay as their
    owner writes them.  Null or blank gives ''.
    """
    text = F.regexp_replace(F.coalesce(col_(c), F.lit("")), r"(?U)\s*,[\s,]*", ", ")
    words = F.filter(F.split(text, r"(?U)\s+"), lambda w: w != "")
    tidy = lambda w: F.when((w == F.lower(w)) | (w == F.upper(w)), F.initcap(w)).otherwise(w)
    return F.trim(F.array_join(F.transform(words, tidy), " "), F.lit(", "))


def format_address_parts(*parts) -> Column:
    """Formatted non-blank address parts, one per line."""
    return F.array_join(F.filter(F.array(*map(format_contact, parts)), lambda p: p != ""), "\n")
