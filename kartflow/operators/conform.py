"""Bring exports with differing headers into one canonical schema.

A profile describes an export kind: for each role, what its column may be
called.  Headers and names are compared as sets of words, so order, case and
punctuation do not matter, and the closest pairs are matched first.  Only column
names are looked at; the data is then one ``select`` per export.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANONICAL = ["order_id", "date", "status", "name", "phone", "address", "city", "product", "sku", "size", "qty", "price", "total", "payment", "location"]

#: Export kind -> role -> names; a role marked with ``*`` must be found.
PROFILES = {
    "order": {
        "order_id*": ["order number", "order id"], "date": ["order date", "created"], "status": ["order status"], "phone": ["phone", "mobile"],
        "product*": ["item name", "product name"], "sku": ["sku"], "qty*": ["quantity", "qty"], "price*": ["item cost", "unit price"],
    },
    "messaging": {
        "order_id": ["order number", "order id"], "name*": ["customer name", "full name"], "phone*": ["phone", "mobile"],
        "address": ["shipping address", "address"], "city": ["city"], "product*": ["item name", "product name"], "qty": ["quantity", "qty"],
        "price": ["item cost", "unit price"], "total": ["order total"], "payment": ["payment method"],
    },
    "courier": {
        "order_id*": ["order number", "merchant order id"], "name*": ["customer name", "recipient name"], "phone*": ["phone", "recipient phone"],
        "address*": ["shipping address", "recipient address"], "city": ["city", "recipient city"], "product": ["item name", "item description"],
        "qty": ["quantity", "item quantity"], "total": ["order total", "amount to collect"], "payment": ["payment method"],
    },
    "inventory": {
        "product*": ["title", "item name", "product name"], "size": ["size"], "sku": ["sku"], "qty*": ["quantity", "stock"],
        "location": ["location", "branch"],
    },
}
#: Share of the words that a header and a name must have in common.
MIN_LIKENESS = 0.5


def _words(name: str) -> frozenset:
    return frozenset(re.findall(r"[^\W_]+", name.lower()))


def match_headers(headers: list[str], profile: dict[str, list[str]]) -> dict[str, str]:
    """Role -> header.  The likest pair is matched first (ties: profile order, then column order); no header serves two roles."""
    pairs = []
    for r, (role, names) in enumerate(profile.items()):
        for h, header in enumerate(headers):
            own = _words(header)
            likeness = max(len(own & _words(n)) / max(1, len(own | _words(n))) for n in names)
            if likeness >= MIN_LIKENESS:
                pairs.append((-likeness, r, h, role.rstrip("*"), header))
    found: dict[str, str] = {}
    for _, _, _, role, header in sorted(pairs):
        if role not in found and header not in found.values():
            found[role] = header
    missing = [role.rstrip("*") for role in profile if role.endswith("*") and role.rstrip("*") not in found]
    if missing:
        raise ValueError(f"no column found for {', '.join(missing)} among {', '.join(headers)}")
    return found


def conform(export: DataFrame, kind: str, key_col: str) -> DataFrame:
    """One export in the canonical schema: its kind, its key and every role as text, null where it has no column."""
    found = match_headers([c for c in export.columns if c != key_col], PROFILES[kind])
    column = lambda role: (F.col(f"`{found[role]}`") if role in found else F.lit(None)).cast("string").alias(role)
    return export.select(F.lit(kind).alias("export_kind"), F.col(key_col).cast("string").alias("record_key"), *map(column, CANONICAL))


def conform_exports(order_exports: DataFrame, stock_sheets: DataFrame) -> DataFrame:
    """Order lines as order, messaging and courier exports, then the stock sheets as inventory exports."""
    parts = [conform(order_exports, kind, "line_seq") for kind in ("order", "messaging", "courier")]
    return reduce(DataFrame.unionByName, [*parts, conform(stock_sheets, "inventory", "row_id")])


def ranked(df: DataFrame, order_by, limit: int | None = None) -> DataFrame:
    """Sort a report (a total order is the caller's job) with an optional limit."""
    out = df.orderBy(*order_by)
    return out.limit(limit) if limit else out
