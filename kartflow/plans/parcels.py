"""Courier and messaging jobs over a tables folder: ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartflow.functions.geo import extract_zone, normalize_city
from kartflow.functions.text import normalize_phone
from kartflow.operators import gazetteer as G
from kartflow.operators import messaging as M
from kartflow.operators import parcels as P
from kartflow.plans.sales import CLASSIFY_CATEGORY_SQL as _CLASSIFY_CATEGORY_SQL
from kartflow.plans.sales import ORDER_LINES_SQL as _ORDER_LINES_SQL
from kartflow.plans.sales import order_lines
from kartflow.sources.sinks import write_table
from kartflow.sources.tables import read_table


def gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.flatten_gazetteer(read_table(spark, tables_dir, "courier_areas"))


def flatten_gazetteer(spark, tables_dir):
    return gazetteer(spark, tables_dir)


def normalize_phones(spark, tables_dir):
    vals = order_lines(spark, tables_dir).select("phone").distinct()
    return vals.select("phone", normalize_phone(F.col("phone")).alias("clean_phone"))


def normalize_cities(spark, tables_dir):
    lines = order_lines(spark, tables_dir)
    vals = lines.select(F.col("state").alias("value")).unionByName(lines.select(F.col("city").alias("value"))).distinct()
    return vals.select("value", normalize_city(F.col("value")).alias("city"))


def extract_zones(spark, tables_dir):
    vals = order_lines(spark, tables_dir).select("address").distinct()
    return vals.select("address", extract_zone(F.col("address")).alias("zone"))


def _keyed(spark, tables_dir, materialize: bool = False):
    return P.with_parcel_key(order_lines(spark, tables_dir, materialize))


def parcel_amounts(spark, tables_dir):
    return P.parcel_amounts(_keyed(spark, tables_dir))


def parcel_payment_note(spark, tables_dir):
    return P.parcel_payment_note(_keyed(spark, tables_dir))


def parcel_description(spark, tables_dir):
    keyed = _keyed(spark, tables_dir, materialize=True)
    return P.parcel_description(keyed, P.parcel_payment_note(keyed))


def resolve_gazetteer(spark, tables_dir):
    stage = P.destination_stage(P.first_rows(_keyed(spark, tables_dir, materialize=True)))
    return G.resolve_gazetteer(stage, gazetteer(spark, tables_dir))


def parcel_destination(spark, tables_dir):
    return P.parcel_destination(_keyed(spark, tables_dir, materialize=True), gazetteer(spark, tables_dir))


def courier_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     store_name: str = P.DEFAULT_STORE) -> DataFrame:
    """Consolidate order lines into courier parcels and write the manifest."""
    manifest = P.courier_manifest(order_lines(spark, tables_dir, True), gazetteer(spark, tables_dir), store_name)
    return write_table(manifest, spark, "courier_manifest", out_dir)


def verification_links(spark, tables_dir):
    manifest = P.courier_manifest(order_lines(spark, tables_dir, True), gazetteer(spark, tables_dir))
    return P.verification_links(manifest)


def customer_digest(spark, tables_dir):
    return M.customer_digest(order_lines(spark, tables_dir, True))


def customer_messages(spark, tables_dir):
    return M.customer_messages(M.customer_digest(order_lines(spark, tables_dir, True)))


def write_message_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every customer's text block (recipient line, then chat link) as
    plain text, one block per customer, and return the written lines."""
    from kartflow.session import fresh_output

    blocks = M.customer_messages(M.customer_digest(order_lines(spark, tables_dir, True)))
    path = out_dir or fresh_output(spark, "message_text")
    blocks.select(F.col("text_block").alias("value")).write.mode("errorifexists").text(path)
    return spark.read.text(path)


# Reference SQL (DuckDB): each (parcel, order) once through its first line.
PARCEL_ORDERS_SQL = (
    "WITH l AS (SELECT *, coalesce(phone, 'order:' || CAST(order_id AS VARCHAR)) AS parcel_key FROM ("
    + _ORDER_LINES_SQL + ") o) "
    "SELECT parcel_key, order_id, min(line_seq) AS first_seq, arg_min_null(order_total, line_seq) AS order_total, "
    "arg_min_null(payment_method, line_seq) AS payment_method, "
    "coalesce(regexp_matches(lower(arg_min_null(payment_method, line_seq)), 'pay online|ssl|bkash'), false) AS paid "
    "FROM l GROUP BY parcel_key, order_id"
)

# Reference SQL: cash to collect over unpaid orders and the order ids, per parcel.
PARCEL_AMOUNTS_SQL = (
    "SELECT parcel_key, greatest(coalesce(sum(order_total) FILTER (WHERE NOT paid), 0), 0) AS amount_to_collect, "
    "coalesce(string_agg(CAST(order_id AS VARCHAR), ', ' ORDER BY first_seq) FILTER (WHERE order_id IS NOT NULL), '') "
    "AS merchant_order_ids FROM (" + PARCEL_ORDERS_SQL + ") p GROUP BY parcel_key"
)

# Reference SQL: per parcel, sorted paid labels and transaction ids.
PARCEL_PAYMENT_NOTE_SQL = (
    "WITH p AS (" + PARCEL_ORDERS_SQL + "), "
    "lab AS (SELECT parcel_key, coalesce(string_agg(DISTINCT CASE WHEN contains(lower(payment_method), 'bkash') "
    "THEN 'Paid by Bkash' ELSE 'Paid by SSL' END, ' / ' ORDER BY CASE WHEN contains(lower(payment_method), 'bkash') "
    "THEN 'Paid by Bkash' ELSE 'Paid by SSL' END) FILTER (WHERE paid), '') AS labels FROM p GROUP BY parcel_key), "
    "l AS (SELECT *, coalesce(phone, 'order:' || CAST(order_id AS VARCHAR)) AS parcel_key FROM (" + _ORDER_LINES_SQL + ") o), "
    "ids AS (SELECT parcel_key, coalesce(string_agg(DISTINCT trx_id, ', ' ORDER BY trx_id) "
    "FILTER (WHERE trx_id IS NOT NULL AND trim(trx_id) <> ''), '') AS ids FROM l GROUP BY parcel_key) "
    "SELECT lab.parcel_key, CASE WHEN labels <> '' AND ids <> '' THEN labels || ' - ' || ids "
    "WHEN labels <> '' THEN labels ELSE ids END AS payment_note "
    "FROM lab JOIN ids ON lab.parcel_key IS NOT DISTINCT FROM ids.parcel_key"
)

# Reference SQL: digits-only phone keys.
NORMALIZE_PHONES_SQL = (
    "WITH v AS (SELECT DISTINCT phone FROM (" + _ORDER_LINES_SQL + ") o), "
    "d AS (SELECT phone, coalesce(regexp_replace(phone, '\\P{Nd}', '', 'g'), '') AS digits FROM v) "
    "SELECT phone, CASE WHEN digits = '' THEN '' WHEN starts_with(digits, '0') OR starts_with(digits, '88') THEN digits "
    "ELSE '0' || digits END AS clean_phone FROM d"
)

# Reference SQL (DuckDB): the courier's area tree flattened, childless levels kept.
FLATTEN_GAZETTEER_SQL = r"""
WITH c AS (
  SELECT city_id, regexp_replace(city_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS city,
    CASE WHEN zones IS NULL OR len(zones) = 0 THEN [NULL] ELSE zones END AS zs
  FROM courier_areas
),
z AS (SELECT city_id, city, unnest(zs) AS z FROM c),
z2 AS (
  SELECT city_id, city, z.zone_id AS zone_id, regexp_replace(z.zone_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS zone,
    CASE WHEN z.areas IS NULL OR len(z.areas) = 0 THEN [NULL] ELSE z.areas END AS ar
  FROM z
),
a AS (SELECT city_id, city, zone_id, zone, unnest(ar) AS a FROM z2)
SELECT city_id, city, zone_id, zone, a.area_id AS area_id,
  regexp_replace(a.area_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS area
FROM a
"""


def _zone_case_sql() -> str:
    from kartflow.functions.geo import ZONES

    whens = " ".join(f"WHEN regexp_matches(a, '\\b{z.lower()}\\b') THEN '{z}'" for z in ZONES)
    return f"CASE {whens} ELSE '' END"


# Reference SQL (DuckDB): the first listed zone named in each distinct address.
EXTRACT_ZONES_SQL = (
    "WITH v AS (SELECT DISTINCT address FROM (" + _ORDER_LINES_SQL + ") o), "
    "w AS (SELECT address, lower(address) AS a FROM v) "
    "SELECT address, CASE WHEN a IS NULL OR regexp_replace(a, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') = '' OR a = 'nan' "
    "THEN '' ELSE " + _zone_case_sql() + " END AS zone FROM w"
)

# Reference SQL: a verification link per parcel with a salted reference code.
VERIFICATION_LINKS_SQL = (
    "WITH m AS (SELECT parcel_key, CASE WHEN merchant_order_ids = '' THEN 'N/A' ELSE merchant_order_ids END AS mid "
    "FROM (" + PARCEL_AMOUNTS_SQL + ") a) "
    "SELECT parcel_key, mid AS merchant_order_id, substr(sha256('salt-0|' || mid), 1, 8) AS code, "
    "'https://verify.example.invalid/order?id=' || replace(replace(mid, ',', '%2C'), ' ', '%20') || '&code=' "
    "|| substr(sha256('salt-0|' || mid), 1, 8) AS link FROM m"
)


def _district_values_sql() -> str:
    from kartflow.functions.geo import DISTRICT_CODES

    return ", ".join(f"('{code.replace('-', '')}', '{name.replace(chr(39), chr(39) * 2)}')" for code, name in DISTRICT_CODES.items())


# Reference SQL (DuckDB): district names for the distinct state and city values.
NORMALIZE_CITIES_SQL = (
    "WITH o AS (" + _ORDER_LINES_SQL + "), v AS (SELECT state AS value FROM o UNION SELECT city FROM o), "
    "codes(code, name) AS (VALUES " + _district_values_sql() + "), "
    "t AS (SELECT value, regexp_replace(value, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS t FROM v), "
    "x AS (SELECT t.*, lower(t) AS low, c.name AS district FROM t LEFT JOIN codes c ON c.code = replace(upper(t.t), '-', '')) "
    "SELECT value, CASE WHEN t IS NULL OR t = '' THEN '' WHEN district IS NOT NULL THEN district "
    "WHEN contains(low, 'brahmanbaria') THEN 'B. Baria' "
    "WHEN contains(low, 'narsingdi') OR contains(low, 'narsinghdi') THEN 'Narshingdi' "
    "WHEN contains(low, 'bagura') OR contains(low, 'bogura') THEN 'Bogra' "
    "WHEN contains(low, 'chattogram') THEN 'Chittagong' "
    "WHEN contains(low, 'cox') AND contains(low, 'bazar') THEN 'Cox''s Bazar' "
    "WHEN contains(low, 'chapainawabganj') THEN 'Chapainawabganj' "
    "ELSE array_to_string(list_transform(regexp_extract_all(t, '(\\p{L}+|\\P{L}+)'), "
    "lambda r: upper(r[1]) || lower(r[2:])), '') END AS city FROM x"
)

# Reference SQL: the item description printed on each parcel's label.
PARCEL_DESCRIPTION_SQL = (
    "WITH l AS (SELECT *, coalesce(phone, 'order:' || CAST(order_id AS VARCHAR)) AS parcel_key FROM (" + _ORDER_LINES_SQL + ") o), "
    "cc AS (" + _CLASSIFY_CATEGORY_SQL + "), "
    "r AS (SELECT l.parcel_key, l.line_seq, l.quantity, c.category, coalesce(l.item_name, '') || ' - ' || coalesce(l.sku, '') AS item, "
    "CAST(trunc(l.quantity) AS BIGINT) AS cnt FROM l JOIN cc c ON c.item_name IS NOT DISTINCT FROM l.item_name), "
    "it AS (SELECT parcel_key, category, item, sum(cnt) AS n, min(line_seq) AS seq FROM r GROUP BY parcel_key, category, item), "
    "ca AS (SELECT parcel_key, category, sum(n) AS n, min(seq) AS seq, "
    "string_agg(CASE WHEN n > 1 THEN item || ' (' || n || ' pcs)' ELSE item END, '; ' ORDER BY seq) AS items, "
    "arg_min(item, seq) AS first_item FROM it GROUP BY parcel_key, category), "
    "pp AS (SELECT parcel_key, string_agg(n || ' ' || category || ' = ' || items, '; ' ORDER BY seq) AS cats, "
    "arg_min(first_item, seq) AS first_item FROM ca GROUP BY parcel_key), "
    "tot AS (SELECT parcel_key, CAST(trunc(sum(quantity)) AS BIGINT) AS total FROM r GROUP BY parcel_key), "
    "nt AS (" + PARCEL_PAYMENT_NOTE_SQL + ") "
    "SELECT pp.parcel_key, tot.total AS item_quantity, CASE WHEN tot.total = 1 THEN pp.first_item || "
    "CASE WHEN coalesce(nt.payment_note, '') <> '' THEN '; ' || nt.payment_note ELSE '' END "
    "ELSE pp.cats || '; (' || tot.total || ' items' || CASE WHEN coalesce(nt.payment_note, '') <> '' "
    "THEN ' - ' || nt.payment_note ELSE '' END || ')' END AS item_desc "
    "FROM pp JOIN tot ON tot.parcel_key IS NOT DISTINCT FROM pp.parcel_key "
    "LEFT JOIN nt ON nt.parcel_key IS NOT DISTINCT FROM pp.parcel_key"
)
