"""The courier's city / zone / area list and matching addresses against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartflow.functions.similarity import match_score, normalize_for_match
from kartflow.functions.text import trim_ws
from kartflow.operators.matching import fuzzy_best_match

CITY_MIN_SCORE = 85.0
ZONE_MIN_SCORE = 75.0
AREA_MIN_SCORE = 90.0


def flatten_gazetteer(areas: DataFrame) -> DataFrame:
    """City -> zone -> area tree to one row per area; cities without zones
    and zones without areas keep a row with null below them."""
    zones = areas.select("city_id", trim_ws(F.col("city_name")).alias("city"), F.explode_outer("zones").alias("z"))
    rows = zones.select(
        "city_id", "city", F.col("z.zone_id").alias("zone_id"), trim_ws(F.col("z.zone_name")).alias("zone"),
        F.explode_outer("z.areas").alias("a"),
    )
    return rows.select(
        "city_id", "city", "zone_id", "zone",
        F.col("a.area_id").alias("area_id"), trim_ws(F.col("a.area_name")).alias("area"),
    )


def _best(pairs: DataFrame, keys, name_col: str, id_col: str, score: F.Column, min_score: float, out: str) -> DataFrame:
    """Per key group, the name scoring highest strictly above ``min_score``
    (ties to the smallest name, then id)."""
    scored = pairs.withColumn("_s", score).where(F.col("_s") > min_score)
    best = scored.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_s")).alias("neg"), F.col(name_col).alias("name"), F.col(id_col).alias("id"))).alias("_b")
    )
    return best.select(*keys, F.col("_b.name").alias(out), F.col("_b.id").alias(id_col))


def _containment_score(address_norm: F.Column, area_norm: F.Column) -> F.Column:
    """100 when the area's tokens appear as whole tokens, in order, in the address."""
    padded = F.concat(F.lit(" "), address_norm, F.lit(" "))
    inside = padded.contains(F.concat(F.lit(" "), area_norm, F.lit(" ")))
    return F.when((area_norm != "") & inside, F.lit(100.0))


def resolve_gazetteer(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Correct the zone and find the area of (city, zone, address) triples.

    City: exact name, else the best fuzzy match above 85 (an exact,
    length-blocked similarity join).  Zone: best above 75 among that city's
    zones; it replaces the typed zone.  Area: best above 90 among that zone's
    areas against the whole address, an area named as whole tokens in the
    address scoring 100.  The city itself is never rewritten; all cities of its name count.  Zones and
    areas are joined by their parent id, so no step compares everything with
    everything.
    """
    triples = places.select("city", "zone", "address").distinct()
    cities = gazetteer.select(F.col("city").alias("g_city")).distinct()
    city_vals = triples.select("city").distinct().where(F.col("city").isNotNull())
    exact = city_vals.join(cities, city_vals["city"] == cities["g_city"]).select("city", "g_city")
    open_cities = city_vals.join(exact, "city", "left_anti")
    fuzzy = fuzzy_best_match(
        open_cities.select(F.col("city").alias("left_key")), cities, "left_key", "g_city", CITY_MIN_SCORE, strict=True
    ).select(F.col("left_key").alias("city"), F.col("best_key").alias("g_city"))
    city_map = exact.unionByName(fuzzy)

    zones = gazetteer.where(F.col("zone_id").isNotNull()).select(F.col("city").alias("g_city"), "zone_id", F.col("zone").alias("g_zone")).distinct()
    zone_vals = triples.select("city", "zone").distinct().join(city_map, "city")
    zpairs = zone_vals.join(zones, "g_city")
    zscore = match_score(normalize_for_match(F.col("zone")), normalize_for_match(F.col("g_zone")))
    zone_map = _best(zpairs, ["city", "zone"], "g_zone", "zone_id", zscore, ZONE_MIN_SCORE, "zone_resolved")

    areas = gazetteer.where(F.col("area_id").isNotNull()).select("zone_id", "area_id", F.col("area").alias("g_area")).distinct()
    addr = triples.join(zone_map.select("city", "zone", "zone_id"), ["city", "zone"])
    apairs = addr.join(areas, "zone_id")
    an, gan = normalize_for_match(F.col("address")), normalize_for_match(F.col("g_area"))
    ascore = F.coalesce(_containment_score(an, gan), match_score(an, gan))
    area_map = _best(apairs, ["city", "zone", "address"], "g_area", "area_id", ascore, AREA_MIN_SCORE, "area")
    out = triples.join(zone_map.select("city", "zone", "zone_resolved"), ["city", "zone"], "left")
    a = area_map.select(F.col("city").alias("_c"), F.col("zone").alias("_z"), F.col("address").alias("_a"), "area")
    cond = F.col("city").eqNullSafe(F.col("_c")) & F.col("zone").eqNullSafe(F.col("_z")) & F.col("address").eqNullSafe(F.col("_a"))
    return out.join(a, cond, "left").select("city", "zone", "address", "zone_resolved", "area")
