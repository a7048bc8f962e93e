"""Repairs of the raw zone: airline identities, missing continents and missing distances.

Each repair first reduces the zone to one row per name, code or airport, stores
that lookup, and joins it back to the rows. The lookup is broadcast after a
size check, so zone rows are not shuffled and a hub or a large airline cannot
become a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.config import DISTANCE
from skytally.functions import haversine_km, is_decimal_text, round_half_up, sentinel_to_null
from skytally.operators import asc, broadcast_if_small, desc, top_rows
from skytally.plans import raw_zone
from skytally.plans.zone_reports import RAW_NULLED_SQL

_ENDS = ("origin", "destination")


def _only(value: str) -> Column:
    """The group's one distinct value; NULL when it has none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value)).alias(value)


def airline_identity(raw: DataFrame) -> DataFrame:
    """Raw rows with missing airline codes filled in from their names, and one spelling per code.

    A name gives a code if all its rows with a code agree on it; letter case,
    outer and repeated spaces do not matter. Each code then takes the spelling
    used by most flights, ties to the smallest. `code_filled` marks filled rows.
    """
    name = F.lower(F.regexp_replace(F.trim("airline_name"), " +", " "))
    rows = raw_zone.prepare(raw).withColumn("name_key", F.nullif(name, F.lit("")))
    codes = rows.where("name_key is not null").groupBy("name_key").agg(_only("airline_icao")).where("airline_icao is not null")
    codes = codes.withColumnRenamed("airline_icao", "named_code").checkpoint()
    filled = rows.join(broadcast_if_small(codes), "name_key", "left").withColumns(
        {
            "airline_icao": F.coalesce("airline_icao", "named_code"),
            "code_filled": F.col("airline_icao").isNull() & F.col("named_code").isNotNull(),
        }
    )
    used = filled.where("airline_icao is not null and name_key is not null").groupBy("airline_icao", "airline_name").agg(F.count_distinct("id").alias("flights"))
    spelling = top_rows(used, [desc("flights"), asc("airline_name")], by=["airline_icao"])
    spelling = spelling.select("airline_icao", F.col("airline_name").alias("spelling")).checkpoint()
    named = filled.join(broadcast_if_small(spelling), "airline_icao", "left")
    return named.withColumn("airline_name", F.when(F.col("airline_icao").isNull(), F.col("airline_name")).otherwise(F.col("spelling"))).select(
        *raw.columns, "code_filled"
    )


def route_data(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Raw rows with missing continents and distances filled in; `repaired` marks changed rows.

    A continent comes from other rows with the same airport code, if they agree
    on one. A distance that is no number is computed from the coordinates in
    `airports`, in km with two decimals. What cannot be filled in is NULL, and
    all other columns stay as they are.
    """
    ends = F.inline(F.array(*(F.struct(sentinel_to_null(F.col(f"{end}_airport_iata")).alias("iata"), sentinel_to_null(F.col(f"{end}_airport_continent")).alias("continent")) for end in _ENDS)))
    continents = raw.select(ends).where("iata is not null and continent is not null").groupBy("iata").agg(_only("continent"))
    lookup = airports.select("iata", "latitude", "longitude").join(continents, "iata", "full").checkpoint()
    lookup = broadcast_if_small(lookup.where(F.col("iata").isNotNull()))
    rows = raw
    for end in _ENDS:
        side = lookup.select(F.struct("*").alias(end), F.col("iata").alias(f"{end}_code"))
        rows = rows.join(side, sentinel_to_null(F.col(f"{end}_airport_iata")) == F.col(f"{end}_code"), "left")
    kept = F.coalesce(is_decimal_text(F.col(DISTANCE)), F.lit(False))
    computed = round_half_up(haversine_km(*(F.col(f"{end}.{c}") for end in _ENDS for c in ("latitude", "longitude"))))
    # Written with two decimals, as in the rest of the zone, never in scientific notation.
    new = {DISTANCE: F.when(kept, F.col(DISTANCE)).otherwise(computed.cast("decimal(12,2)").cast("string"))}
    repaired = ~kept & computed.isNotNull()
    for end in _ENDS:
        stored = sentinel_to_null(F.col(f"{end}_airport_continent"))
        new[f"{end}_airport_continent"] = F.coalesce(stored, F.col(f"{end}.continent"))
        repaired = repaired | (stored.isNull() & F.col(f"{end}.continent").isNotNull())
    return rows.select(*(new.get(c, F.col(c)).alias(c) for c in raw.columns), repaired.alias("repaired"))


# Expected results as SQL (DuckDB dialect) over the tables registered under their names.
AIRLINE_IDENTITY_SQL = RAW_NULLED_SQL + """
, k AS (SELECT *, nullif(lower(regexp_replace(trim(airline_name, ' '), ' +', ' ', 'g')), '') AS name_key FROM rf)
, codes AS (
  SELECT name_key, any_value(airline_icao) AS code FROM k
  WHERE name_key IS NOT NULL GROUP BY 1 HAVING count(DISTINCT airline_icao) = 1
), filled AS (
  SELECT k.* EXCLUDE (airline_icao), coalesce(airline_icao, code) AS airline_icao,
         airline_icao IS NULL AND code IS NOT NULL AS code_filled
  FROM k LEFT JOIN codes USING (name_key)
), spelling AS (
  SELECT airline_icao, airline_name AS best FROM filled WHERE airline_icao IS NOT NULL AND name_key IS NOT NULL
  GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY airline_icao ORDER BY count(DISTINCT id) DESC, airline_name) = 1
)
SELECT id, date, hour, airline_icao, CASE WHEN airline_icao IS NULL THEN airline_name ELSE best END AS airline_name, code_filled
FROM filled LEFT JOIN spelling USING (airline_icao)
"""

ROUTE_DATA_SQL = RAW_NULLED_SQL + """
, seen AS (
  SELECT origin_airport_iata AS iata, origin_airport_continent AS continent FROM rf
  UNION ALL SELECT destination_airport_iata, destination_airport_continent FROM rf
), known AS (SELECT iata, any_value(continent) AS continent FROM seen GROUP BY 1 HAVING count(DISTINCT continent) = 1)
, j AS (
  SELECT rf.*, ko.continent AS o_new, kd.continent AS d_new,
         CASE WHEN o.latitude + o.longitude + d.latitude + d.longitude IS NOT NULL THEN round(2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(d.latitude - o.latitude) / 2), 2)
           + cos(radians(o.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - o.longitude) / 2), 2)))), 2) END AS computed
  FROM rf LEFT JOIN airports o ON o.iata = origin_airport_iata LEFT JOIN airports d ON d.iata = destination_airport_iata
  LEFT JOIN known ko ON ko.iata = origin_airport_iata LEFT JOIN known kd ON kd.iata = destination_airport_iata
)
SELECT id, date, hour, coalesce(origin_airport_continent, o_new) AS origin_airport_continent,
       coalesce(destination_airport_continent, d_new) AS destination_airport_continent,
       coalesce(dist, computed) AS distance_origine_destination_airports_km,
       (origin_airport_continent IS NULL AND o_new IS NOT NULL) OR (destination_airport_continent IS NULL AND d_new IS NOT NULL)
         OR (dist IS NULL AND computed IS NOT NULL) AS repaired
FROM j
"""
