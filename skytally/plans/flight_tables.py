"""Tables about single flights: one fact row each, and the history of their details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.config import SENTINEL
from skytally.functions import haversine_km, sentinel_to_null
from skytally.operators import broadcast_if_small, latest_per_key
from skytally.plans.feed_reports import first_delivery

_DETAILS = (
    "aircraft_model",
    "airline_name",
    "origin_airport_name",
    "destination_airport_name",
    "origin_airport_timezone_name",
    "destination_airport_timezone_name",
)
_LATEST = ("callsign", "airline_icao", "origin_airport_iata", "destination_airport_iata")


def _latest_known(name: str) -> Column:
    """The column's value at the latest sighting that has one."""
    value = F.when(~F.col(name).isin("", SENTINEL), F.col(name))
    return F.max(F.when(value.isNotNull(), F.struct("polled_at", "feed_seq", value.alias("value"))))["value"].alias(name)


def flights(feed: DataFrame) -> DataFrame:
    """One row per flight: its latest known codes, its sightings, and when it was first and last polled.

    Replays count once.
    """
    return first_delivery(feed).groupBy("id").agg(
        *(_latest_known(name) for name in _LATEST),
        F.count("*").alias("sightings"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )


def flight_facts(feed: DataFrame, details: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per flight: its sightings with the newest details and both airports.

    Replays count once. A flight without details or with unknown airports
    stays, with NULLs. The feed is reduced to one row per flight before any
    join, so the details join moves flights, not sightings, and the airport
    lookup is broadcast once it has passed a size check.
    """
    newest = latest_per_key(details, ["id"], "fetched_at").select(
        "id", *(sentinel_to_null(F.col(c)).alias(c) for c in ("aircraft_model", "airline_name"))
    )
    lookup = broadcast_if_small(airports.select("iata", "country", "latitude", "longitude"))

    def side(end: str) -> DataFrame:
        return lookup.select(
            F.col("iata").alias(f"{end}_airport_iata"), F.col("country").alias(f"{end}_country"),
            F.col("latitude").alias(f"{end}_lat"), F.col("longitude").alias(f"{end}_lon"),
        )

    joined = flights(feed).join(newest, "id", "left")
    for end in ("origin", "destination"):
        joined = joined.join(side(end), f"{end}_airport_iata", "left")
    distance = haversine_km(*(F.col(c) for c in ("origin_lat", "origin_lon", "destination_lat", "destination_lon")))
    return joined.select(
        "id", "callsign", "airline_icao", "airline_name", "aircraft_model", "origin_airport_iata", "origin_country",
        "destination_airport_iata", "destination_country", distance.alias("distance_km"), "sightings", "first_polled_at", "last_polled_at",
    )


def details_history(details: DataFrame) -> DataFrame:
    """Every version of each flight's details with the span in which it was the latest known.

    Successive fetches with equal texts form one version. The last version of a
    flight has no end; the order in which fetches arrive does not matter.
    """
    by_id = Window.partitionBy("id").orderBy("fetched_at")
    texts = F.struct(*_DETAILS)
    fetches = details.dropDuplicates(["id", "fetched_at"]).withColumn("texts", texts)
    numbered = (
        fetches.withColumn("before", F.lag("texts").over(by_id))
        .withColumn("version", F.count_if(~F.col("texts").eqNullSafe(F.col("before"))).over(by_id).cast("int"))
    )
    versions = numbered.groupBy("id", "version", *_DETAILS).agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("fetches"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return versions.select("id", "version", *_DETAILS, "valid_from", valid_to.alias("valid_to"), "fetches")


# Expected results as SQL (DuckDB dialect) over the tables registered under their names.
FIRST_DELIVERIES_SQL = """
WITH f AS (
  SELECT * FROM flight_feed QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY received_at) = 1
)
"""

FLIGHT_FACTS_SQL = FIRST_DELIVERIES_SQL + """
, g AS (
  SELECT id, count(*)::BIGINT AS sightings, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
         arg_max(callsign, (polled_at, feed_seq)) FILTER (callsign NOT IN ('', 'N/A')) AS callsign,
         arg_max(airline_icao, (polled_at, feed_seq)) FILTER (airline_icao NOT IN ('', 'N/A')) AS airline_icao,
         arg_max(origin_airport_iata, (polled_at, feed_seq)) FILTER (origin_airport_iata NOT IN ('', 'N/A')) AS o,
         arg_max(destination_airport_iata, (polled_at, feed_seq)) FILTER (destination_airport_iata NOT IN ('', 'N/A')) AS d
  FROM f GROUP BY id
), n AS (
  SELECT id, nullif(aircraft_model, 'N/A') AS aircraft_model, nullif(airline_name, 'N/A') AS airline_name
  FROM flight_details QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)
SELECT g.id, callsign, airline_icao, airline_name, aircraft_model, o AS origin_airport_iata, a.country AS origin_country,
       d AS destination_airport_iata, b.country AS destination_country,
       CASE WHEN a.latitude + a.longitude + b.latitude + b.longitude IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
         + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) END AS distance_km,
       sightings, first_polled_at, last_polled_at
FROM g LEFT JOIN n ON g.id = n.id LEFT JOIN airports a ON a.iata = o LEFT JOIN airports b ON b.iata = d
"""

DETAILS_HISTORY_SQL = """
WITH t AS (
  SELECT id, fetched_at, {'a': any_value(aircraft_model), 'b': any_value(airline_name), 'c': any_value(origin_airport_name),
         'd': any_value(destination_airport_name), 'e': any_value(origin_airport_timezone_name),
         'f': any_value(destination_airport_timezone_name)} AS texts
  FROM flight_details GROUP BY id, fetched_at
), m AS (
  SELECT *, row_number() OVER w = 1 OR texts IS DISTINCT FROM lag(texts) OVER w AS is_new
  FROM t WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
), v AS (
  SELECT *, sum(is_new::INT) OVER (PARTITION BY id ORDER BY fetched_at)::INT AS version FROM m
)
SELECT id, version, texts.a AS aircraft_model, texts.b AS airline_name, texts.c AS origin_airport_name,
       texts.d AS destination_airport_name, texts.e AS origin_airport_timezone_name,
       texts.f AS destination_airport_timezone_name, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*)::BIGINT AS fetches
FROM v GROUP BY id, version, texts
"""
