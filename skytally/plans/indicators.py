"""The five snapshot indicators, over one snapshot or per snapshot.

Each function takes raw-zone rows with sentinels already NULL (see
`raw_zone.prepare`) and an optional grouping `by`. With `by=()` the input is
one snapshot and the result is that snapshot's indicator; with
`by=("date", "hour")` the same plan computes every snapshot's indicator in one
pass, which is how history backfills run without a loop over snapshots.

Distinct flights are exact `count(DISTINCT id)`: Spark aggregates on
(group, id) first, so a hot airline is reduced map-side and never lands whole
in one task. Winners are chosen with a total tie order (see `top_rows`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.config import DISTANCE, SNAPSHOT_KEY
from skytally.functions import manufacturer_from_model, to_distance
from skytally.operators import asc, desc, top_rows

Indicator = Callable[..., DataFrame]


def regional(df: DataFrame) -> DataFrame:
    """Rows whose two continents are equal; NULL continents drop out."""
    return df.where(F.col("origin_airport_continent") == F.col("destination_airport_continent"))


def distinct_flights(df: DataFrame, keys: Sequence[str], name: str = "flights_number") -> DataFrame:
    """Distinct non-NULL ids per group of `keys`; NULL keys form groups."""
    return df.groupBy(*keys).agg(F.count_distinct("id").alias(name))


_AIRLINE = ("airline_icao", "airline_name")


def _leaders(counts: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Per group of `by`, the `names` with the most flights; ties go to the smallest names."""
    return top_rows(counts, [desc("flights_number"), *map(asc, names)], by=by).select(*by, *names, "flights_number")


def airline_with_most_flights(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The (airline_icao, airline_name) pair with the most distinct flights."""
    return _leaders(distinct_flights(df, [*by, *_AIRLINE]), by, _AIRLINE)


def airline_with_most_active_regional_flights_by_continent(
    df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Per continent, the airline with the most distinct same-continent flights."""
    reg = regional(df).withColumnRenamed("origin_airport_continent", "continent")
    return _leaders(distinct_flights(reg, [*by, "continent", *_AIRLINE]), [*by, "continent"], _AIRLINE)


_LONGEST_COLUMNS = (
    "id",
    "aircraft_model",
    "airline_name",
    "origin_airport_name",
    "destination_airport_name",
)


def longest_flight(df: DataFrame, by: Sequence[str] = (), as_text: bool = False) -> DataFrame:
    """The row with the greatest distance, NULLs last, ties on the other columns.

    With `as_text` the stored text is compared by code point, so '999.5'
    beats '15000.25'; the distance is then returned as text.
    """
    dist = F.col(DISTANCE) if as_text else to_distance(F.col(DISTANCE))
    rows = df.select(*by, *_LONGEST_COLUMNS, dist.alias(DISTANCE))
    best = top_rows(rows, [desc(DISTANCE), *[asc(c) for c in _LONGEST_COLUMNS]], by=by)
    return best.select(*by, *_LONGEST_COLUMNS, DISTANCE)


def exact_mean_2dp(hundredths_sum: Column, n: Column) -> Column:
    """Mean rounded half up to two decimals from an exact integer sum of hundredths.

    floor((2s + n) / (2n)) / 100 in integer arithmetic, so neither summation
    order nor binary fractions can move a result across a rounding boundary.
    """
    num = hundredths_sum.cast("long") * 2 + n
    den = n.cast("long") * 2
    # Floor division of integers: subtract the non-negative remainder first,
    # so the division below is exact.
    quotient = (num - F.pmod(num, den)) / den
    return F.when(n > 0, F.round(quotient) / F.lit(100.0))


def average_flight_length_by_continent(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean distance of same-continent rows per continent, repeats counting.

    Rounded half up to two decimals; NULL when the continent has regional rows
    but no usable distance.
    """
    reg = regional(df).select(
        *by,
        F.col("origin_airport_continent").alias("continent"),
        F.round(to_distance(F.col(DISTANCE)) * 100).cast("long").alias("h"),
    )
    agg = reg.groupBy(*by, "continent").agg(
        F.sum("h").alias("s"), F.count("h").alias("n")
    )
    return agg.select(
        *by, "continent", exact_mean_2dp(F.col("s"), F.col("n")).alias("average_flight_length_km")
    )


def aircraft_manufacturer_with_most_active_flights(
    df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """The manufacturer (first word of the model) with the most distinct flights."""
    m = df.select(*by, "id", manufacturer_from_model(F.col("aircraft_model")).alias("aircraft_manufacturer"))
    return _leaders(distinct_flights(m, [*by, "aircraft_manufacturer"]), by, ("aircraft_manufacturer",))


# One mapping of indicator name to plan, shared by every job that stores,
# backfills or reads indicators back.
INDICATORS: dict[str, Indicator] = {
    "airline_with_most_flights": airline_with_most_flights,
    "airline_with_most_active_regional_flights_by_continent": (
        airline_with_most_active_regional_flights_by_continent
    ),
    "longest_flight": longest_flight,
    "average_flight_length_by_continent": average_flight_length_by_continent,
    "aircraft_manufacturer_with_most_active_flights": aircraft_manufacturer_with_most_active_flights,
}


# ---------------------------------------------------------------- every snapshot at once

# What the indicators need of a flight; everything else is left out of the sightings.
_SIGHTING = (
    "id",
    "aircraft_model",
    *_AIRLINE,
    "origin_airport_name",
    "destination_airport_name",
    "origin_airport_continent",
    "destination_airport_continent",
    DISTANCE,
)

# Groups whose distinct flights or mean distance an indicator compares, within each snapshot.
_GROUPS = {
    "airline_with_most_flights": _AIRLINE,
    "airline_with_most_active_regional_flights_by_continent": ("continent", *_AIRLINE),
    "average_flight_length_by_continent": ("continent",),
    "aircraft_manufacturer_with_most_active_flights": ("aircraft_manufacturer",),
}


def sightings(df: DataFrame) -> DataFrame:
    """The distinct rows of every snapshot, in the columns that indicators use, with `n`, how often each occurs.

    Sightings of two parts of a snapshot add up to those of the whole: put them
    together and pass them to `merged_sightings`.
    """
    return df.groupBy(*SNAPSHOT_KEY, *_SIGHTING).agg(F.count("*").alias("n"))


def single_sightings(df: DataFrame) -> DataFrame:
    """Every row as a sighting of its own: the indicators are the same, and rows that seldom repeat need not be moved to be counted."""
    return df.select(*SNAPSHOT_KEY, *_SIGHTING, F.lit(1).cast("long").alias("n"))


def merged_sightings(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SNAPSHOT_KEY, *_SIGHTING).agg(F.sum("n").alias("n"))


def group_totals(seen: DataFrame) -> DataFrame:
    """Distinct flights and summed distances of every group of every snapshot, in one pass over the sightings.

    `indicator` names the indicator that a row feeds; columns outside its
    groups are NULL. Sightings are brought together by flight once. Only then is
    each put into its groups, so that a flight is counted where it lies and just
    the totals are moved again.
    """
    names = ("continent", *_AIRLINE, "aircraft_manufacturer")
    same = F.col("origin_airport_continent") == F.col("destination_airport_continent")
    rows = seen.select(
        *SNAPSHOT_KEY, *_AIRLINE, "id", "n",
        F.when(same, F.col("origin_airport_continent")).alias("continent"),
        manufacturer_from_model(F.col("aircraft_model")).alias("aircraft_manufacturer"),
        F.round(to_distance(F.col(DISTANCE)) * 100).cast("long").alias("h"),
    ).repartition(*SNAPSHOT_KEY, "id")
    groups = F.array(*(
        F.struct(F.lit(name).alias("indicator"), *((F.col(c) if c in group else F.lit(None).cast("string")).alias(c) for c in names))
        for name, group in _GROUPS.items()
    ))
    grouped = rows.select(*SNAPSHOT_KEY, "id", "n", "h", F.explode(groups).alias("g")).select(*SNAPSHOT_KEY, "id", "n", "h", "g.*")
    by_flight = grouped.groupBy(*SNAPSHOT_KEY, "id", "indicator", *names).agg(
        F.sum(F.col("h") * F.col("n")).alias("h_sum"), F.sum(F.when(F.col("h").isNotNull(), F.col("n")).otherwise(0)).alias("h_count")
    )
    return by_flight.groupBy(*SNAPSHOT_KEY, *names, "indicator").agg(
        F.count("id").alias("flights_number"), F.sum("h_sum").alias("h_sum"), F.sum("h_count").alias("h_count")
    )


def indicators_of_totals(seen: DataFrame, totals: DataFrame) -> dict[str, DataFrame]:
    """All five indicators of every snapshot, from its sightings and their `group_totals`."""
    by = list(SNAPSHOT_KEY)
    of = {name: totals.where(F.col("indicator") == name) for name in _GROUPS}
    regional_airlines = of["airline_with_most_active_regional_flights_by_continent"].where("continent is not null")
    lengths = of["average_flight_length_by_continent"].where("continent is not null")
    return {
        "airline_with_most_flights": _leaders(of["airline_with_most_flights"], by, _AIRLINE),
        "airline_with_most_active_regional_flights_by_continent": _leaders(regional_airlines, [*by, "continent"], _AIRLINE),
        "longest_flight": longest_flight(seen, by),
        "average_flight_length_by_continent": lengths.select(
            *by, "continent", exact_mean_2dp(F.col("h_sum"), F.col("h_count")).alias("average_flight_length_km")
        ),
        "aircraft_manufacturer_with_most_active_flights": _leaders(
            of["aircraft_manufacturer_with_most_active_flights"], by, ("aircraft_manufacturer",)
        ),
    }


# Expected results as SQL (DuckDB dialect) over the tables registered under their names.
# `NEWEST_RAW_SQL` is the newest raw snapshot with sentinels as NULL.
NULLED_COLUMNS_SQL = """
  SELECT nullif(id, 'N/A') AS id,
         nullif(aircraft_model, 'N/A') AS aircraft_model,
         nullif(airline_icao, 'N/A') AS airline_icao,
         nullif(airline_name, 'N/A') AS airline_name,
         nullif(origin_airport_iata, 'N/A') AS origin_airport_iata,
         nullif(origin_airport_name, 'N/A') AS origin_airport_name,
         nullif(destination_airport_iata, 'N/A') AS destination_airport_iata,
         nullif(destination_airport_name, 'N/A') AS destination_airport_name,
         nullif(origin_airport_continent, 'N/A') AS origin_airport_continent,
         nullif(destination_airport_continent, 'N/A') AS destination_airport_continent,
         nullif(distance_origine_destination_airports_km, 'N/A')
           AS distance_origine_destination_airports_km,
         date, hour
"""

NEWEST_RAW_SQL = """
WITH k AS (
  SELECT max(date) AS d FROM raw_flight
), kh AS (
  SELECT max(hour) AS h FROM raw_flight, k WHERE date = k.d
), snap AS (""" + NULLED_COLUMNS_SQL + """  FROM raw_flight, k, kh
  WHERE date = k.d AND hour = kh.h
)
"""

AIRLINE_WITH_MOST_FLIGHTS_SQL = NEWEST_RAW_SQL + """
SELECT airline_icao, airline_name, count(DISTINCT id)::BIGINT AS flights_number
FROM snap
GROUP BY airline_icao, airline_name
ORDER BY flights_number DESC, airline_icao ASC NULLS LAST, airline_name ASC NULLS LAST
LIMIT 1
"""

AIRLINE_WITH_MOST_ACTIVE_REGIONAL_FLIGHTS_BY_CONTINENT_SQL = NEWEST_RAW_SQL + """
, c AS (
  SELECT origin_airport_continent AS continent, airline_icao, airline_name,
         count(DISTINCT id)::BIGINT AS flights_number
  FROM snap
  WHERE origin_airport_continent = destination_airport_continent
  GROUP BY 1, 2, 3
)
SELECT continent, airline_icao, airline_name, flights_number
FROM c
QUALIFY row_number() OVER (PARTITION BY continent ORDER BY flights_number DESC,
        airline_icao ASC NULLS LAST, airline_name ASC NULLS LAST) = 1
"""

LONGEST_FLIGHT_SQL = NEWEST_RAW_SQL + """
SELECT id, aircraft_model, airline_name, origin_airport_name, destination_airport_name,
       TRY_CAST(distance_origine_destination_airports_km AS DOUBLE)
         AS distance_origine_destination_airports_km
FROM snap
ORDER BY 6 DESC NULLS LAST, id ASC NULLS LAST, aircraft_model ASC NULLS LAST,
         airline_name ASC NULLS LAST, origin_airport_name ASC NULLS LAST,
         destination_airport_name ASC NULLS LAST
LIMIT 1
"""

LONGEST_FLIGHT_TEXT_ORDER_SQL = NEWEST_RAW_SQL + """
SELECT id, aircraft_model, airline_name, origin_airport_name, destination_airport_name,
       distance_origine_destination_airports_km
FROM snap
ORDER BY 6 DESC NULLS LAST, id ASC NULLS LAST, aircraft_model ASC NULLS LAST,
         airline_name ASC NULLS LAST, origin_airport_name ASC NULLS LAST,
         destination_airport_name ASC NULLS LAST
LIMIT 1
"""

AVERAGE_FLIGHT_LENGTH_BY_CONTINENT_SQL = NEWEST_RAW_SQL + """
, r AS (
  SELECT origin_airport_continent AS continent,
         round(TRY_CAST(distance_origine_destination_airports_km AS DOUBLE) * 100)::BIGINT AS h
  FROM snap
  WHERE origin_airport_continent = destination_airport_continent
)
SELECT continent,
       CASE WHEN count(h) > 0
            THEN floor((2 * sum(h) + count(h)) / (2 * count(h))) / 100.0 END::DOUBLE
         AS average_flight_length_km
FROM r
GROUP BY continent
"""

AIRCRAFT_MANUFACTURER_WITH_MOST_ACTIVE_FLIGHTS_SQL = NEWEST_RAW_SQL + """
SELECT split_part(aircraft_model, ' ', 1) AS aircraft_manufacturer,
       count(DISTINCT id)::BIGINT AS flights_number
FROM snap
GROUP BY 1
ORDER BY flights_number DESC, aircraft_manufacturer ASC NULLS LAST
LIMIT 1
"""

# Per-snapshot versions over the whole raw zone, sentinels as NULL (`rf`).
ALL_RAW_SQL = "WITH rf AS (" + NULLED_COLUMNS_SQL + "  FROM raw_flight\n)\n"

LONGEST_FLIGHT_HISTORY_SQL = ALL_RAW_SQL + """
SELECT date, hour, id, aircraft_model, airline_name, origin_airport_name, destination_airport_name,
       TRY_CAST(distance_origine_destination_airports_km AS DOUBLE)
         AS distance_origine_destination_airports_km
FROM rf
QUALIFY row_number() OVER (PARTITION BY date, hour ORDER BY
        TRY_CAST(distance_origine_destination_airports_km AS DOUBLE) DESC NULLS LAST,
        id ASC NULLS LAST, aircraft_model ASC NULLS LAST, airline_name ASC NULLS LAST,
        origin_airport_name ASC NULLS LAST, destination_airport_name ASC NULLS LAST) = 1
"""

REGIONAL_LEADER_HISTORY_SQL = ALL_RAW_SQL + """
, c AS (
  SELECT date, hour, origin_airport_continent AS continent, airline_icao, airline_name,
         count(DISTINCT id)::BIGINT AS flights_number
  FROM rf
  WHERE origin_airport_continent = destination_airport_continent
  GROUP BY 1, 2, 3, 4, 5
)
SELECT date, hour, continent, airline_icao, airline_name, flights_number
FROM c
QUALIFY row_number() OVER (PARTITION BY date, hour, continent ORDER BY flights_number DESC,
        airline_icao ASC NULLS LAST, airline_name ASC NULLS LAST) = 1
"""

REGIONAL_LENGTH_HISTORY_SQL = ALL_RAW_SQL + """
, r AS (
  SELECT date, hour, origin_airport_continent AS continent,
         round(TRY_CAST(distance_origine_destination_airports_km AS DOUBLE) * 100)::BIGINT AS h
  FROM rf
  WHERE origin_airport_continent = destination_airport_continent
)
SELECT date, hour, continent,
       CASE WHEN count(h) > 0
            THEN floor((2 * sum(h) + count(h)) / (2 * count(h))) / 100.0 END::DOUBLE
         AS average_flight_length_km
FROM r
GROUP BY 1, 2, 3
"""

MANUFACTURER_LEADER_HISTORY_SQL = ALL_RAW_SQL + """
, c AS (
  SELECT date, hour, split_part(aircraft_model, ' ', 1) AS aircraft_manufacturer,
         count(DISTINCT id)::BIGINT AS flights_number
  FROM rf GROUP BY 1, 2, 3
)
SELECT date, hour, aircraft_manufacturer, flights_number FROM c
QUALIFY row_number() OVER (PARTITION BY date, hour ORDER BY flights_number DESC,
        aircraft_manufacturer ASC NULLS LAST) = 1
"""

LATEST_SNAPSHOT_SQL = NEWEST_RAW_SQL + """
SELECT * FROM snap
"""

FLIGHTS_WITH_AIRLINE_SQL = NEWEST_RAW_SQL + """
SELECT id, aircraft_model, airline_icao, airline_name, origin_airport_iata, origin_airport_name,
       destination_airport_iata, destination_airport_name, origin_airport_continent,
       destination_airport_continent,
       TRY_CAST(distance_origine_destination_airports_km AS DOUBLE)
         AS distance_origine_destination_airports_km,
       date, hour
FROM snap WHERE airline_icao IS NOT NULL
"""
