"""Explicit schemas of the input tables, the raw zone and the indicator tables.

Every reader passes one of these schemas, so no job infers types from data and
a file with a different layout fails loudly instead of mislabelling columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

from skytally.config import RAW_COLUMNS

_S = T.StringType()
_TS = T.TimestampType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FLIGHT_FEED = _struct(
    ("feed_seq", _L),
    ("polled_at", _TS),
    ("received_at", _TS),
    ("id", _S),
    ("callsign", _S),
    ("aircraft_code", _S),
    ("airline_icao", _S),
    ("origin_airport_iata", _S),
    ("destination_airport_iata", _S),
    ("latitude", _D),
    ("longitude", _D),
    ("altitude", _I),
    ("ground_speed", _I),
)

FLIGHT_DETAILS = _struct(
    ("id", _S),
    ("fetched_at", _TS),
    ("aircraft_model", _S),
    ("airline_name", _S),
    ("origin_airport_name", _S),
    ("destination_airport_name", _S),
    ("origin_airport_timezone_name", _S),
    ("destination_airport_timezone_name", _S),
)

AIRPORTS = _struct(
    ("iata", _S),
    ("icao", _S),
    ("name", _S),
    ("country", _S),
    ("latitude", _D),
    ("longitude", _D),
    ("altitude_ft", _I),
)

SNAPSHOT_FIELDS = (("date", T.DateType()), ("hour", _I))

# Data columns of the raw zone: every value is stored as text.
RAW_FLIGHT_DATA = _struct(*[(c, _S) for c in RAW_COLUMNS])

# The raw zone as read back: date and hour come from the folder names.
RAW_FLIGHT = _struct(*[(c, _S) for c in RAW_COLUMNS], *SNAPSHOT_FIELDS)

# Data columns of the typed raw zone: sentinels as NULL, distance as a number.
TYPED_FLIGHT_DATA = _struct(
    *[(c, _D if c == "distance_origine_destination_airports_km" else _S) for c in RAW_COLUMNS]
)

# The raw zone with sentinels as NULL and the distance as a number.
TYPED_FLIGHT = _struct(
    *[(c, _D if c == "distance_origine_destination_airports_km" else _S) for c in RAW_COLUMNS],
    *SNAPSHOT_FIELDS,
)

# An accepted feed row with its place in the feed, as the streaming ingest stores it.
ACCEPTED_FLIGHT = _struct(("feed_seq", _L), *[(f.name, f.dataType) for f in TYPED_FLIGHT_DATA], *SNAPSHOT_FIELDS)

# A rejected feed row in the quarantine.
REJECTED_FLIGHT = _struct(("feed_seq", _L), ("id", _S), ("reason", _S), *SNAPSHOT_FIELDS)

INPUT_SCHEMAS = {
    "flight_feed": FLIGHT_FEED,
    "flight_details": FLIGHT_DETAILS,
    "airports": AIRPORTS,
    "raw_flight": RAW_FLIGHT,
}

# Data columns of each indicator table; the stored table adds date and hour.
INDICATOR_SCHEMAS = {
    "airline_with_most_flights": _struct(
        ("airline_icao", _S), ("airline_name", _S), ("flights_number", _L)
    ),
    "airline_with_most_active_regional_flights_by_continent": _struct(
        ("continent", _S), ("airline_icao", _S), ("airline_name", _S), ("flights_number", _L)
    ),
    "longest_flight": _struct(
        ("id", _S),
        ("aircraft_model", _S),
        ("airline_name", _S),
        ("origin_airport_name", _S),
        ("destination_airport_name", _S),
        ("distance_origine_destination_airports_km", _D),
    ),
    "average_flight_length_by_continent": _struct(
        ("continent", _S), ("average_flight_length_km", _D)
    ),
    "aircraft_manufacturer_with_most_active_flights": _struct(
        ("aircraft_manufacturer", _S), ("flights_number", _L)
    ),
}

# Flights that the windowed airline counts have taken.
WINDOW_FLIGHTS = _struct(("window_start", _TS), ("window_end", _TS), ("airline_icao", _S), ("id", _S))

# Rows of all indicators in one table.
DISPLAY_SCHEMA = _struct(
    ("indicator", _S),
    *SNAPSHOT_FIELDS,
    ("continent", _S),
    ("airline_icao", _S),
    ("airline_name", _S),
    ("aircraft_manufacturer", _S),
    ("flights_number", _L),
    ("average_flight_length_km", _D),
    ("id", _S),
    ("aircraft_model", _S),
    ("origin_airport_name", _S),
    ("destination_airport_name", _S),
    ("distance_origine_destination_airports_km", _D),
)


def with_snapshot(schema: T.StructType) -> T.StructType:
    """The schema followed by the snapshot key columns."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS])
