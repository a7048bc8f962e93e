"""Table layout and constants shared by every job.

The raw zone stores one row per accepted flight per snapshot. Its columns, in
stored order, are fixed here once; writers select them by name, so a change of
order here changes the files but never mislabels a value.
"""

from __future__ import annotations

from dataclasses import dataclass

# Missing-value text used by the flight source. Exact and case-sensitive.
SENTINEL = "N/A"

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0

# Snapshot key: the UTC date and hour of a poll.
SNAPSHOT_KEY = ("date", "hour")

# Stored columns of the raw `flight` table, in configured order.
RAW_COLUMNS = (
    "id",
    "aircraft_model",
    "airline_icao",
    "airline_name",
    "origin_airport_iata",
    "origin_airport_name",
    "destination_airport_iata",
    "destination_airport_name",
    "origin_airport_continent",
    "destination_airport_continent",
    "distance_origine_destination_airports_km",
)

DISTANCE = "distance_origine_destination_airports_km"


@dataclass(frozen=True)
class TableSpec:
    """One extracted table: its name, stored columns in order, and its folder
    under the raw zone root."""

    name: str
    columns: tuple[str, ...]
    folder: str


# Tables the extract stores; each name maps to a builder in `skytally.jobs`.
EXTRACT_TABLES = (TableSpec("flight", RAW_COLUMNS, "raw/flight"),)

# Columns whose exact sentinel value drops a flight during extraction.
SENTINEL_CHECKED_COLUMNS = (
    "id",
    "aircraft_model",
    "airline_icao",
    "airline_name",
    "origin_airport_iata",
    "origin_airport_name",
    "destination_airport_iata",
    "destination_airport_name",
)

# Rejection reasons of the extract job, in the order they are tested.
REJECTION_REASONS = (
    "no_details",
    "sentinel",
    "unknown_airport",
    "missing_coordinates",
    "missing_timezone",
)

# Names of the five indicator tables, in the order they are computed and shown.
INDICATOR_NAMES = (
    "airline_with_most_flights",
    "airline_with_most_active_regional_flights_by_continent",
    "longest_flight",
    "average_flight_length_by_continent",
    "aircraft_manufacturer_with_most_active_flights",
)

# Default retention of the raw zone, in days.
RETENTION_DAYS = 3

# Default cap of the capped extract, in accepted flights.
DEFAULT_FIRST_N = 100

# A dimension side is broadcast only when it holds at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000
