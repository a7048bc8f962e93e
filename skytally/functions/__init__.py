"""Column expressions: distances, text rules and snapshot time arithmetic.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation and never call back into Python.
"""

from skytally.functions.geo import haversine_km, round_half_up
from skytally.functions.text import (
    continent_from_timezone,
    is_decimal_text,
    manufacturer_from_model,
    null_sentinels,
    sentinel_to_null,
    to_distance,
)
from skytally.functions.time import (
    snapshot_date,
    snapshot_hour,
    snapshot_time,
    utc_date,
    utc_hour,
)

__all__ = [
    "continent_from_timezone",
    "haversine_km",
    "is_decimal_text",
    "manufacturer_from_model",
    "null_sentinels",
    "round_half_up",
    "sentinel_to_null",
    "snapshot_date",
    "snapshot_hour",
    "snapshot_time",
    "to_distance",
    "utc_date",
    "utc_hour",
]
