"""Great-circle distance and decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.config import EARTH_RADIUS_KM


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km on a sphere, unrounded.

    NULL when any coordinate is NULL. The haversine term is clamped to 1 so
    that rounding error near antipodes cannot push `asin` out of its domain;
    `least` ignores NULLs, so the NULL guard is explicit.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    dist = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(known, dist)


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Rounds a double half away from zero at `scale` decimals (Spark's `round`)."""
    return F.round(value, scale)
