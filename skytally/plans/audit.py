"""Checking stored distances against the airport lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.config import DISTANCE
from skytally.functions import haversine_km, is_decimal_text, round_half_up
from skytally.operators import fits_broadcast
from skytally.plans import raw_zone

_ORIGIN, _DEST = "origin_airport_iata", "destination_airport_iata"


def stored_distance_audit(raw: DataFrame, airports: DataFrame, tolerance_km: str = "0.01") -> DataFrame:
    """Per route: the distance recomputed from airport coordinates, the route's
    rows, and rows whose stored distance differs from it by more than
    `tolerance_km`. Differences are taken in exact decimals, so a stored value
    exactly one hundredth away is not counted.

    Rows are first reduced per (route, stored distance text); the lookup is
    joined to those few rows, broadcast after a size check.
    """
    p = raw_zone.prepare(raw).where(F.col(_ORIGIN).isNotNull() & F.col(_DEST).isNotNull())
    per_value = p.groupBy(_ORIGIN, _DEST, DISTANCE).agg(F.count(F.lit(1)).alias("n"))
    dims = airports.select("iata", "latitude", "longitude")
    hint = F.broadcast if fits_broadcast(dims) else (lambda d: d)
    o = hint(dims.select(F.col("iata").alias(_ORIGIN), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1")))
    d = hint(dims.select(F.col("iata").alias(_DEST), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2")))
    joined = per_value.join(o, _ORIGIN, "left").join(d, _DEST, "left")
    computed = round_half_up(haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")))
    stored = F.when(is_decimal_text(F.col(DISTANCE)), F.col(DISTANCE).cast("decimal(38,10)"))
    diff = F.abs(stored - computed.cast("decimal(38,10)"))
    bad = F.coalesce(diff > F.lit(tolerance_km).cast("decimal(38,10)"), F.lit(False))
    rows = joined.select(_ORIGIN, _DEST, computed.alias("computed_km"), "n", bad.alias("bad"))
    return rows.groupBy(_ORIGIN, _DEST).agg(
        F.first("computed_km", ignorenulls=True).alias("computed_km"),
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).cast("long").alias("mismatched_rows"),
    )
