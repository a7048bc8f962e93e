"""Learned airport regions: k-means on airport coordinates, and traffic per region.

Airports are clustered on points of the unit sphere (x, y, z from latitude and
longitude), so airports on either side of the antimeridian are close, as they
are on the globe. Spark ML's k-means runs distributed over the airports;
traffic is then attached by joining raw-zone departures to each airport's
region, and each region is compared with the time-zone continent its
departures carry most often.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators import fits_broadcast
from skytally.plans import raw_zone


def _unit_vectors(airports: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "iata",
        "latitude",
        "longitude",
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )


def airport_regions(airports: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """(iata, region) for every airport with coordinates."""
    pts = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(_unit_vectors(airports))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="region", maxIter=50).fit(pts)
    return model.transform(pts).select("iata", "latitude", "longitude", "x", "y", "z", F.col("region").cast("int"))


def airport_location_clusters(airports: DataFrame, raw: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Per learned region: airports, centre, departures (rows and distinct
    flights) and the continent label most of its departures carry, with its share."""
    regions = airport_regions(airports, k, seed)
    centre = regions.groupBy("region").agg(
        F.count(F.lit(1)).alias("airports"),
        F.avg("x").alias("cx"),
        F.avg("y").alias("cy"),
        F.avg("z").alias("cz"),
    )
    centre = centre.select(
        "region",
        "airports",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
        F.degrees(F.atan2("cy", F.col("cx"))).alias("center_longitude"),
    )
    lookup = regions.select(F.col("iata").alias("origin_airport_iata"), "region")
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    deps = raw_zone.prepare(raw).join(lookup, "origin_airport_iata")
    traffic = deps.groupBy("region").agg(
        F.count(F.lit(1)).alias("departures"), F.count_distinct("id").alias("flights")
    )
    by_continent = deps.where(F.col("origin_airport_continent").isNotNull()).groupBy(
        "region", "origin_airport_continent"
    ).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("region").orderBy(F.col("n").desc(), F.col("origin_airport_continent").asc())
    top = (
        by_continent.withColumn("rn", F.row_number().over(w))
        .withColumn("tot", F.sum("n").over(Window.partitionBy("region")))
        .where(F.col("rn") == 1)
        .select("region", F.col("origin_airport_continent").alias("main_continent"), (F.col("n") / F.col("tot")).alias("main_continent_share"))
    )
    return (
        centre.join(traffic, "region", "left")
        .join(top, "region", "left")
        .select(
            "region",
            "airports",
            "center_latitude",
            "center_longitude",
            F.coalesce(F.col("departures"), F.lit(0)).cast("long").alias("departures"),
            F.coalesce(F.col("flights"), F.lit(0)).cast("long").alias("flights"),
            "main_continent",
            "main_continent_share",
        )
    )


def degrees_between(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Central angle in degrees between two points; a helper for checks."""
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dl = math.radians(lon2 - lon1)
    c = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(dl)
    return math.degrees(math.acos(max(-1.0, min(1.0, c))))
