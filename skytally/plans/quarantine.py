"""Retrying quarantined feed rows when newer details of their flights arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators import asc, top_rows
from skytally.plans import extract as ex
from skytally.plans.feed_reports import first_delivery
from skytally.plans.flight_tables import FIRST_DELIVERIES_SQL

_MICROS_PER_HOUR = 3_600_000_000


def with_fetches(feed: DataFrame, details: DataFrame, segment_hours: int = 1) -> DataFrame:
    """Each delivery with two fetches of its flight: `known`, the newest one when it
    landed, and `later`, the first one after that whose details can pass.

    Deliveries and fetches form one stream per flight, cut into segments of
    `segment_hours`. Windows find the nearest fetches inside a segment; one
    summary row per segment carries them to the others. So no task needs all
    rows of one flight, and no delivery is paired with all fetches.
    """
    rest = [asc(c) for c in ex.DETAIL_COLUMNS]
    # Joins drop missing keys. Dropping them here keeps all uses of the fetches alike, so Spark moves them once.
    keyed = details.where("id is not null and fetched_at is not null")
    fetches = top_rows(keyed.select("id", "fetched_at", *ex.DETAIL_COLUMNS), rest, by=["id", "fetched_at"])
    times = fetches.select("id", F.col("fetched_at").alias("time"), F.lit(0).alias("kind"), F.col("fetched_at").alias("fetch"), F.when(ex.details_pass(), F.col("fetched_at")).alias("passing"))
    feed = feed.select(*ex.FEED_COLUMNS)
    deliveries = first_delivery(feed).select("id", F.col("received_at").alias("time"), F.lit(1).alias("kind"), F.struct(*feed.columns).alias("delivery"))
    segment = F.floor(F.unix_micros("time") / (segment_hours * _MICROS_PER_HOUR))
    stream = deliveries.unionByName(times, allowMissingColumns=True).withColumn("segment", segment).repartition("id", "segment")

    # At equal times fetches come first, so a delivery knows them and none of them is later.
    inside = Window.partitionBy("id", "segment")
    so_far, from_here = (
        inside.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        for order in ((F.asc("time"), F.asc("kind")), (F.desc("time"), F.desc("kind")))
    )
    near = stream.select("id", "segment", "delivery", F.max("fetch").over(so_far).alias("known"), F.min("passing").over(from_here).alias("later"))
    across = Window.partitionBy("id")
    before, after = (across.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("segment"), F.desc("segment")))
    segments = stream.groupBy("id", "segment").agg(F.max("fetch").alias("newest"), F.min("passing").alias("first"), F.count("delivery").alias("deliveries"))
    carried = segments.select("id", "segment", "deliveries", F.max("newest").over(before).alias("known_before"), F.min("first").over(after).alias("later_after"))
    rows = near.where("delivery is not null").join(carried.where("deliveries > 0"), ["id", "segment"], "left").select(
        "delivery.*", F.coalesce("known", "known_before").alias("known_at"), F.coalesce("later", "later_after").alias("later_at")
    )
    # The texts of a fetch join last, so the windows sort and carry times alone. Few deliveries have a later fetch.
    for name in ("later", "known"):
        texts = fetches.select("id", F.col("fetched_at").alias(f"{name}_at"), F.struct("fetched_at", *ex.DETAIL_COLUMNS).alias(name))
        rows = rows.join(texts, ["id", f"{name}_at"], "left").drop(f"{name}_at")
    return rows


def on_arrival(feed: DataFrame, details: DataFrame, airports: DataFrame) -> DataFrame:
    """Each delivery classified by the details known when it landed, with the `later` fetch to retry it with."""
    rows = with_fetches(feed, details).select("*", F.when(F.col("known").isNotNull(), True).alias("_has_details"), "known.*")
    return ex.classify_joined(rows, airports, keep=("later",))


def retried(failed: DataFrame, airports: DataFrame) -> DataFrame:
    """Failed deliveries classified again with their `later` fetch.

    `reason` is NULL for those that pass now, `first_reason` tells why they
    failed before, and `recovered_at` when the details that let them pass came.
    """
    rows = failed.select(
        "feed_seq", "received_at", "polled_at", "id", "airline_icao", "origin_airport_iata", "destination_airport_iata",
        F.col("reason").alias("first_reason"), F.when(F.col("later").isNotNull(), True).alias("_has_details"), "later.*",
    )
    again = ex.classify_joined(rows, airports, keep=("first_reason", "fetched_at"))
    return again.withColumn("recovered_at", F.when(F.col("reason").isNull(), F.col("fetched_at")))


# Expected results as SQL (DuckDB dialect): every delivery is tried with every fetch of its flight.
QUARANTINE_RETRY_SQL = FIRST_DELIVERIES_SQL + """
, v AS (
  SELECT * FROM flight_details QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY
    aircraft_model NULLS LAST, airline_name NULLS LAST, origin_airport_name NULLS LAST, destination_airport_name NULLS LAST,
    origin_airport_timezone_name NULLS LAST, destination_airport_timezone_name NULLS LAST) = 1
), tried AS (
  SELECT f.feed_seq, f.id, polled_at, received_at, fetched_at,
    CASE WHEN 'N/A' IN (f.id, airline_icao, origin_airport_iata, destination_airport_iata)
           OR 'N/A' IN (aircraft_model, airline_name, origin_airport_name, destination_airport_name) THEN 'sentinel'
         WHEN o.iata IS NULL OR d.iata IS NULL THEN 'unknown_airport'
         WHEN o.latitude + o.longitude + d.latitude + d.longitude IS NULL THEN 'missing_coordinates'
         WHEN origin_airport_timezone_name IS NULL OR destination_airport_timezone_name IS NULL THEN 'missing_timezone'
         ELSE 'accepted' END AS status
  FROM f LEFT JOIN v USING (id)
  LEFT JOIN airports o ON o.iata = origin_airport_iata LEFT JOIN airports d ON d.iata = destination_airport_iata
)
SELECT feed_seq, id, polled_at::DATE AS date, hour(polled_at)::INT AS hour,
       coalesce(arg_max(status, fetched_at) FILTER (fetched_at <= received_at), 'no_details') AS reason,
       min(fetched_at) FILTER (fetched_at > received_at AND status = 'accepted') AS recovered_at
FROM tried GROUP BY feed_seq, id, polled_at HAVING reason <> 'accepted'
"""
