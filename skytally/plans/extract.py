"""Extract: from polled feed rows to raw-zone rows.

Each feed row is joined to its flight's newest details and to its two airports,
classified (accepted, or the first reason it fails), and accepted rows get the
derived columns: continents from time zones, route distance, snapshot key.

Plan shape: the newest-details window and the feed join both partition on
`id`, so Spark shuffles each side once and reuses that partitioning for the
join; flights have at most a handful of fetches and polls, so `id` is never a
hot key. Airports are a fixed-size lookup and are broadcast after a size
check, which also keeps a hub airport (a tenth of departures) from becoming a
skewed join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.config import DISTANCE, RAW_COLUMNS, REJECTION_REASONS, SENTINEL, SENTINEL_CHECKED_COLUMNS
from skytally.functions import (
    continent_from_timezone,
    haversine_km,
    round_half_up,
    snapshot_date,
    snapshot_hour,
)
from skytally.operators import asc, desc, fits_broadcast, latest_per_key, top_rows

DETAIL_COLUMNS = (
    "aircraft_model",
    "airline_name",
    "origin_airport_name",
    "destination_airport_name",
    "origin_airport_timezone_name",
    "destination_airport_timezone_name",
)

# What the extract needs of a feed row; positions and call signs are left out before rows are moved.
FEED_COLUMNS = ("feed_seq", "received_at", "polled_at", "id", "airline_icao", "origin_airport_iata", "destination_airport_iata")


def latest_details(details: DataFrame) -> DataFrame:
    """One details row per flight id: the newest fetch, ties in column order."""
    return latest_per_key(details, ["id"], "fetched_at")


def _airport_side(airports: DataFrame, prefix: str) -> DataFrame:
    return airports.select(
        F.col("iata").alias(f"{prefix}_iata_ref"),
        F.col("latitude").alias(f"{prefix}_lat"),
        F.col("longitude").alias(f"{prefix}_lon"),
    )


def _is_sentinel(c: Column) -> Column:
    return F.coalesce(c == F.lit(SENTINEL), F.lit(False))


def details_pass() -> Column:
    """Whether a fetch of details has all that the extract asks of it."""
    checked = [~_is_sentinel(F.col(c)) for c in SENTINEL_CHECKED_COLUMNS if c in DETAIL_COLUMNS]
    zones = F.col("origin_airport_timezone_name").isNotNull() & F.col("destination_airport_timezone_name").isNotNull()
    return reduce(Column.__and__, checked, zones)


def classify(feed: DataFrame, details: DataFrame, airports: DataFrame) -> DataFrame:
    """Every feed row with its details, airports, `reason` (NULL when accepted)
    and derived raw-zone columns. Repeated feed rows stay repeated."""
    latest = latest_details(details).select(
        "id", F.lit(True).alias("_has_details"), *DETAIL_COLUMNS
    )
    return classify_joined(feed.join(latest, "id", "left"), airports)


def classify_joined(rows: DataFrame, airports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like `classify` for feed rows that already carry their details; also keeps the columns `keep`.

    `_has_details` is NULL on rows without details."""
    dims = airports.select("iata", "latitude", "longitude")
    hint = F.broadcast if fits_broadcast(dims) else (lambda d: d)
    joined = (
        rows.join(
            hint(_airport_side(dims, "o")),
            F.col("origin_airport_iata") == F.col("o_iata_ref"),
            "left",
        )
        .join(
            hint(_airport_side(dims, "d")),
            F.col("destination_airport_iata") == F.col("d_iata_ref"),
            "left",
        )
    )
    sentinel = F.lit(False)
    for c in SENTINEL_CHECKED_COLUMNS:
        sentinel = sentinel | _is_sentinel(F.col(c))
    reason = (
        F.when(F.col("_has_details").isNull(), F.lit("no_details"))
        .when(sentinel, F.lit("sentinel"))
        .when(F.col("o_iata_ref").isNull() | F.col("d_iata_ref").isNull(), F.lit("unknown_airport"))
        .when(
            F.col("o_lat").isNull() | F.col("o_lon").isNull()
            | F.col("d_lat").isNull() | F.col("d_lon").isNull(),
            F.lit("missing_coordinates"),
        )
        .when(
            F.col("origin_airport_timezone_name").isNull()
            | F.col("destination_airport_timezone_name").isNull(),
            F.lit("missing_timezone"),
        )
    )
    distance = round_half_up(haversine_km(F.col("o_lat"), F.col("o_lon"), F.col("d_lat"), F.col("d_lon")))
    return joined.select(
        "feed_seq",
        "received_at",
        "polled_at",
        *[c for c in RAW_COLUMNS if c not in (
            "origin_airport_continent", "destination_airport_continent", DISTANCE)],
        continent_from_timezone(F.col("origin_airport_timezone_name")).alias("origin_airport_continent"),
        continent_from_timezone(F.col("destination_airport_timezone_name")).alias(
            "destination_airport_continent"
        ),
        distance.alias(DISTANCE),
        snapshot_date(F.col("polled_at")).alias("date"),
        snapshot_hour(F.col("polled_at")).alias("hour"),
        reason.alias("reason"),
        *keep,
    )


@dataclass
class ExtractResult:
    """The two halves of one extract: stored rows and quarantined rows."""

    accepted: DataFrame
    rejected: DataFrame


def split(classified: DataFrame) -> ExtractResult:
    """Accepted rows in raw-zone column order (plus `feed_seq`), and rejected rows."""
    accepted = classified.where(F.col("reason").isNull()).select(
        "feed_seq", *RAW_COLUMNS, "date", "hour"
    )
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "feed_seq", "id", "reason", "date", "hour"
    )
    return ExtractResult(accepted, rejected)


def extract(feed: DataFrame, details: DataFrame, airports: DataFrame) -> ExtractResult:
    return split(classify(feed, details, airports))


def rejection_summary(classified: DataFrame) -> DataFrame:
    """Feed rows per snapshot and status ('accepted' or the rejection reason)."""
    status = F.coalesce(F.col("reason"), F.lit("accepted"))
    return classified.groupBy("date", "hour", status.alias("status")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def first_n(accepted: DataFrame, n: int | None) -> DataFrame:
    """The first `n` accepted rows in feed order; NULL, zero or negative `n` keeps all.

    Copies of one feed row take a position each; they are identical in every
    output column, so the cut is deterministic. The cut-off `feed_seq` is
    found with distributed prefix sums, so no task or driver ever holds `n` rows.
    """
    if n is None or n <= 0:
        return accepted
    cut = _cutoff(accepted, n)
    if cut is None:
        return accepted
    seq, take = cut
    before = accepted.where(F.col("feed_seq") < F.lit(seq))
    at = accepted.where(F.col("feed_seq") == F.lit(seq))
    at = top_rows(at, [asc(c) for c in at.columns], k=take)
    return before.unionByName(at)


def first_accepted(feed: DataFrame, details: DataFrame, airports: DataFrame, n: int | None, span: DataFrame | None = None) -> DataFrame:
    """The first `n` accepted rows of `feed` in feed order; NULL, zero or negative `n` keeps all.

    Only the lowest range of `feed_seq` is read and classified, about twice as
    wide as `n` rows need, and a wider one while it holds too few accepted
    rows. `span` is the feed again, read in a way that answers its bounds
    cheaply (see `footer_session`).
    """
    if n is None or n <= 0:
        return extract(feed, details, airports).accepted
    low, high, rows = (span or feed).agg(F.min("feed_seq"), F.max("feed_seq"), F.count("feed_seq")).first()
    width = 1 if not rows else -(-(high - low + 1) * 2 * n // rows)
    while True:
        part = feed if not rows or low + width > high else feed.where(F.col("feed_seq") < F.lit(low + width))
        wanted = details.join(part.select("id").distinct(), "id", "left_semi")
        accepted = extract(part, wanted, airports).accepted.checkpoint()
        if part is feed or accepted.count() >= n:
            return first_n(accepted, n)
        width *= 4


def _cutoff(accepted: DataFrame, n: int):
    """(feed_seq, rows to take at it) for the n-th accepted row, or None if fewer rows.

    Rows per feed_seq are range-partitioned by feed_seq and checkpointed; the
    per-partition totals (one row per partition) locate the partition holding
    the n-th row, and a running sum inside that partition alone finds the key.
    """
    per_seq = accepted.groupBy("feed_seq").agg(F.count(F.lit(1)).alias("c"))
    ranged = per_seq.repartitionByRange("feed_seq").withColumn("pid", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("pid").agg(F.sum("c").alias("t")).orderBy("pid").collect()
    seen = 0
    for row in totals:
        if seen + row["t"] >= n:
            need = n - seen
            w = Window.partitionBy("pid").orderBy("feed_seq")
            part = ranged.where(F.col("pid") == F.lit(row["pid"])).withColumn("run", F.sum("c").over(w))
            hit = part.where(F.col("run") >= F.lit(need)).orderBy("feed_seq").first()
            return hit["feed_seq"], int(need - (hit["run"] - hit["c"]))
        seen += row["t"]
    return None


# Expected results as SQL (DuckDB dialect) over the tables registered under their names.
# `CLASSIFIED_SQL` gives every feed row its details, airports and `reason`.
CLASSIFIED_SQL = """
WITH d AS (
  SELECT * FROM flight_details
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC,
          aircraft_model ASC NULLS LAST, airline_name ASC NULLS LAST,
          origin_airport_name ASC NULLS LAST, destination_airport_name ASC NULLS LAST,
          origin_airport_timezone_name ASC NULLS LAST,
          destination_airport_timezone_name ASC NULLS LAST) = 1
), j AS (
  SELECT f.feed_seq, f.id, f.polled_at, f.airline_icao, f.origin_airport_iata,
         f.destination_airport_iata, d.id IS NOT NULL AS has_details,
         d.aircraft_model, d.airline_name, d.origin_airport_name, d.destination_airport_name,
         d.origin_airport_timezone_name AS otz, d.destination_airport_timezone_name AS dtz,
         o.iata AS oi, o.latitude AS olat, o.longitude AS olon,
         x.iata AS di, x.latitude AS dlat, x.longitude AS dlon
  FROM flight_feed f
  LEFT JOIN d ON d.id = f.id
  LEFT JOIN airports o ON o.iata = f.origin_airport_iata
  LEFT JOIN airports x ON x.iata = f.destination_airport_iata
), c AS (
  SELECT *,
    CASE WHEN NOT has_details THEN 'no_details'
         WHEN coalesce(id = 'N/A', false) OR coalesce(aircraft_model = 'N/A', false)
              OR coalesce(airline_icao = 'N/A', false) OR coalesce(airline_name = 'N/A', false)
              OR coalesce(origin_airport_iata = 'N/A', false)
              OR coalesce(destination_airport_iata = 'N/A', false)
              OR coalesce(origin_airport_name = 'N/A', false)
              OR coalesce(destination_airport_name = 'N/A', false) THEN 'sentinel'
         WHEN oi IS NULL OR di IS NULL THEN 'unknown_airport'
         WHEN olat IS NULL OR olon IS NULL OR dlat IS NULL OR dlon IS NULL THEN 'missing_coordinates'
         WHEN otz IS NULL OR dtz IS NULL THEN 'missing_timezone'
    END AS reason,
    DATE '1970-01-01' + CAST(epoch_us(polled_at) // 86400000000 AS INTEGER) AS date,
    CAST((epoch_us(polled_at) // 3600000000) % 24 AS INTEGER) AS hour
  FROM j
), accepted AS (
  SELECT feed_seq, id, aircraft_model, airline_icao, airline_name,
         origin_airport_iata, origin_airport_name, destination_airport_iata, destination_airport_name,
         split_part(otz, '/', 1) AS origin_airport_continent,
         split_part(dtz, '/', 1) AS destination_airport_continent,
         round(2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(dlat - olat) / 2), 2)
               + cos(radians(olat)) * cos(radians(dlat)) * pow(sin(radians(dlon - olon) / 2), 2)))), 2)
           AS distance_origine_destination_airports_km,
         date, hour
  FROM c WHERE reason IS NULL
)
"""

EXTRACT_FLIGHT_SNAPSHOT_SQL = CLASSIFIED_SQL + """
SELECT * EXCLUDE (feed_seq) FROM accepted
"""

REJECTED_RECORDS_SQL = CLASSIFIED_SQL + """
SELECT feed_seq, id, reason FROM c WHERE reason IS NOT NULL
"""

REJECTION_SUMMARY_BY_SNAPSHOT_SQL = CLASSIFIED_SQL + """
SELECT date, hour, coalesce(reason, 'accepted') AS status, count(*)::BIGINT AS rows
FROM c GROUP BY 1, 2, 3
"""

FIRST_N_ACCEPTED_SQL = CLASSIFIED_SQL + """
SELECT * FROM accepted ORDER BY feed_seq LIMIT 100
"""

ETL_END_TO_END_SQL = CLASSIFIED_SQL + """
, nk AS (
  SELECT date, hour FROM accepted ORDER BY date DESC, hour DESC LIMIT 1
), reg AS (
  SELECT count(DISTINCT origin_airport_continent) AS n
  FROM accepted JOIN nk USING (date, hour)
  WHERE origin_airport_continent = destination_airport_continent
)
SELECT i.indicator, nk.date, nk.hour, i.rows::BIGINT AS rows
FROM nk, reg, (VALUES ('airline_with_most_flights', 1, false),
                      ('airline_with_most_active_regional_flights_by_continent', 0, true),
                      ('longest_flight', 1, false),
                      ('average_flight_length_by_continent', 0, true),
                      ('aircraft_manufacturer_with_most_active_flights', 1, false)) AS v(indicator, one, per_continent),
     LATERAL (SELECT v.indicator, CASE WHEN v.per_continent THEN reg.n ELSE v.one END AS rows) AS i
"""


def rejections_by_airline(classified: DataFrame) -> DataFrame:
    """Feed rows per airline code (as delivered) and status: 'accepted' or the
    first rejection reason, to find airlines whose data breaks the lookups."""
    status = F.coalesce(F.col("reason"), F.lit("accepted"))
    return classified.groupBy("airline_icao", status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


REJECTIONS_BY_AIRLINE_SQL = CLASSIFIED_SQL + """
SELECT airline_icao, coalesce(reason, 'accepted') AS status, count(*)::BIGINT AS rows
FROM c GROUP BY 1, 2
"""


def route_rejection_hotspots(classified: DataFrame) -> DataFrame:
    """Per delivered route (codes as delivered): feed rows, rejected rows, their
    share, and the most frequent rejection reason (ties to the first in test order)."""
    route = ["origin_airport_iata", "destination_airport_iata"]
    order = F.array_position(F.array(*[F.lit(r) for r in REJECTION_REASONS]), F.col("reason"))
    per_reason = (
        classified.where(F.col("reason").isNotNull())
        .groupBy(*route, "reason")
        .agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("ord"))
    )
    top = top_rows(per_reason, [desc("n"), asc("ord")], by=route).select(*route, F.col("reason").alias("top_reason"))
    totals = classified.groupBy(*route).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col("reason")).alias("rejected_rows"),
    )
    t, k = totals.where(F.col("rejected_rows") > 0).alias("t"), top.alias("k")
    # Codes can be NULL; a NULL-safe match keeps such routes with their reason.
    same_route = F.col("t.origin_airport_iata").eqNullSafe(F.col("k.origin_airport_iata")) & F.col(
        "t.destination_airport_iata"
    ).eqNullSafe(F.col("k.destination_airport_iata"))
    return t.join(k, same_route, "left").select(
        *[F.col(f"t.{c}") for c in route],
        "rows",
        "rejected_rows",
        (F.col("rejected_rows") / F.col("rows")).alias("rejected_share"),
        "top_reason",
    )


ROUTE_REJECTION_HOTSPOTS_SQL = CLASSIFIED_SQL + """
, per_reason AS (
  SELECT origin_airport_iata, destination_airport_iata, reason, count(*) AS n,
         CASE reason WHEN 'no_details' THEN 1 WHEN 'sentinel' THEN 2 WHEN 'unknown_airport' THEN 3
                     WHEN 'missing_coordinates' THEN 4 ELSE 5 END AS ord
  FROM c WHERE reason IS NOT NULL GROUP BY 1, 2, 3
), top AS (
  SELECT * FROM per_reason
  QUALIFY row_number() OVER (PARTITION BY origin_airport_iata, destination_airport_iata
                             ORDER BY n DESC, ord) = 1
), totals AS (
  SELECT origin_airport_iata, destination_airport_iata, count(*) AS rows, count(reason) AS rejected_rows
  FROM c GROUP BY 1, 2
)
SELECT t.origin_airport_iata, t.destination_airport_iata, t.rows::BIGINT AS rows,
       t.rejected_rows::BIGINT AS rejected_rows, t.rejected_rows / t.rows AS rejected_share,
       top.reason AS top_reason
FROM totals t
LEFT JOIN top ON top.origin_airport_iata IS NOT DISTINCT FROM t.origin_airport_iata
             AND top.destination_airport_iata IS NOT DISTINCT FROM t.destination_airport_iata
WHERE t.rejected_rows > 0
"""
