"""Reports over the polled feed, the details fetches and the airport lookup.

Feed rows can arrive more than once: identical copies, or replays of the same
`feed_seq` with a later `received_at`. Reports that count deliveries reduce
rows to one per `feed_seq` first; those that count rows keep every copy.
Snapshot keys are the UTC date and hour of `polled_at`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.config import SENTINEL
from skytally.functions import (
    continent_from_timezone,
    haversine_km,
    manufacturer_from_model,
    round_half_up,
    snapshot_date,
    snapshot_hour,
)
from skytally.operators import asc, desc, fits_broadcast, top_rows

_ORIGIN, _DEST = "origin_airport_iata", "destination_airport_iata"
_MICROS_PER_HOUR = 3_600_000_000


def _with_snapshot(feed: DataFrame) -> DataFrame:
    return feed.withColumn("date", snapshot_date(F.col("polled_at"))).withColumn(
        "hour", snapshot_hour(F.col("polled_at"))
    )


def _usable_code(c) -> F.Column:
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit(SENTINEL))


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def first_delivery(feed: DataFrame) -> DataFrame:
    """One row per `feed_seq`: its earliest delivery, ties in column order."""
    rest = [c for c in feed.columns if c not in ("feed_seq", "received_at")]
    return top_rows(feed, [asc("received_at"), *[asc(c) for c in rest]], by=["feed_seq"])


def feed_poll_summary(feed: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct deliveries, flights and airlines, first poll
    time and last arrival time."""
    f = _with_snapshot(feed)
    airline = F.when(_usable_code(F.col("airline_icao")), F.col("airline_icao"))
    return f.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("feed_seq").alias("feed_rows"),
        F.count_distinct("id").alias("flights"),
        F.count_distinct(airline).alias("airlines"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("received_at").alias("last_received_at"),
    )


def feed_duplicate_report(feed: DataFrame) -> DataFrame:
    """Feed sequence numbers delivered in more than one row, with the id of their earliest delivery."""
    return (
        feed.groupBy("feed_seq")
        .agg(
            F.min(F.struct("received_at", "id"))["id"].alias("id"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("received_at").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
        .select("feed_seq", "id", "copies", "deliveries", "first_received_at", "last_received_at")
    )


def feed_late_arrivals(feed: DataFrame, late_hours: int = 2, very_late_hours: int = 48) -> DataFrame:
    """Per snapshot: deliveries, those later than `late_hours` and `very_late_hours`
    after their poll, and the worst delay in whole seconds."""
    per_seq = feed.groupBy("feed_seq").agg(
        F.min("polled_at").alias("polled_at"), F.min("received_at").alias("arrival")
    )
    delay = F.unix_micros("arrival") - F.unix_micros("polled_at")
    d = _with_snapshot(per_seq).withColumn("delay", delay)
    return d.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count(F.when(F.col("delay") > late_hours * _MICROS_PER_HOUR, 1)).alias("late_rows"),
        F.count(F.when(F.col("delay") > very_late_hours * _MICROS_PER_HOUR, 1)).alias("very_late_rows"),
        F.floor(F.max("delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def flight_track_distance(feed: DataFrame, segment_hours: int = 1) -> DataFrame:
    """Per flight: positions, length of the track through them, first and last poll.

    Deliveries are first reduced to one row per `feed_seq` (its earliest
    delivery). Points are then cut into segments of `segment_hours` of poll
    time per flight: steps inside a segment come from a window over that
    segment alone, and each segment keeps its first and last point. A second,
    small window over the segment summaries of a flight adds the steps that
    join consecutive segments. No task ever needs all points of one flight,
    so a flight polled far more often than others does not skew the job.
    """
    cols = ["feed_seq", "received_at", "id", "polled_at", "latitude", "longitude"]
    points = first_delivery(feed.select(*cols)).withColumn(
        "seg", F.floor(F.unix_micros("polled_at") / F.lit(segment_hours * _MICROS_PER_HOUR))
    )
    inner = Window.partitionBy("id", "seg").orderBy("polled_at", "feed_seq")
    steps = points.withColumn(
        "step_km",
        haversine_km(
            F.lag("latitude").over(inner),
            F.lag("longitude").over(inner),
            F.col("latitude"),
            F.col("longitude"),
        ),
    )
    first_pt = F.min_by(F.struct("latitude", "longitude"), F.struct("polled_at", "feed_seq"))
    last_pt = F.max_by(F.struct("latitude", "longitude"), F.struct("polled_at", "feed_seq"))
    segments = steps.groupBy("id", "seg").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("step_km").alias("inner_km"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        first_pt.alias("first_pt"),
        last_pt.alias("last_pt"),
    )
    across = Window.partitionBy("id").orderBy("seg")
    prev = F.lag("last_pt").over(across)
    joined = segments.withColumn(
        "join_km",
        haversine_km(prev["latitude"], prev["longitude"], F.col("first_pt.latitude"), F.col("first_pt.longitude")),
    )
    return joined.groupBy("id").agg(
        F.sum("points").cast("long").alias("points"),
        (F.coalesce(F.sum("inner_km"), F.lit(0.0)) + F.coalesce(F.sum("join_km"), F.lit(0.0))).alias("track_km"),
        F.min("first_polled_at").alias("first_polled_at"),
        F.max("last_polled_at").alias("last_polled_at"),
    )


def _sketch_estimate(col: str, lg_k: int):
    """Distinct-count estimate from a DataSketches HLL sketch of 2^lg_k buckets.

    Small sets are kept as exact coupon lists inside the sketch, so small
    groups come out exact; large ones have a relative standard error of about
    1.04 / sqrt(2^lg_k) (0.4 % at lg_k = 16). Sketches merge map-side, so a
    group of any size costs at most 2^lg_k bytes of state.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("long")


def approx_distinct_flights_by_airline(feed: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct flights per airline code, one bounded sketch per code."""
    return (
        feed.where(F.col("airline_icao").isNotNull() & F.col("id").isNotNull())
        .groupBy("airline_icao")
        .agg(_sketch_estimate("id", lg_k).alias("approx_flights"))
    )


def approx_distinct_flights_per_snapshot(feed: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct flights per feed snapshot, one bounded sketch per snapshot."""
    return (
        _with_snapshot(feed)
        .where(F.col("id").isNotNull())
        .groupBy("date", "hour")
        .agg(_sketch_estimate("id", lg_k).alias("approx_flights"))
    )


def approx_top_routes(feed: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most delivered directed routes, counting each `feed_seq` once
    (its earliest delivery).

    Counts come from one aggregation with map-side combining (spilling, so
    memory stays bounded); they are exact, which is within any error bound.
    """
    once = first_delivery(feed.select("feed_seq", "received_at", _ORIGIN, _DEST))
    valid = _usable_code(F.col(_ORIGIN)) & _usable_code(F.col(_DEST))
    per_route = once.where(valid).groupBy(_ORIGIN, _DEST).agg(F.count(F.lit(1)).alias("approx_rows"))
    return top_rows(per_route, [desc("approx_rows"), asc(_ORIGIN), asc(_DEST)], k=k)


def _codes_per_row(feed: DataFrame) -> DataFrame:
    """One row per feed row and distinct airport code it uses (either side)."""
    return feed.select(
        "id", F.explode(F.array_distinct(F.array(F.col(_ORIGIN), F.col(_DEST)))).alias("code")
    ).where(F.col("code").isNotNull())


def unknown_airport_codes(feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes the feed uses that the airport lookup lacks, with rows and flights."""
    codes = _codes_per_row(feed).where(_usable_code(F.col("code")))
    known = _maybe_broadcast(airports.select(F.col("iata").alias("code")))
    unknown = codes.join(known, "code", "left_anti")
    return unknown.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("flights")
    )


def airports_missing_coordinates(airports: DataFrame, feed: DataFrame) -> DataFrame:
    """Airports lacking a coordinate ('missing') or sitting at (0, 0) ('zero'),
    with the feed rows that use them on either side."""
    problem = (
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("missing"))
        .when((F.col("latitude") == 0) & (F.col("longitude") == 0), F.lit("zero"))
    )
    bad = airports.select("iata", "name", problem.alias("problem")).where(F.col("problem").isNotNull())
    uses = (
        _codes_per_row(feed)
        .join(_maybe_broadcast(bad.select(F.col("iata").alias("code"))), "code", "left_semi")
        .groupBy(F.col("code").alias("iata"))
        .agg(F.count(F.lit(1)).alias("feed_rows"))
    )
    return bad.join(uses, "iata", "left").select(
        "iata", "name", "problem", F.coalesce(F.col("feed_rows"), F.lit(0)).cast("long").alias("feed_rows")
    )


def route_distance_km(feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Great-circle distance for every distinct airport pair the feed flies
    between, where both airports are known and located."""
    pairs = feed.select(_ORIGIN, _DEST).distinct()
    located = airports.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "iata", "latitude", "longitude"
    )
    side = F.broadcast if fits_broadcast(located) else (lambda d: d)
    o = side(located.select(F.col("iata").alias(_ORIGIN), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1")))
    d = side(located.select(F.col("iata").alias(_DEST), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2")))
    return pairs.join(o, _ORIGIN).join(d, _DEST).select(
        _ORIGIN,
        _DEST,
        round_half_up(haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))).alias("distance_km"),
    )


# ---------------------------------------------------------------- details


def continent_from_timezone_report(details: DataFrame) -> DataFrame:
    """Each time-zone name in the details, its continent label and the rows holding it."""
    tz = F.explode(
        F.array_distinct(F.array(F.col("origin_airport_timezone_name"), F.col("destination_airport_timezone_name")))
    )
    per_row = details.select(tz.alias("timezone_name")).where(F.col("timezone_name").isNotNull())
    return per_row.groupBy("timezone_name").agg(F.count(F.lit(1)).alias("rows")).select(
        "timezone_name", continent_from_timezone(F.col("timezone_name")).alias("continent"), "rows"
    )


def manufacturer_from_model_report(details: DataFrame) -> DataFrame:
    """Each aircraft model text, its manufacturer and the distinct flights carrying it."""
    return (
        details.where(F.col("aircraft_model").isNotNull())
        .groupBy("aircraft_model")
        .agg(F.count_distinct("id").alias("flights"))
        .select(
            "aircraft_model",
            manufacturer_from_model(F.col("aircraft_model")).alias("aircraft_manufacturer"),
            "flights",
        )
    )


def details_refetch_changes(details: DataFrame) -> DataFrame:
    """Flights fetched more than once: fetches, distinct models and names, times."""
    def usable(c: str):
        return F.when(F.col(c) != F.lit(SENTINEL), F.col(c))

    return (
        details.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_distinct(usable("aircraft_model")).alias("models"),
            F.count_distinct(usable("airline_name")).alias("names"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("fetches") >= 2)
        .select(
            "id",
            "fetches",
            "models",
            "names",
            (F.col("models") > 1).alias("model_changed"),
            "first_fetched_at",
            "last_fetched_at",
        )
    )


_DETAIL_COLUMNS = (
    "aircraft_model",
    "airline_name",
    "origin_airport_name",
    "destination_airport_name",
    "origin_airport_timezone_name",
    "destination_airport_timezone_name",
)


def feed_details_asof(feed: DataFrame, details: DataFrame, segment_hours: int = 1) -> DataFrame:
    """Each delivery with the details of its flight known at poll time.

    An as-of join without pairing rows: deliveries and fetches of a flight are
    merged into one stream ordered by time (fetches first at equal times), and
    each delivery carries forward the last fetch seen. Among fetches sharing a
    time, the one smallest in column order comes last, so it is the one kept.

    The stream is cut into segments of `segment_hours` per flight. Inside a
    segment a window carries fetches forward; each segment's last fetch is then
    carried across the flight's segments by a window over one summary row per
    segment. No task holds all rows of one flight.
    """
    seq = first_delivery(feed.select("feed_seq", "received_at", "id", "polled_at"))
    fetch = F.struct(F.col("fetched_at"), *[F.col(c) for c in ("aircraft_model", "airline_name")])
    deliveries = seq.select(
        "id",
        F.col("polled_at").alias("t"),
        F.lit(1).alias("kind"),
        "feed_seq",
        "polled_at",
        F.lit(None).cast(fetch_type()).alias("fetch"),
        *[F.lit(None).cast("string").alias(f"_k{i}") for i in range(len(_DETAIL_COLUMNS))],
    )
    fetches = details.select(
        "id",
        F.col("fetched_at").alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("long").alias("feed_seq"),
        F.lit(None).cast("timestamp").alias("polled_at"),
        fetch.alias("fetch"),
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(_DETAIL_COLUMNS)],
    )
    merged = deliveries.unionByName(fetches).withColumn(
        "seg", F.floor(F.unix_micros("t") / F.lit(segment_hours * _MICROS_PER_HOUR))
    )
    # Within equal fetch times, sort descending with NULLs first: the reverse of
    # "smallest in column order, NULLs last", so that candidate comes last.
    tie = [F.col(f"_k{i}").desc_nulls_first() for i in range(len(_DETAIL_COLUMNS))]
    order = Window.partitionBy("id", "seg").orderBy(F.col("t").asc(), F.col("kind").asc(), *tie)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = merged.withColumn("known", F.last("fetch", ignorenulls=True).over(upto)).withColumn(
        "seg_last", F.last("fetch", ignorenulls=True).over(whole)
    )
    per_seg = carried.groupBy("id", "seg").agg(F.first("seg_last", ignorenulls=True).alias("seg_last"))
    before = Window.partitionBy("id").orderBy("seg").rowsBetween(Window.unboundedPreceding, -1)
    incoming = per_seg.select("id", "seg", F.last("seg_last", ignorenulls=True).over(before).alias("incoming"))
    out = carried.where(F.col("kind") == 1).join(incoming, ["id", "seg"], "left")
    known = F.coalesce(F.col("known"), F.col("incoming"))
    return out.select(
        "feed_seq",
        "id",
        "polled_at",
        known["fetched_at"].alias("fetched_at"),
        known["aircraft_model"].alias("aircraft_model"),
        known["airline_name"].alias("airline_name"),
    )


def fetch_type() -> str:
    return "struct<fetched_at:timestamp,aircraft_model:string,airline_name:string>"


# Expected results as SQL (DuckDB dialect) over the tables registered under their names.
_FEED_KEY_SQL = """
  DATE '1970-01-01' + CAST(epoch_us(polled_at) // 86400000000 AS INTEGER) AS date,
  CAST((epoch_us(polled_at) // 3600000000) % 24 AS INTEGER) AS hour
"""

FEED_POLL_SUMMARY_SQL = """
SELECT date, hour, count(*)::BIGINT AS rows, count(DISTINCT feed_seq)::BIGINT AS feed_rows,
       count(DISTINCT id)::BIGINT AS flights,
       count(DISTINCT CASE WHEN airline_icao NOT IN ('', 'N/A') THEN airline_icao END)::BIGINT AS airlines,
       min(polled_at) AS first_polled_at, max(received_at) AS last_received_at
FROM (SELECT *, """ + _FEED_KEY_SQL + """ FROM flight_feed)
GROUP BY 1, 2
"""

FEED_DUPLICATE_REPORT_SQL = """
SELECT feed_seq, arg_min(id, (received_at, id)) AS id, count(*)::BIGINT AS copies,
       count(DISTINCT received_at)::BIGINT AS deliveries,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM flight_feed GROUP BY feed_seq HAVING count(*) > 1
"""

FEED_LATE_ARRIVALS_SQL = """
WITH s AS (
  SELECT feed_seq, min(polled_at) AS polled_at,
         epoch_us(min(received_at)) - epoch_us(min(polled_at)) AS delay
  FROM flight_feed GROUP BY feed_seq
)
SELECT date, hour, count(*)::BIGINT AS feed_rows,
       count(*) FILTER (WHERE delay > 2 * 3600000000)::BIGINT AS late_rows,
       count(*) FILTER (WHERE delay > 48 * 3600000000)::BIGINT AS very_late_rows,
       (max(delay) // 1000000)::BIGINT AS max_delay_seconds
FROM (SELECT *, """ + _FEED_KEY_SQL + """ FROM s)
GROUP BY 1, 2
"""

FLIGHT_TRACK_DISTANCE_SQL = """
WITH s AS (
  SELECT feed_seq, id, polled_at, latitude AS lat, longitude AS lon
  FROM flight_feed
  QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY received_at, id ASC NULLS LAST,
          polled_at ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) = 1
), steps AS (
  SELECT id, polled_at, lat, lon,
         lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM s WINDOW w AS (PARTITION BY id ORDER BY polled_at, feed_seq)
)
SELECT id, count(*)::BIGINT AS points,
       coalesce(sum(CASE WHEN lat IS NOT NULL AND lon IS NOT NULL
                              AND plat IS NOT NULL AND plon IS NOT NULL
                         THEN 2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(lat - plat) / 2), 2)
           + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) END), 0.0)
         AS track_km,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM steps GROUP BY id
"""

UNKNOWN_AIRPORT_CODES_SQL = """
WITH c AS (
  SELECT id, unnest(list_distinct([origin_airport_iata, destination_airport_iata])) AS code
  FROM flight_feed
)
SELECT code, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS flights
FROM c
WHERE code IS NOT NULL AND code NOT IN ('', 'N/A')
  AND code NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
GROUP BY code
"""

AIRPORTS_MISSING_COORDINATES_SQL = """
WITH bad AS (
  SELECT iata, name,
         CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
              WHEN latitude = 0 AND longitude = 0 THEN 'zero' END AS problem
  FROM airports
), c AS (
  SELECT unnest(list_distinct([origin_airport_iata, destination_airport_iata])) AS code
  FROM flight_feed
)
SELECT iata, name, problem,
       (SELECT count(*) FROM c WHERE c.code = bad.iata)::BIGINT AS feed_rows
FROM bad WHERE problem IS NOT NULL
"""

ROUTE_DISTANCE_KM_SQL = """
WITH p AS (
  SELECT DISTINCT origin_airport_iata, destination_airport_iata FROM flight_feed
)
SELECT p.origin_airport_iata, p.destination_airport_iata,
       round(2 * 6371.0 * asin(sqrt(least(1.0,
             pow(sin(radians(d.latitude - o.latitude) / 2), 2)
             + cos(radians(o.latitude)) * cos(radians(d.latitude))
               * pow(sin(radians(d.longitude - o.longitude) / 2), 2)))), 2) AS distance_km
FROM p
JOIN airports o ON o.iata = p.origin_airport_iata
JOIN airports d ON d.iata = p.destination_airport_iata
WHERE o.latitude IS NOT NULL AND o.longitude IS NOT NULL
  AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
"""

CONTINENT_FROM_TIMEZONE_SQL = """
WITH t AS (
  SELECT unnest(list_distinct([origin_airport_timezone_name, destination_airport_timezone_name])) AS tz
  FROM flight_details
)
SELECT tz AS timezone_name, split_part(tz, '/', 1) AS continent, count(*)::BIGINT AS rows
FROM t WHERE tz IS NOT NULL GROUP BY tz
"""

MANUFACTURER_FROM_MODEL_SQL = """
SELECT aircraft_model, split_part(aircraft_model, ' ', 1) AS aircraft_manufacturer,
       count(DISTINCT id)::BIGINT AS flights
FROM flight_details WHERE aircraft_model IS NOT NULL GROUP BY aircraft_model
"""

DETAILS_REFETCH_CHANGES_SQL = """
SELECT id, count(*)::BIGINT AS fetches,
       count(DISTINCT nullif(aircraft_model, 'N/A'))::BIGINT AS models,
       count(DISTINCT nullif(airline_name, 'N/A'))::BIGINT AS names,
       count(DISTINCT nullif(aircraft_model, 'N/A')) > 1 AS model_changed,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM flight_details GROUP BY id HAVING count(*) >= 2
"""

FEED_DETAILS_ASOF_SQL = """
WITH s AS (
  SELECT feed_seq, id, polled_at FROM flight_feed
  QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY received_at,
          id ASC NULLS LAST, polled_at ASC NULLS LAST) = 1
), m AS (
  SELECT s.feed_seq, s.id, s.polled_at, d.fetched_at, d.aircraft_model, d.airline_name,
         row_number() OVER (PARTITION BY s.feed_seq ORDER BY d.fetched_at DESC NULLS LAST,
           d.aircraft_model ASC NULLS LAST, d.airline_name ASC NULLS LAST,
           d.origin_airport_name ASC NULLS LAST, d.destination_airport_name ASC NULLS LAST,
           d.origin_airport_timezone_name ASC NULLS LAST,
           d.destination_airport_timezone_name ASC NULLS LAST) AS rn
  FROM s LEFT JOIN flight_details d ON d.id = s.id AND d.fetched_at <= s.polled_at
)
SELECT feed_seq, id, polled_at, fetched_at, aircraft_model, airline_name FROM m WHERE rn = 1
"""

APPROX_TOP_ROUTES_SQL = """
WITH once AS (
  SELECT * FROM flight_feed
  QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY received_at,
          origin_airport_iata ASC NULLS LAST, destination_airport_iata ASC NULLS LAST) = 1
)
SELECT origin_airport_iata, destination_airport_iata, count(*)::BIGINT AS approx_rows
FROM once
WHERE origin_airport_iata NOT IN ('', 'N/A') AND destination_airport_iata NOT IN ('', 'N/A')
GROUP BY 1, 2
ORDER BY approx_rows DESC, origin_airport_iata, destination_airport_iata
LIMIT 10
"""


def airline_feed_latency(feed: DataFrame, late_hours: int = 2) -> DataFrame:
    """Per airline code: deliveries (distinct feed_seq, first delivery each),
    those landing more than `late_hours` after their poll, their share and the
    longest delay in seconds."""
    once = first_delivery(feed.select("feed_seq", "received_at", "polled_at", "airline_icao"))
    valid = _usable_code(F.col("airline_icao"))
    delay = (F.unix_micros("received_at") - F.unix_micros("polled_at")) / F.lit(1_000_000)
    d = once.where(valid).select("airline_icao", delay.alias("delay_s"))
    return d.groupBy("airline_icao").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("delay_s") > late_hours * 3600, 1)).alias("late_deliveries"),
        (F.count(F.when(F.col("delay_s") > late_hours * 3600, 1)) / F.count(F.lit(1))).alias("late_share"),
        F.max("delay_s").alias("max_delay_s"),
    )


AIRLINE_FEED_LATENCY_SQL = """
WITH once AS (
  SELECT * FROM flight_feed
  QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY received_at,
          polled_at ASC NULLS LAST, airline_icao ASC NULLS LAST) = 1
), d AS (
  SELECT airline_icao, (epoch_us(received_at) - epoch_us(polled_at)) / 1000000.0 AS delay_s
  FROM once WHERE airline_icao IS NOT NULL AND airline_icao NOT IN ('', 'N/A')
)
SELECT airline_icao, count(*)::BIGINT AS deliveries,
       count(*) FILTER (WHERE delay_s > 7200)::BIGINT AS late_deliveries,
       count(*) FILTER (WHERE delay_s > 7200) / count(*) AS late_share,
       max(delay_s) AS max_delay_s
FROM d GROUP BY airline_icao
"""
