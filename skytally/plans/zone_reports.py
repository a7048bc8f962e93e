"""Reports over the whole raw zone: airlines, routes, airports, snapshots.

Inputs are raw-zone rows (`raw_flight` layout). Every report starts from
`raw_zone.prepare` or `raw_zone.typed`, so sentinel text is NULL throughout.

Distinct counts are exact. Where one report needs several distinct counts
over different keys, rows are first reduced to the distinct combinations it
needs, so each later aggregate works on already-deduplicated rows and a hot
airline or airport is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.config import DISTANCE, RAW_COLUMNS, SENTINEL
from skytally.functions import is_decimal_text, manufacturer_from_model
from skytally.operators import asc, desc, fits_broadcast, top_rows
from skytally.plans import raw_zone
from skytally.plans.indicators import regional

_ORIGIN, _DEST = "origin_airport_iata", "destination_airport_iata"


def snapshot_hours(df: DataFrame) -> DataFrame:
    """Adds `snap_h`: hours since the epoch of the snapshot (date at hour, UTC)."""
    return df.withColumn(
        "snap_h", F.unix_date("date").cast("long") * 24 + F.col("hour").cast("long")
    )


def airline_name_variants(raw: DataFrame) -> DataFrame:
    """Airline codes seen with two or more exact name spellings, names sorted."""
    p = raw_zone.prepare(raw)
    pairs = (
        p.where(F.col("airline_icao").isNotNull() & F.col("airline_name").isNotNull())
        .select("airline_icao", "airline_name")
        .distinct()
    )
    return (
        pairs.groupBy("airline_icao")
        .agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("airline_name")).alias("names"))
        .where(F.col("name_count") >= 2)
    )


def airlines_sharing_routes(raw: DataFrame) -> DataFrame:
    """Pairs of airline codes (a < b) flying common directed routes, with the count.

    Rows are first reduced to distinct (route, airline), so traffic volume
    never reaches the join: the pairs a route contributes are bounded by the
    square of the airlines flying it, whatever its number of flights. A route
    flown by unusually many airlines is split across tasks by AQE's skew-join
    handling rather than paired in one task.
    """
    p = raw_zone.prepare(raw)
    flown = (
        p.where(F.col("airline_icao").isNotNull() & F.col(_ORIGIN).isNotNull() & F.col(_DEST).isNotNull())
        .select(_ORIGIN, _DEST, "airline_icao")
        .distinct()
    )
    a = flown.select(_ORIGIN, _DEST, F.col("airline_icao").alias("airline_a"))
    b = flown.select(_ORIGIN, _DEST, F.col("airline_icao").alias("airline_b"))
    return (
        a.join(b, [_ORIGIN, _DEST])
        .where(F.col("airline_a") < F.col("airline_b"))
        .groupBy("airline_a", "airline_b")
        .agg(F.count(F.lit(1)).alias("shared_routes"))
    )


def busiest_routes(raw: DataFrame, k: int = 20) -> DataFrame:
    """The `k` directed routes with the most distinct flights, ranked from 1."""
    p = raw_zone.prepare(raw).where(F.col(_ORIGIN).isNotNull() & F.col(_DEST).isNotNull())
    per_route = p.groupBy(_ORIGIN, _DEST).agg(
        F.count_distinct("id").alias("flights"), F.count(F.lit(1)).alias("rows")
    )
    top = top_rows(per_route, [desc("flights"), asc(_ORIGIN), asc(_DEST)], k=k, rank_column="rank")
    return top.select(F.col("rank").cast("int").alias("rank"), _ORIGIN, _DEST, "flights", "rows")


def busiest_airports(raw: DataFrame) -> DataFrame:
    """Per airport code: distinct departing, arriving and total flights."""
    p = raw_zone.prepare(raw)
    sides = p.select(F.col(_ORIGIN).alias("airport_iata"), "id", F.lit(1).alias("dep"), F.lit(0).alias("arr")).unionByName(
        p.select(F.col(_DEST).alias("airport_iata"), "id", F.lit(0).alias("dep"), F.lit(1).alias("arr"))
    ).where(F.col("airport_iata").isNotNull())
    per_flight = sides.groupBy("airport_iata", "id").agg(F.max("dep").alias("dep"), F.max("arr").alias("arr"))
    known = F.col("id").isNotNull()
    return per_flight.groupBy("airport_iata").agg(
        F.coalesce(F.sum(F.when(known, F.col("dep"))), F.lit(0)).cast("long").alias("departures"),
        F.coalesce(F.sum(F.when(known, F.col("arr"))), F.lit(0)).cast("long").alias("arrivals"),
        F.count("id").alias("flights"),
    )


def continent_pair_matrix(raw: DataFrame) -> DataFrame:
    """Distinct flights, rows and mean distance per (origin, destination) continent."""
    t = raw_zone.typed(raw).where(
        F.col("origin_airport_continent").isNotNull() & F.col("destination_airport_continent").isNotNull()
    )
    return t.groupBy(
        F.col("origin_airport_continent").alias("origin_continent"),
        F.col("destination_airport_continent").alias("destination_continent"),
    ).agg(
        F.count_distinct("id").alias("flights"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(DISTANCE).alias("average_km"),
    )


def daily_distinct_flights_by_airline(raw: DataFrame) -> DataFrame:
    """Per day and airline code: distinct flights over the day, snapshots holding the code."""
    p = raw_zone.prepare(raw).where(F.col("airline_icao").isNotNull())
    per_hour = p.groupBy("date", "airline_icao", "hour").agg(F.lit(1).alias("_one"))
    flights = p.groupBy("date", "airline_icao").agg(F.count_distinct("id").alias("flights"))
    hours = per_hour.groupBy("date", "airline_icao").agg(F.count(F.lit(1)).alias("snapshots"))
    return flights.join(hours, ["date", "airline_icao"]).select(
        "date", "airline_icao", "flights", "snapshots"
    )


def distance_band_histogram(raw: DataFrame, band_km: int = 1000) -> DataFrame:
    """Rows and distinct flights per distance band of `band_km` kilometres."""
    t = raw_zone.typed(raw).where(F.col(DISTANCE).isNotNull())
    band = (F.floor(F.col(DISTANCE) / F.lit(band_km)) * F.lit(band_km)).cast("long")
    return t.groupBy(band.alias("band_start_km")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("flights")
    )


def flight_snapshot_presence(raw: DataFrame) -> DataFrame:
    """Per flight id: snapshots holding it, its rows, first and last snapshot times."""
    s = snapshot_hours(raw)
    return s.groupBy("id").agg(
        F.count_distinct("snap_h").alias("snapshots"),
        F.count(F.lit(1)).alias("rows"),
        F.timestamp_seconds(F.min("snap_h") * 3600).alias("first_seen"),
        F.timestamp_seconds(F.max("snap_h") * 3600).alias("last_seen"),
    )


def manufacturer_share_by_continent(raw: DataFrame) -> DataFrame:
    """Each manufacturer's share of distinct flights departing each continent."""
    p = raw_zone.prepare(raw).where(F.col("origin_airport_continent").isNotNull())
    rows = p.select(
        F.col("origin_airport_continent").alias("continent"),
        manufacturer_from_model(F.col("aircraft_model")).alias("aircraft_manufacturer"),
        "id",
    )
    per = rows.groupBy("continent", "aircraft_manufacturer").agg(F.count_distinct("id").alias("flights"))
    total = rows.groupBy("continent").agg(F.count_distinct("id").alias("_total"))
    return per.join(total, "continent").select(
        "continent",
        "aircraft_manufacturer",
        "flights",
        F.when(F.col("_total") > 0, F.col("flights") / F.col("_total")).alias("share"),
    )


def new_routes_by_day(raw: DataFrame) -> DataFrame:
    """Per date: distinct routes flown and routes flown for the first time."""
    p = raw_zone.prepare(raw)
    daily = (
        p.where(F.col(_ORIGIN).isNotNull() & F.col(_DEST).isNotNull())
        .select("date", _ORIGIN, _DEST)
        .distinct()
    )
    routes = daily.groupBy("date").agg(F.count(F.lit(1)).alias("routes"))
    first = daily.groupBy(_ORIGIN, _DEST).agg(F.min("date").alias("date"))
    new = first.groupBy("date").agg(F.count(F.lit(1)).alias("new_routes"))
    dates = p.select("date").distinct()
    return (
        dates.join(routes, "date", "left")
        .join(new, "date", "left")
        .select(
            "date",
            F.coalesce(F.col("routes"), F.lit(0)).cast("long").alias("routes"),
            F.coalesce(F.col("new_routes"), F.lit(0)).cast("long").alias("new_routes"),
        )
    )


def hub_share_by_airline(raw: DataFrame) -> DataFrame:
    """Per airline code: distinct flights, its busiest origin and that origin's share."""
    p = raw_zone.prepare(raw).where(F.col("airline_icao").isNotNull())
    flights = p.groupBy("airline_icao").agg(F.count_distinct("id").alias("flights"))
    per_origin = (
        p.where(F.col(_ORIGIN).isNotNull())
        .groupBy("airline_icao", _ORIGIN)
        .agg(F.count_distinct("id").alias("hub_flights"))
    )
    hub = top_rows(per_origin, [desc("hub_flights"), asc(_ORIGIN)], by=["airline_icao"])
    return flights.join(hub, "airline_icao", "left").select(
        "airline_icao",
        "flights",
        F.col(_ORIGIN).alias("hub_airport"),
        F.coalesce(F.col("hub_flights"), F.lit(0)).cast("long").alias("hub_flights"),
        F.when(
            F.col("flights") > 0, F.coalesce(F.col("hub_flights"), F.lit(0)) / F.col("flights")
        ).alias("hub_share"),
    )


def top_airlines_per_continent(raw: DataFrame, k: int = 5) -> DataFrame:
    """Per continent, the `k` airline codes with the most distinct regional flights."""
    reg = regional(raw_zone.prepare(raw)).where(F.col("airline_icao").isNotNull())
    per = reg.groupBy(F.col("origin_airport_continent").alias("continent"), "airline_icao").agg(
        F.count_distinct("id").alias("flights")
    )
    top = top_rows(per, [desc("flights"), asc("airline_icao")], k=k, by=["continent"], rank_column="rank")
    return top.select("continent", F.col("rank").cast("int").alias("rank"), "airline_icao", "flights")


def top3_airlines_per_snapshot(raw: DataFrame, k: int = 3) -> DataFrame:
    """Per snapshot, the `k` airline codes with the most distinct flights."""
    p = raw_zone.prepare(raw).where(F.col("airline_icao").isNotNull())
    per = p.groupBy("date", "hour", "airline_icao").agg(F.count_distinct("id").alias("flights"))
    top = top_rows(per, [desc("flights"), asc("airline_icao")], k=k, by=["date", "hour"], rank_column="rank")
    return top.select("date", "hour", F.col("rank").cast("int").alias("rank"), "airline_icao", "flights")


def airline_flight_counts_by_snapshot(raw: DataFrame) -> DataFrame:
    """Distinct flights and rows per snapshot, airline code and name."""
    p = raw_zone.prepare(raw)
    return p.groupBy("date", "hour", "airline_icao", "airline_name").agg(
        F.count_distinct("id").alias("flights"), F.count(F.lit(1)).alias("rows")
    )


def _previous_snapshots(df: DataFrame) -> DataFrame:
    """(snap_h, prev_h): each snapshot and the next older one present.

    The window runs over one row per snapshot, which is tiny however large the
    zone is, so a single ordered partition is fine here.
    """
    keys = df.select("snap_h").distinct()
    return keys.withColumn("prev_h", F.lag("snap_h").over(Window.orderBy("snap_h")))


def airline_rank_movement(raw: DataFrame) -> DataFrame:
    """Each airline's rank by distinct flights per snapshot, and in the one before."""
    p = snapshot_hours(raw_zone.prepare(raw)).where(F.col("airline_icao").isNotNull())
    per = p.groupBy("snap_h", "date", "hour", "airline_icao").agg(F.count_distinct("id").alias("flights"))
    ranked = per.withColumn(
        "rank", F.rank().over(Window.partitionBy("snap_h").orderBy(F.col("flights").desc()))
    )
    prev = _previous_snapshots(ranked)
    before = ranked.select(
        F.col("snap_h").alias("prev_h"), "airline_icao", F.col("rank").alias("previous_rank")
    )
    return (
        ranked.join(prev, "snap_h")
        .join(before, ["prev_h", "airline_icao"], "left")
        .select(
            "date",
            "hour",
            "airline_icao",
            "flights",
            F.col("rank").cast("int").alias("rank"),
            F.col("previous_rank").cast("int").alias("previous_rank"),
        )
    )


def rolling_24h_airline_activity(raw: DataFrame, window_hours: int = 24) -> DataFrame:
    """Per snapshot and airline present in it: distinct flights and snapshots
    holding the code over the `window_hours` hours ending at that snapshot.

    A sighting counts for `window_hours`, or until the flight's next sighting
    takes over, so a flight's sightings never overlap. Flights in a window are
    then the sightings begun minus those ended: a running sum over one row per
    airline and hour.
    """
    p = snapshot_hours(raw_zone.prepare(raw)).where(F.col("airline_icao").isNotNull())
    seen = p.select("snap_h", "airline_icao", "id").distinct()
    following = F.lead("snap_h").over(Window.partitionBy("airline_icao", "id").orderBy("snap_h"))
    expiry = F.col("snap_h") + window_hours
    counted = F.col("id").isNotNull().cast("long")
    changes = seen.withColumn("until", F.least(following, expiry)).select(
        "airline_icao",
        F.inline(
            F.array(
                F.struct(F.col("snap_h"), counted.alias("change"), F.lit(True).alias("is_present")),
                F.struct(F.col("until").alias("snap_h"), (-counted).alias("change"), F.lit(False).alias("is_present")),
            )
        ),
    )
    hours = changes.groupBy("airline_icao", "snap_h").agg(F.sum("change").alias("change"), F.max("is_present").alias("is_present"))
    by_airline = Window.partitionBy("airline_icao").orderBy("snap_h")
    totals = hours.select(
        "airline_icao", "snap_h", "is_present",
        F.sum("change").over(by_airline).alias("flights_24h"),
        F.count_if("is_present").over(by_airline.rangeBetween(1 - window_hours, 0)).alias("snapshots_24h"),
    )
    return totals.where("is_present").select(
        F.date_from_unix_date(F.floor(F.col("snap_h") / 24).cast("int")).alias("date"),
        F.pmod(F.col("snap_h"), F.lit(24)).cast("int").alias("hour"),
        "airline_icao",
        "flights_24h",
        "snapshots_24h",
    )


def snapshot_flight_turnover(raw: DataFrame) -> DataFrame:
    """Per snapshot: flights, and how many are new, continuing or ended since the
    previous snapshot present."""
    s = snapshot_hours(raw).where(F.col("id").isNotNull())
    cur = s.select("snap_h", "id").distinct()
    prev = _previous_snapshots(cur)
    nxt = prev.where(F.col("prev_h").isNotNull()).select(
        F.col("prev_h").alias("from_h"), F.col("snap_h").alias("to_h")
    )
    if fits_broadcast(nxt):
        nxt = F.broadcast(nxt)
    carried = cur.join(nxt, cur.snap_h == nxt.from_h).select(
        F.col("to_h").alias("snap_h"), "id", F.lit(True).alias("was_there")
    )
    both = cur.withColumn("is_here", F.lit(True)).join(carried, ["snap_h", "id"], "full")
    per = both.groupBy("snap_h").agg(
        F.count(F.when(F.col("is_here").isNotNull(), 1)).alias("flights"),
        F.count(F.when(F.col("is_here").isNotNull() & F.col("was_there").isNull(), 1)).alias("new_flights"),
        F.count(F.when(F.col("is_here").isNotNull() & F.col("was_there").isNotNull(), 1)).alias(
            "continuing_flights"
        ),
        F.count(F.when(F.col("is_here").isNull(), 1)).alias("ended_flights"),
    )
    return prev.select("snap_h").join(per, "snap_h", "left").select(
        F.date_from_unix_date(F.floor(F.col("snap_h") / 24).cast("int")).alias("date"),
        F.pmod(F.col("snap_h"), F.lit(24)).cast("int").alias("hour"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("flights", "new_flights", "continuing_flights", "ended_flights")
        ],
    )


def snapshot_quality_report(raw: DataFrame) -> DataFrame:
    """Per snapshot: rows, repeated rows, rows with sentinels, rows without an
    airline, rows with an unusable distance, distinct flights.

    Rows are first grouped by their whole content, which both counts repeats
    and shrinks the input of the per-snapshot totals.
    """
    whole = raw.groupBy("date", "hour", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    sentinel = F.lit(False)
    for c in RAW_COLUMNS:
        sentinel = sentinel | F.coalesce(F.col(c) == F.lit(SENTINEL), F.lit(False))
    no_airline = F.col("airline_icao").isNull() | (F.col("airline_icao") == F.lit(SENTINEL))
    bad_distance = ~F.coalesce(is_decimal_text(F.col(DISTANCE)), F.lit(False))
    n = F.col("_n")
    return whole.groupBy("date", "hour").agg(
        F.sum(n).alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(sentinel, n)), F.lit(0)).cast("long").alias("sentinel_rows"),
        F.coalesce(F.sum(F.when(no_airline, n)), F.lit(0)).cast("long").alias("no_airline_rows"),
        F.coalesce(F.sum(F.when(bad_distance, n)), F.lit(0)).cast("long").alias("bad_distance_rows"),
        F.count_distinct("id").alias("flights"),
    )


def approx_distance_quantiles_by_continent(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of regional distances per continent.

    `percentile_approx` keeps a bounded sketch per group and returns values
    present in the data; its rank error is at most n / `accuracy`.
    """
    reg = regional(raw_zone.typed(raw)).where(F.col(DISTANCE).isNotNull())
    q = F.percentile_approx(DISTANCE, [0.5, 0.9, 0.99], accuracy)
    agg = reg.groupBy(F.col("origin_airport_continent").alias("continent")).agg(q.alias("q"))
    return agg.select(
        "continent",
        F.col("q")[0].alias("p50_km"),
        F.col("q")[1].alias("p90_km"),
        F.col("q")[2].alias("p99_km"),
    )


def snapshot_volume_sql(view: str) -> str:
    """Spark SQL for per-snapshot volume over a registered raw-zone view."""
    return f"""
        SELECT date, hour,
               count(*) AS rows,
               count(DISTINCT id) AS flights,
               count(DISTINCT airline_icao) AS airlines
        FROM {view}
        GROUP BY date, hour
    """


# Expected results as SQL (DuckDB dialect) over the tables registered under their names.
# `RAW_NULLED_SQL` is the whole raw zone with sentinels as NULL, named `rf`.
RAW_NULLED_SQL = """
WITH rf AS (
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
         CASE WHEN regexp_full_match(distance_origine_destination_airports_km,
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN CAST(distance_origine_destination_airports_km AS DOUBLE) END AS dist,
         date, hour
  FROM raw_flight
)
"""

AIRLINE_NAME_VARIANTS_SQL = RAW_NULLED_SQL + """
SELECT airline_icao, count(*)::BIGINT AS name_count, list_sort(list(airline_name)) AS names
FROM (SELECT DISTINCT airline_icao, airline_name FROM rf
      WHERE airline_icao IS NOT NULL AND airline_name IS NOT NULL)
GROUP BY airline_icao
HAVING count(*) >= 2
"""

AIRLINES_SHARING_ROUTES_SQL = RAW_NULLED_SQL + """
, f AS (
  SELECT DISTINCT origin_airport_iata AS o, destination_airport_iata AS d, airline_icao AS a
  FROM rf WHERE airline_icao IS NOT NULL AND origin_airport_iata IS NOT NULL
            AND destination_airport_iata IS NOT NULL
)
SELECT x.a AS airline_a, y.a AS airline_b, count(*)::BIGINT AS shared_routes
FROM f x JOIN f y ON x.o = y.o AND x.d = y.d AND x.a < y.a
GROUP BY 1, 2
"""

BUSIEST_ROUTES_SQL = RAW_NULLED_SQL + """
, r AS (
  SELECT origin_airport_iata, destination_airport_iata,
         count(DISTINCT id)::BIGINT AS flights, count(*)::BIGINT AS rows
  FROM rf WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin_airport_iata, destination_airport_iata) AS INTEGER) AS rank,
       origin_airport_iata, destination_airport_iata, flights, rows
FROM r
QUALIFY rank <= 20
"""

BUSIEST_AIRPORTS_SQL = RAW_NULLED_SQL + """
, s AS (
  SELECT origin_airport_iata AS c, id, 1 AS dep, 0 AS arr FROM rf
  UNION ALL
  SELECT destination_airport_iata AS c, id, 0 AS dep, 1 AS arr FROM rf
)
SELECT c AS airport_iata,
       count(DISTINCT CASE WHEN dep = 1 THEN id END)::BIGINT AS departures,
       count(DISTINCT CASE WHEN arr = 1 THEN id END)::BIGINT AS arrivals,
       count(DISTINCT id)::BIGINT AS flights
FROM s WHERE c IS NOT NULL
GROUP BY c
"""

CONTINENT_PAIR_MATRIX_SQL = RAW_NULLED_SQL + """
SELECT origin_airport_continent AS origin_continent,
       destination_airport_continent AS destination_continent,
       count(DISTINCT id)::BIGINT AS flights, count(*)::BIGINT AS rows,
       avg(dist) AS average_km
FROM rf
WHERE origin_airport_continent IS NOT NULL AND destination_airport_continent IS NOT NULL
GROUP BY 1, 2
"""

DAILY_DISTINCT_FLIGHTS_BY_AIRLINE_SQL = RAW_NULLED_SQL + """
SELECT date, airline_icao, count(DISTINCT id)::BIGINT AS flights,
       count(DISTINCT hour)::BIGINT AS snapshots
FROM rf WHERE airline_icao IS NOT NULL
GROUP BY 1, 2
"""

DISTANCE_BAND_HISTOGRAM_SQL = RAW_NULLED_SQL + """
SELECT (floor(dist / 1000) * 1000)::BIGINT AS band_start_km,
       count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS flights
FROM rf WHERE dist IS NOT NULL
GROUP BY 1
"""

FLIGHT_SNAPSHOT_PRESENCE_SQL = """
SELECT id, count(DISTINCT (date, hour))::BIGINT AS snapshots, count(*)::BIGINT AS rows,
       min(CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR)::TIMESTAMPTZ AS first_seen,
       max(CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR)::TIMESTAMPTZ AS last_seen
FROM raw_flight
GROUP BY id
"""

MANUFACTURER_SHARE_BY_CONTINENT_SQL = RAW_NULLED_SQL + """
, m AS (
  SELECT origin_airport_continent AS continent,
         CASE WHEN aircraft_model IS NULL THEN NULL ELSE split_part(aircraft_model, ' ', 1) END
           AS aircraft_manufacturer,
         id
  FROM rf WHERE origin_airport_continent IS NOT NULL
), t AS (
  SELECT continent, count(DISTINCT id) AS total FROM m GROUP BY 1
)
SELECT m.continent, aircraft_manufacturer, count(DISTINCT id)::BIGINT AS flights,
       count(DISTINCT id) / any_value(t.total) AS share
FROM m JOIN t USING (continent)
GROUP BY 1, 2
"""

NEW_ROUTES_BY_DAY_SQL = RAW_NULLED_SQL + """
, d AS (
  SELECT DISTINCT date, origin_airport_iata AS o, destination_airport_iata AS x
  FROM rf WHERE origin_airport_iata IS NOT NULL AND destination_airport_iata IS NOT NULL
), first AS (
  SELECT o, x, min(date) AS date FROM d GROUP BY 1, 2
)
SELECT dates.date,
       (SELECT count(*) FROM d WHERE d.date = dates.date)::BIGINT AS routes,
       (SELECT count(*) FROM first WHERE first.date = dates.date)::BIGINT AS new_routes
FROM (SELECT DISTINCT date FROM rf) dates
"""

HUB_SHARE_BY_AIRLINE_SQL = RAW_NULLED_SQL + """
, a AS (
  SELECT airline_icao, count(DISTINCT id)::BIGINT AS flights FROM rf
  WHERE airline_icao IS NOT NULL GROUP BY 1
), h AS (
  SELECT airline_icao, origin_airport_iata, count(DISTINCT id)::BIGINT AS n FROM rf
  WHERE airline_icao IS NOT NULL AND origin_airport_iata IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY airline_icao ORDER BY n DESC, origin_airport_iata) = 1
)
SELECT a.airline_icao, a.flights, h.origin_airport_iata AS hub_airport,
       coalesce(h.n, 0)::BIGINT AS hub_flights,
       CASE WHEN a.flights > 0 THEN coalesce(h.n, 0) / a.flights END AS hub_share
FROM a LEFT JOIN h USING (airline_icao)
"""

TOP_AIRLINES_PER_CONTINENT_SQL = RAW_NULLED_SQL + """
, c AS (
  SELECT origin_airport_continent AS continent, airline_icao, count(DISTINCT id)::BIGINT AS flights
  FROM rf
  WHERE origin_airport_continent = destination_airport_continent AND airline_icao IS NOT NULL
  GROUP BY 1, 2
)
SELECT continent,
       CAST(row_number() OVER (PARTITION BY continent ORDER BY flights DESC, airline_icao) AS INTEGER) AS rank,
       airline_icao, flights
FROM c
QUALIFY rank <= 5
"""

TOP3_AIRLINES_PER_SNAPSHOT_SQL = RAW_NULLED_SQL + """
, c AS (
  SELECT date, hour, airline_icao, count(DISTINCT id)::BIGINT AS flights
  FROM rf WHERE airline_icao IS NOT NULL GROUP BY 1, 2, 3
)
SELECT date, hour,
       CAST(row_number() OVER (PARTITION BY date, hour ORDER BY flights DESC, airline_icao) AS INTEGER) AS rank,
       airline_icao, flights
FROM c
QUALIFY rank <= 3
"""

AIRLINE_FLIGHT_COUNTS_BY_SNAPSHOT_SQL = RAW_NULLED_SQL + """
SELECT date, hour, airline_icao, airline_name,
       count(DISTINCT id)::BIGINT AS flights, count(*)::BIGINT AS rows
FROM rf GROUP BY 1, 2, 3, 4
"""

AIRLINE_RANK_MOVEMENT_SQL = RAW_NULLED_SQL + """
, c AS (
  SELECT date, hour, airline_icao, count(DISTINCT id)::BIGINT AS flights
  FROM rf WHERE airline_icao IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY date, hour ORDER BY flights DESC) AS INTEGER) AS rank FROM c
), k AS (
  SELECT date, hour, lag(date) OVER (ORDER BY date, hour) AS pd, lag(hour) OVER (ORDER BY date, hour) AS ph
  FROM (SELECT DISTINCT date, hour FROM r)
)
SELECT r.date, r.hour, r.airline_icao, r.flights, r.rank, p.rank AS previous_rank
FROM r JOIN k USING (date, hour)
LEFT JOIN r p ON p.date = k.pd AND p.hour = k.ph AND p.airline_icao = r.airline_icao
"""

ROLLING_24H_AIRLINE_ACTIVITY_SQL = RAW_NULLED_SQL + """
, s AS (
  SELECT DISTINCT CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS t, date, hour, airline_icao, id
  FROM rf WHERE airline_icao IS NOT NULL
), p AS (
  SELECT DISTINCT t, date, hour, airline_icao FROM s
)
SELECT p.date, p.hour, p.airline_icao,
       count(DISTINCT s.id)::BIGINT AS flights_24h,
       count(DISTINCT s.t)::BIGINT AS snapshots_24h
FROM p JOIN s ON s.airline_icao = p.airline_icao
             AND s.t > p.t - INTERVAL 24 HOUR AND s.t <= p.t
GROUP BY 1, 2, 3
"""

SNAPSHOT_FLIGHT_TURNOVER_SQL = """
WITH ids AS (
  SELECT DISTINCT date, hour, id FROM raw_flight WHERE id IS NOT NULL
), k AS (
  SELECT date, hour, lag(date) OVER (ORDER BY date, hour) AS pd, lag(hour) OVER (ORDER BY date, hour) AS ph
  FROM (SELECT DISTINCT date, hour FROM raw_flight)
)
SELECT k.date, k.hour,
  (SELECT count(*) FROM ids WHERE ids.date = k.date AND ids.hour = k.hour)::BIGINT AS flights,
  (SELECT count(*) FROM ids WHERE ids.date = k.date AND ids.hour = k.hour AND NOT EXISTS (
     SELECT 1 FROM ids p WHERE p.date = k.pd AND p.hour = k.ph AND p.id = ids.id))::BIGINT AS new_flights,
  (SELECT count(*) FROM ids WHERE ids.date = k.date AND ids.hour = k.hour AND EXISTS (
     SELECT 1 FROM ids p WHERE p.date = k.pd AND p.hour = k.ph AND p.id = ids.id))::BIGINT AS continuing_flights,
  (SELECT count(*) FROM ids p WHERE p.date = k.pd AND p.hour = k.ph AND NOT EXISTS (
     SELECT 1 FROM ids c WHERE c.date = k.date AND c.hour = k.hour AND c.id = p.id))::BIGINT AS ended_flights
FROM k
"""

SNAPSHOT_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT *,
    (coalesce(id = 'N/A', false) OR coalesce(aircraft_model = 'N/A', false)
     OR coalesce(airline_icao = 'N/A', false) OR coalesce(airline_name = 'N/A', false)
     OR coalesce(origin_airport_iata = 'N/A', false) OR coalesce(origin_airport_name = 'N/A', false)
     OR coalesce(destination_airport_iata = 'N/A', false)
     OR coalesce(destination_airport_name = 'N/A', false)
     OR coalesce(origin_airport_continent = 'N/A', false)
     OR coalesce(destination_airport_continent = 'N/A', false)
     OR coalesce(distance_origine_destination_airports_km = 'N/A', false)) AS has_sentinel
  FROM raw_flight
), d AS (
  SELECT date, hour, count(*) AS n FROM (SELECT DISTINCT * FROM raw_flight) GROUP BY 1, 2
)
SELECT r.date, r.hour, count(*)::BIGINT AS rows,
       (count(*) - any_value(d.n))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE has_sentinel)::BIGINT AS sentinel_rows,
       count(*) FILTER (WHERE airline_icao IS NULL OR airline_icao = 'N/A')::BIGINT AS no_airline_rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(distance_origine_destination_airports_km,
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false))::BIGINT AS bad_distance_rows,
       count(DISTINCT id)::BIGINT AS flights
FROM r JOIN d USING (date, hour)
GROUP BY 1, 2
"""

SQL_OVER_SNAPSHOTS_SQL = RAW_NULLED_SQL + """
SELECT date, hour, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS flights,
       count(DISTINCT airline_icao)::BIGINT AS airlines
FROM rf GROUP BY 1, 2
"""

STORED_DISTANCE_AUDIT_SQL = """
WITH r AS (
  SELECT nullif(origin_airport_iata, 'N/A') AS origin_airport_iata,
         nullif(destination_airport_iata, 'N/A') AS destination_airport_iata,
         CASE WHEN regexp_full_match(distance_origine_destination_airports_km,
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN CAST(distance_origine_destination_airports_km AS DECIMAL(38, 10)) END AS stored
  FROM raw_flight
), c AS (
  SELECT r.*,
         CASE WHEN o.latitude IS NOT NULL AND o.longitude IS NOT NULL
                   AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
              THEN round(2 * 6371.0 * asin(sqrt(least(1.0,
                   pow(sin(radians(d.latitude - o.latitude) / 2), 2)
                   + cos(radians(o.latitude)) * cos(radians(d.latitude))
                     * pow(sin(radians(d.longitude - o.longitude) / 2), 2)))), 2) END AS computed_km
  FROM r
  LEFT JOIN airports o ON o.iata = r.origin_airport_iata
  LEFT JOIN airports d ON d.iata = r.destination_airport_iata
  WHERE r.origin_airport_iata IS NOT NULL AND r.destination_airport_iata IS NOT NULL
)
SELECT origin_airport_iata, destination_airport_iata, any_value(computed_km) AS computed_km,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE abs(stored - CAST(computed_km AS DECIMAL(38, 10))) > 0.01)::BIGINT
         AS mismatched_rows
FROM c GROUP BY 1, 2
"""

RAW_ZONE_TO_TYPED_TABLE_SQL = RAW_NULLED_SQL + """
SELECT * EXCLUDE (distance_origine_destination_airports_km, dist, date, hour),
       dist AS distance_origine_destination_airports_km, date, hour
FROM rf
"""

CSV_LOSSLESS_ROUND_TRIP_SQL = """
SELECT * FROM raw_flight
"""


def airline_distance_summary(raw: DataFrame) -> DataFrame:
    """Per airline code over the whole raw zone: distinct flights, rows, rows
    with a usable distance, total, mean and longest route distance in km."""
    t = raw_zone.typed(raw).where(F.col("airline_icao").isNotNull())
    d = F.col(DISTANCE)
    return t.groupBy("airline_icao").agg(
        F.count_distinct("id").alias("flights"),
        F.count(F.lit(1)).alias("rows"),
        F.count(d).alias("measured_rows"),
        F.sum(d).alias("total_km"),
        F.avg(d).alias("average_km"),
        F.max(d).alias("longest_km"),
    )


AIRLINE_DISTANCE_SUMMARY_SQL = RAW_NULLED_SQL + """
SELECT airline_icao, count(DISTINCT id)::BIGINT AS flights, count(*)::BIGINT AS rows,
       count(dist)::BIGINT AS measured_rows, sum(dist) AS total_km, avg(dist) AS average_km,
       max(dist) AS longest_km
FROM rf WHERE airline_icao IS NOT NULL GROUP BY airline_icao
"""


def airline_distance_by_snapshot(raw: DataFrame) -> DataFrame:
    """Per snapshot and airline code: distinct flights, rows, total and mean
    route distance of rows with a usable distance, to follow fleet usage."""
    t = raw_zone.typed(raw).where(F.col("airline_icao").isNotNull())
    d = F.col(DISTANCE)
    return t.groupBy("date", "hour", "airline_icao").agg(
        F.count_distinct("id").alias("flights"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(d).alias("total_km"),
        F.avg(d).alias("average_km"),
    )


AIRLINE_DISTANCE_BY_SNAPSHOT_SQL = RAW_NULLED_SQL + """
SELECT date, hour, airline_icao, count(DISTINCT id)::BIGINT AS flights, count(*)::BIGINT AS rows,
       sum(dist) AS total_km, avg(dist) AS average_km
FROM rf WHERE airline_icao IS NOT NULL GROUP BY 1, 2, 3
"""


def dashboard_traffic_cube(raw: DataFrame) -> DataFrame:
    """Distinct flights and rows for every combination of day, departure continent and airline, with all
    subtotals; `by_*` tells which of them a row is broken down by."""
    dimensions = {"by_date": "date", "by_continent": "origin_airport_continent", "by_airline": "airline_icao"}
    p = raw_zone.prepare(raw)
    return p.cube(*dimensions.values()).agg(
        *((F.grouping(c) == 0).alias(name) for name, c in dimensions.items()),
        F.count_distinct("id").alias("flights"),
        F.count("*").alias("rows"),
    ).select(*dimensions, *dimensions.values(), "flights", "rows")


DASHBOARD_TRAFFIC_CUBE_SQL = RAW_NULLED_SQL + """
SELECT grouping(date) = 0 AS by_date, grouping(origin_airport_continent) = 0 AS by_continent,
       grouping(airline_icao) = 0 AS by_airline, date, origin_airport_continent, airline_icao,
       count(DISTINCT id)::BIGINT AS flights, count(*)::BIGINT AS rows
FROM rf GROUP BY CUBE (date, origin_airport_continent, airline_icao)
"""
