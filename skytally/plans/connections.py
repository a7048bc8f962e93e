"""Traffic between airports: one-stop connections and expected arrivals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import haversine_km, snapshot_date, snapshot_hour
from skytally.operators import broadcast_if_small, desc, top_rows
from skytally.plans.feed_reports import first_delivery
from skytally.plans.flight_tables import FIRST_DELIVERIES_SQL, FLIGHT_FACTS_SQL, flights

_MICROS_PER_HOUR = 3_600_000_000
_KM_PER_NAUTICAL_MILE = 1.852
_CONNECTED = "origin_airport_iata string, destination_airport_iata string, connections long, connecting_airports long, best_connecting_airport string"
_CONNECTED_NAMES = [column.split()[0] for column in _CONNECTED.split(", ")]


def one_stop_connections(feed: DataFrame, shortest: int = 2, longest: int = 4, block_airports: int = 400, block_rows: int = 2_000_000) -> DataFrame:
    """Airport pairs without a nonstop flight that flights connect with one stop.

    Two flights connect when the second starts where the first ends, `shortest`
    to `longest` full hours later, and does not lead back. Flights are counted
    per route and hour first. Airports are then dealt into blocks, and each pair
    of an origin block and a destination block is counted on its own, so what a
    task holds depends on the size of a block and not on the number of
    connections, and only finished airport pairs leave it. `block_airports` and
    `block_rows` bound a block; smaller ones mean more copies of each flight.
    """
    def hour(time: str):
        return F.floor(F.unix_micros(time) / _MICROS_PER_HOUR)

    routes = flights(feed).select(
        F.col("origin_airport_iata").alias("origin"), F.col("destination_airport_iata").alias("destination"),
        hour("first_polled_at").alias("starts"), hour("last_polled_at").alias("ends"),
    ).where("origin <> destination").groupBy("origin", "destination", "starts", "ends").agg(F.count("*").alias("flights")).checkpoint()
    airports = routes.select(F.explode(F.array("origin", "destination"))).distinct().count()
    blocks = max(1, -(-airports // block_airports), -(-routes.count() // block_rows))

    def flights_of(end: str, stop: str, time: str, own: str, other: str) -> DataFrame:
        """Flights between `stop` and their other `end`, for every pair of blocks that needs them."""
        block = F.pmod(F.xxhash64(end), F.lit(blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        return routes.select(
            block.alias(own), every.alias(other), F.col(stop).alias("stop"), F.col(end).alias("airport"),
            F.col(time).alias("hour"), "flights", F.lit(end == "origin").alias("arrives"),
        )

    into = flights_of("origin", "destination", "ends", "origin_block", "destination_block")
    out = flights_of("destination", "origin", "starts", "destination_block", "origin_block")
    pairs = into.unionByName(out).groupBy("origin_block", "destination_block").applyInArrow(
        lambda cell: _connected_pairs(cell, shortest, longest), _CONNECTED
    )
    nonstop = routes.select(F.col("origin").alias("origin_airport_iata"), F.col("destination").alias("destination_airport_iata")).distinct()
    return pairs.join(nonstop, ["origin_airport_iata", "destination_airport_iata"], "left_anti")


def _numbered(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct texts by code point, and each row's position among them."""
    found = texts.dictionary_encode().unify_dictionaries()
    values = found.chunk(0).dictionary if found.num_chunks else pa.array([], pa.string())
    order = pc.sort_indices(values).to_numpy()
    position = np.empty(len(order), np.int64)
    position[order] = np.arange(len(order))
    rows = [position[c.indices.to_numpy()] for c in found.chunks]
    return values.to_numpy(zero_copy_only=False)[order], np.concatenate(rows) if rows else position


def _connected_pairs(cell: pa.Table, shortest: int, longest: int) -> pa.Table:
    """Connections from a block of origins to a block of destinations.

    At each stop, flights in and flights out are two small matrices over the
    hours. Their product counts the connections of all pairs (in doubles, exact
    to 2^53), and running totals per pair are all that is kept between stops.
    """
    stops, stop = _numbered(cell["stop"])
    arrives = cell["arrives"].to_numpy()

    def side(rows: np.ndarray):
        names, airport = _numbered(cell["airport"].filter(pa.array(rows)))
        order = np.argsort(stop[rows], kind="stable")
        starts = np.searchsorted(stop[rows][order], np.arange(len(stops) + 1))
        return names, starts, airport[order], cell["hour"].to_numpy()[rows][order], cell["flights"].to_numpy()[rows][order]

    origins, in_starts, *flights_in = side(arrives)
    destinations, out_starts, *flights_out = side(~arrives)
    shape = len(origins), len(destinations)
    total, most, changes, best = np.zeros(shape), np.zeros(shape), np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    for s in np.flatnonzero((np.diff(in_starts) > 0) & (np.diff(out_starts) > 0)):
        origin, ends, n_in = (c[in_starts[s] : in_starts[s + 1]] for c in flights_in)
        destination, begins, n_out = (c[out_starts[s] : out_starts[s + 1]] for c in flights_out)
        (o, row), (d, column), (hours, at) = (np.unique(x, return_inverse=True) for x in (origin, destination, begins))
        leaving, arrived = np.zeros((len(hours), len(d))), np.zeros((len(o), len(hours)))
        np.add.at(leaving, (at, column), n_out)
        for wait in range(shortest, longest + 1):
            then = np.minimum(np.searchsorted(hours, ends + wait), len(hours) - 1)
            met = hours[then] == ends + wait
            np.add.at(arrived, (row[met], then[met]), n_in[met])
        n, here = arrived @ leaving, np.ix_(o, d)
        total[here] += n
        changes[here] += n > 0
        # Stops come by code point, so of equal ones the smallest stays.
        best[here] = np.where(n > most[here], s, best[here])
        most[here] = np.maximum(n, most[here])
    o, d = np.nonzero((total > 0) & (origins[:, None] != destinations[None, :]))
    columns = origins[o], destinations[d], total[o, d].astype(np.int64), changes[o, d], stops[best[o, d]]
    return pa.table([pa.array(c, f) for c, f in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))], names=_CONNECTED_NAMES)


def expected_arrivals(feed: DataFrame, airports: DataFrame) -> DataFrame:
    """Per snapshot, airport and coming hour: airborne flights due then, by position and speed.

    Each flight counts once a snapshot, by its latest delivery. It is assumed to
    keep its speed on the shortest way to its destination. Flights on the
    ground, without a position, or bound for an airport of unknown place are
    left out.
    """
    rows = first_delivery(feed).select(
        snapshot_date(F.col("polled_at")).alias("date"), snapshot_hour(F.col("polled_at")).alias("hour"), "id", "polled_at", "feed_seq",
        "destination_airport_iata", "latitude", "longitude", "altitude", "ground_speed",
    )
    latest = top_rows(rows, [desc("polled_at"), desc("feed_seq")], by=["date", "hour", "id"])
    places = airports.select(F.col("iata").alias("airport_iata"), F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"))
    airborne = latest.where("altitude > 0 and ground_speed > 0").join(
        broadcast_if_small(places), F.col("destination_airport_iata") == F.col("airport_iata")
    )
    distance = haversine_km(*(F.col(c) for c in ("latitude", "longitude", "to_lat", "to_lon")))
    hours = distance / (F.col("ground_speed") * F.lit(_KM_PER_NAUTICAL_MILE))
    arrival = F.floor((F.unix_micros("polled_at") + F.round(hours * _MICROS_PER_HOUR).cast("long")) / _MICROS_PER_HOUR)
    due = airborne.withColumn("arrival_hour", F.timestamp_seconds(arrival * 3600)).where("arrival_hour is not null")
    return due.groupBy("date", "hour", "airport_iata", "arrival_hour").agg(F.count("*").alias("flights"))


# Expected results as SQL (DuckDB dialect) over the tables registered under their names.
ONE_STOP_CONNECTIONS_SQL = """
WITH t AS (
  SELECT id, origin_airport_iata AS o, destination_airport_iata AS d,
         epoch_us(first_polled_at) // 3600000000 AS starts, epoch_us(last_polled_at) // 3600000000 AS ends
  FROM (""" + FLIGHT_FACTS_SQL + """) WHERE o <> d
), pairs AS (
  SELECT a.o, b.d, a.d AS stop, count(*) AS n
  FROM t a JOIN t b ON b.o = a.d AND b.d <> a.o AND b.starts - a.ends BETWEEN 2 AND 4 GROUP BY ALL
)
SELECT o AS origin_airport_iata, d AS destination_airport_iata, sum(n)::BIGINT AS connections,
       count(*)::BIGINT AS connecting_airports, first(stop ORDER BY n DESC, stop) AS best_connecting_airport
FROM pairs WHERE (o, d) NOT IN (SELECT (o, d) FROM t) GROUP BY o, d
"""

EXPECTED_ARRIVALS_SQL = FIRST_DELIVERIES_SQL + """
, s AS (
  SELECT polled_at::DATE AS date, hour(polled_at)::INT AS hour, * FROM f
  QUALIFY row_number() OVER (PARTITION BY polled_at::DATE, hour(polled_at), id ORDER BY polled_at DESC, feed_seq DESC) = 1
), due AS (
  SELECT s.date, s.hour, iata, polled_at + to_microseconds(round(3600000000 / (ground_speed * 1.852::DOUBLE) * 2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(a.latitude - s.latitude) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(a.longitude - s.longitude) / 2), 2)))))::BIGINT) AS arrival
  FROM s JOIN airports a ON iata = destination_airport_iata
  WHERE altitude > 0 AND ground_speed > 0 AND a.latitude + a.longitude + s.latitude + s.longitude IS NOT NULL
)
SELECT date, hour, iata AS airport_iata, date_trunc('hour', arrival) AS arrival_hour, count(*)::BIGINT AS flights
FROM due GROUP BY ALL
"""
