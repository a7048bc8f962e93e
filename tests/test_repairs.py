"""Repairs of the raw zone, retries of quarantined rows, and traffic between airports."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from skytally import jobs
from skytally.config import DISTANCE, RAW_COLUMNS
from skytally.plans import connections, quarantine, repairs
from skytally.plans.extract import FEED_COLUMNS
from skytally.schemas import AIRPORTS, FLIGHT_DETAILS, FLIGHT_FEED, RAW_FLIGHT
from skytally.sources import read_table

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _raw(spark, rows):
    """Raw rows from dictionaries; columns that are not named are NULL."""
    full = [{"date": T0.date(), "hour": 0, **row} for row in rows]
    return spark.createDataFrame([tuple(row.get(c) for c in RAW_FLIGHT.names) for row in full], RAW_FLIGHT)


def test_airline_codes_and_spellings(spark):
    rows = [
        ("1", "AAA", "Blue Air"), ("2", "AAA", "Blue Air"), ("3", "AAA", "BLUE AIR"), ("4", "N/A", " blue  air "),
        ("5", "BBB", "Twin"), ("6", "CCC", "twin"), ("7", None, "Twin"),  # two codes: stays without one
        ("8", "DDD", "  "), ("9", None, "  "),  # blank names match nothing
        ("10", "EEE", "b"), ("11", "EEE", "a"),  # a tie
    ]
    raw = _raw(spark, [{"id": i, "airline_icao": code, "airline_name": name} for i, code, name in rows])
    got = {r["id"]: (r["airline_icao"], r["airline_name"], r["code_filled"]) for r in repairs.airline_identity(raw).collect()}
    assert {got[i] for i in "123"} == {("AAA", "Blue Air", False)}
    assert got["4"] == ("AAA", "Blue Air", True)
    assert got["5"] == ("BBB", "Twin", False) and got["6"] == ("CCC", "twin", False) and got["7"] == (None, "Twin", False)
    assert got["8"] == ("DDD", None, False) and got["9"] == (None, "  ", False)
    assert got["10"] == got["11"] == ("EEE", "a", False)


def test_missing_continents_and_distances(spark):
    places = [("AAA", 0.0, 0.0), ("BBB", 0.0, 1.0), ("CCC", None, None)]
    airports = spark.createDataFrame([(i, None, None, None, lat, lon, None) for i, lat, lon in places], AIRPORTS)
    ends = ("origin_airport_iata", "destination_airport_iata", "origin_airport_continent", "destination_airport_continent", DISTANCE)
    rows = [
        ("AAA", "BBB", "Africa", "N/A", "N/A"),
        ("BBB", "CCC", "Asia", "Europe", "12.50"),
        ("CCC", "AAA", "Asia", None, "far"),  # CCC lies on two continents and has no place
        ("CCC", "ZZZ", None, None, None),
        (None, "N/A", None, "N/A", "7"),
    ]
    raw = _raw(spark, [{"id": str(i), "aircraft_model": "N/A", **dict(zip(ends, row))} for i, row in enumerate(rows)])
    found = repairs.route_data(raw, airports).orderBy("id").collect()
    assert [tuple(r[c] for c in (*ends[2:], "repaired")) for r in found] == [
        ("Africa", "Asia", "111.19", True),
        ("Asia", "Europe", "12.50", False),
        ("Asia", "Africa", None, True),
        (None, None, None, False),
        (None, None, "7", False),
    ]
    assert {r["aircraft_model"] for r in found} == {"N/A"}


def test_recovered_rows_move_from_the_quarantine_to_the_zone(spark, small_dir, scratch):
    tried = jobs.quarantine_retry(spark, small_dir, root=scratch).cache()
    waiting = spark.read.parquet(f"{scratch}/quarantine/flight")
    zone = jobs.raw_zone_table(f"{scratch}/raw/flight").read(spark)
    recovered = tried.where("recovered_at is not null")
    assert recovered.count() > 0
    assert {r[0] for r in waiting.select("feed_seq").collect()} == {r[0] for r in tried.where("recovered_at is null").select("feed_seq").collect()}
    feed_rows = read_table(spark, small_dir, "flight_feed").select("feed_seq").distinct().count()
    assert zone.count() + waiting.count() == feed_rows
    assert recovered.join(zone, ["id", "date", "hour"], "left_anti").count() == 0
    assert zone.columns == [*RAW_COLUMNS, "date", "hour"]


def test_fetches_around_deliveries_of_a_hot_flight(spark):
    # Made-up flight with a delivery every 20 minutes and fetches that pass only now and then, some at equal times.
    feed, details = [], []
    for k in range(120):
        t = T0 + dt.timedelta(minutes=20 * k)
        feed.append((k, t, t, "hot", None, None, "AAA", "X", "Y", 1.0, 1.0, 1, 1))
        if k % 7 == 3:
            zone = "Asia/Here" if k % 3 == 0 else None
            details.append(("hot", t, f"model {k}", "name", "o", "d", zone, zone))
            details.append(("hot", t, f"model {k}", "other name", "o", "d", zone, zone))
    feed.append((500, T0, T0, "alone", None, None, "AAA", "X", "Y", 1.0, 1.0, 1, 1))
    fetches = spark.createDataFrame([dict(zip(("id", "fetched_at", "aircraft_model", "airline_name", "origin_airport_name", "destination_airport_name", "origin_airport_timezone_name", "destination_airport_timezone_name"), d)) for d in details], FLIGHT_DETAILS)
    rows = quarantine.with_fetches(spark.createDataFrame(feed, FLIGHT_FEED), fetches)
    got = {r["feed_seq"]: (r["known"], r["name"], r["later"]) for r in rows.select("feed_seq", "known.aircraft_model", "known.airline_name", "later.aircraft_model").toDF("feed_seq", "known", "name", "later").collect()}
    at = [k for k in range(120) if k % 7 == 3]
    for k in range(120):
        before, after = [a for a in at if a <= k], [a for a in at if a > k and a % 3 == 0]
        assert got[k] == (f"model {before[-1]}" if before else None, "name" if before else None, f"model {after[0]}" if after else None)
    assert got[500] == (None, None, None)


def test_fetches_move_once_and_without_unused_columns(spark, small_dir):
    rows = quarantine.with_fetches(read_table(spark, small_dir, "flight_feed"), read_table(spark, small_dir, "flight_details"))
    assert set(rows.columns) == {*FEED_COLUMNS, "known", "later"}
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    moved = [line for line in plan.splitlines() if re.search(r"[- ]Exchange hashpartitioning\(id#\d+, fetched_at#", line) and "ReusedExchange" not in line]
    assert len(moved) == 1


def _flight(seq, flight, origin, destination, hour):
    t = T0 + dt.timedelta(hours=hour)
    return (seq, t, t, flight, None, None, "AAA", origin, destination, 0.0, 0.0, 100, 60)


def test_connections_leave_out_served_pairs_and_ways_back(spark):
    legs = [
        ("a", "AAA", "HUB", 0), ("b", "AAA", "HUB", 1), ("c", "HUB", "BBB", 3), ("d", "HUB", "AAA", 3), ("e", "HUB", "CCC", 3),
        ("f", "AAA", "CCC", 9), ("g", "AAA", "ALT", 0), ("h", "ALT", "BBB", 4), ("i", "ALT", "BBB", 5), ("j", "N/A", "HUB", 1), ("k", "HUB", "HUB", 1),
    ]
    feed = spark.createDataFrame([_flight(i, *leg) for i, leg in enumerate(legs)], FLIGHT_FEED)
    assert [tuple(r) for r in connections.one_stop_connections(feed).collect()] == [("AAA", "BBB", 3, 2, "HUB")]


def test_connections_are_the_same_however_airports_are_blocked(spark):
    # Made-up flights between nine airports, several per route and hour.
    legs = [(f"f{i}", f"P{i % 9}", f"P{(i * i + i // 40) % 9}", i * 3 % 11) for i in range(150)]
    feed = spark.createDataFrame([_flight(i, *leg) for i, leg in enumerate(legs)], FLIGHT_FEED)
    nonstop, changes = {(o, d) for _, o, d, _ in legs}, {}
    for _, o, stop, ends in legs:
        for _, start, d, starts in legs:
            if start == stop and o != stop and d not in (stop, o) and 2 <= starts - ends <= 4 and (o, d) not in nonstop:
                at = changes.setdefault((o, d), {})
                at[stop] = at.get(stop, 0) + 1
    expected = sorted((*pair, sum(at.values()), len(at), min(at, key=lambda s: (-at[s], s))) for pair, at in changes.items())
    assert len(expected) > 10
    for size in (2, 400):
        assert sorted(map(tuple, connections.one_stop_connections(feed, block_airports=size).collect())) == expected


def test_arrivals_follow_position_and_speed(spark):
    # One degree of longitude at the equator is 60 nautical miles: an hour at 60 knots.
    airports = spark.createDataFrame([("AAA", None, None, None, 0.0, 2.1, None), ("BBB", None, None, None, None, 2.0, None)], AIRPORTS)
    rows = [_flight(1, "a", "X", "AAA", 0), _flight(2, "b", "X", "BBB", 0), _flight(3, "c", "X", "ZZZ", 0), (*_flight(4, "d", "X", "AAA", 0)[:-1], 0)]
    due = connections.expected_arrivals(spark.createDataFrame(rows, FLIGHT_FEED), airports)
    hour = (F.unix_timestamp("arrival_hour") - int(T0.timestamp())) / 3600
    assert [tuple(r) for r in due.select("airport_iata", hour, "flights").collect()] == [("AAA", 2.0, 1)]
