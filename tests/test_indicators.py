"""The indicators and the newest-snapshot rule on a small hand-made raw zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skytally import jobs
from skytally.plans import extract
from skytally.plans import indicators as ind
from skytally.plans import raw_zone
from skytally.schemas import RAW_FLIGHT

D30, D29 = dt.date(2024, 1, 30), dt.date(2024, 1, 29)

# Made-up raw-zone rows: a repeated row, sentinels, a later date with a smaller
# hour, a two-word manufacturer and text distances that sort differently as text.
ROWS = [
    ("f1", "Airbus A320", "AAA", "Alpha", "E1", "Euro 1", "E2", "Euro 2", "Europe", "Europe", "999.5", D30, 10),
    ("f1", "Airbus A320", "AAA", "Alpha", "E1", "Euro 1", "E2", "Euro 2", "Europe", "Europe", "999.5", D30, 10),
    ("f2", "Airbus A350", "AAA", "Alpha", "E1", "Euro 1", "S1", "Asia 1", "Europe", "Asia", "15000.25", D30, 10),
    ("f3", "Boeing 737", "BBB", "Beta", "E2", "Euro 2", "E3", "Euro 3", "Europe", "Europe", "300.0", D30, 10),
    ("f4", "De Havilland Dash 8", "BBB", "Beta", "S1", "Asia 1", "S2", "Asia 2", "Asia", "Asia", "100.01", D30, 10),
    ("f5", "Boeing 777", "CCC", "Gamma", "S2", "Asia 2", "S3", "Asia 3", "Asia", "Asia", "100.02", D30, 10),
    ("f6", "N/A", "N/A", "N/A", "X1", "Other 1", "X2", "Other 2", "N/A", "N/A", "N/A", D30, 10),
    ("f7", "Boeing 747", "CCC", "Gamma", "E1", "Euro 1", "P1", "Pacific 1", "Europe", "Pacific", "18000.0", D30, 8),
    ("f8", "Boeing 747", "CCC", "Gamma", "E2", "Euro 2", "P1", "Pacific 1", "Europe", "Pacific", "19000.0", D29, 22),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_FLIGHT)


@pytest.fixture(scope="module")
def snap(raw):
    return raw_zone.prepare(raw_zone.newest(raw))


def test_newest_snapshot_keeps_all_its_rows(raw, snap):
    assert raw_zone.newest_key(raw) == (D30, 10)
    assert sorted(r.id for r in snap.collect()) == ["f1", "f1", "f2", "f3", "f4", "f5", "f6"]
    f6 = [r for r in snap.collect() if r.id == "f6"][0]
    assert f6.aircraft_model is None and f6.distance_origine_destination_airports_km is None


def test_airline_with_most_flights(snap):
    assert [tuple(r) for r in ind.airline_with_most_flights(snap).collect()] == [("AAA", "Alpha", 2)]


def test_regional_leader_per_continent(snap):
    got = sorted(tuple(r) for r in ind.airline_with_most_active_regional_flights_by_continent(snap).collect())
    assert got == [("Asia", "BBB", "Beta", 1), ("Europe", "AAA", "Alpha", 1)]


def test_longest_flight_numeric_and_text(snap):
    num = ind.longest_flight(snap).first()
    assert (num.id, num.distance_origine_destination_airports_km) == ("f2", 15000.25)
    text = ind.longest_flight(snap, as_text=True).first()
    assert (text.id, text.distance_origine_destination_airports_km) == ("f1", "999.5")


def test_average_flight_length(snap):
    got = sorted(tuple(r) for r in ind.average_flight_length_by_continent(snap).collect())
    assert got == [("Asia", 100.02), ("Europe", 766.33)]


def test_manufacturer(snap):
    assert [tuple(r) for r in ind.aircraft_manufacturer_with_most_active_flights(snap).collect()] == [("Airbus", 2)]


def test_per_snapshot_equals_one_snapshot_at_a_time(spark, raw):
    prepared = raw_zone.prepare(raw)
    by = ("date", "hour")
    for name, plan in ind.INDICATORS.items():
        together = sorted(map(tuple, plan(prepared, by=by).collect()), key=str)
        apart = []
        for key in sorted({(r.date, r.hour) for r in raw.collect()}):
            one = raw_zone.prepare(raw_zone.snapshot(raw, key))
            apart += [(key[0], key[1], *r) for r in plan(one).collect()]
        assert together == sorted(apart, key=str), name


def test_empty_snapshot_gives_no_rows(spark):
    empty = spark.createDataFrame([], RAW_FLIGHT)
    assert raw_zone.newest_key(empty) is None
    for plan in ind.INDICATORS.values():
        assert plan(raw_zone.prepare(empty)).count() == 0


def test_ties_break_on_codes_nulls_last(spark):
    rows = [
        ("a", "M1 x", None, "Zed", "O", "n", "D", "n", "Asia", "Asia", "1.0", D30, 1),
        ("b", "M2 x", "BBB", "Bee", "O", "n", "D", "n", "Asia", "Asia", "1.0", D30, 1),
        ("c", None, "AAA", None, "O", "n", "D", "n", "Asia", "Asia", "1.0", D30, 1),
    ]
    df = spark.createDataFrame(rows, RAW_FLIGHT)
    assert tuple(ind.airline_with_most_flights(df).first()) == ("AAA", None, 1)
    assert tuple(ind.aircraft_manufacturer_with_most_active_flights(df).first()) == ("M1", 1)
    assert ind.longest_flight(df).first().id == "a"


def test_first_n_equals_the_ordered_rows(spark):
    from skytally.plans.extract import first_n

    # Made-up accepted rows: repeated feed_seq values and a gap.
    rows = [(s, f"id{s}", s % 3) for s in [1, 2, 2, 3, 5, 5, 5, 8, 9, 12, 13, 13]]
    df = spark.createDataFrame(rows, "feed_seq long, id string, x long").repartition(3)
    for n in range(1, 14):
        assert sorted(map(tuple, first_n(df, n).collect())) == sorted(rows)[:n]


def test_first_n_without_a_cap_keeps_every_accepted_row(spark, small_dir):
    from skytally import jobs
    from skytally.plans import extract as ex

    accepted = ex.extract(*jobs._inputs(spark, small_dir)).accepted.count()
    for n in (None, 0, -5):
        assert jobs.first_n_accepted(spark, small_dir, n).count() == accepted
    assert jobs.first_n_accepted(spark, small_dir, 7).count() == min(7, accepted)


def test_capped_extract_reads_only_the_lowest_range(spark, small_dir):
    feed, details, airports = jobs._inputs(spark, small_dir)
    low = feed.orderBy("feed_seq").limit(400).agg(F.max("feed_seq")).first()[0]
    # The first rows have no airports, so the first range holds too few accepted rows.
    late = feed.withColumn("origin_airport_iata", F.when(F.col("feed_seq") > low, F.col("origin_airport_iata")))
    expected = extract.first_n(extract.extract(late, details, airports).accepted, 20)
    assert sorted(map(repr, extract.first_accepted(late, details, airports, 20).collect())) == sorted(map(repr, expected.collect()))
    classified = []
    whole = extract.classify
    try:
        extract.classify = lambda *tables: classified.append(tables[0].count()) or whole(*tables)
        assert extract.first_accepted(feed, details, airports, 5).count() == 5
    finally:
        extract.classify = whole
    assert sum(classified) < feed.count() / 10


def test_totals_move_each_sighting_once(spark):
    seen = ind.single_sightings(spark.createDataFrame(ROWS, RAW_FLIGHT))
    plan = ind.group_totals(seen)._jdf.queryExecution().optimizedPlan().toString()
    # Plans read upwards: sightings are brought together first and put into their groups after that.
    assert 0 < plan.find("Generate explode") < plan.find("RepartitionByExpression")


def test_single_sightings_give_the_same_indicators(spark):
    rows = raw_zone.prepare(spark.createDataFrame(ROWS, RAW_FLIGHT))
    counted, single = ({n: sorted(map(repr, r.collect())) for n, r in ind.indicators_of_totals(seen, ind.group_totals(seen)).items()} for seen in (ind.sightings(rows), ind.single_sightings(rows)))
    assert counted == single
    assert "Exchange" not in ind.single_sightings(rows)._jdf.queryExecution().executedPlan().toString()
