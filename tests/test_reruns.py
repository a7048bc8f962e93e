"""Extracts of several polls into one zone, and refreshes of many snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skytally import jobs
from skytally.plans import raw_zone
from skytally.schemas import INPUT_SCHEMAS
from skytally.streaming.merge import touched_rows


@pytest.fixture(scope="module")
def polls(spark, small_dir):
    """The feed of two polls of one day, the later one first, with details and airports."""
    feed, details, airports = jobs._inputs(spark, small_dir)
    day = feed.where("date(polled_at) = '2026-03-04'")
    hours = [r[0] for r in day.select(F.hour("polled_at").alias("h")).distinct().orderBy(F.desc("h")).limit(2).collect()]
    # Without a part of the airports, both polls have rejected rows.
    return [day.where(F.hour("polled_at") == h) for h in hours], details, airports.where("iata > 'F'"), hours


def test_an_older_poll_joins_a_zone_that_holds_a_newer_one(spark, polls, scratch):
    feeds, details, airports, hours = polls
    zone, quarantine = jobs.raw_zone_table(f"{scratch}/raw"), f"{scratch}/quarantine"
    day = dt.date(2026, 3, 4)
    for feed, hour in zip(feeds, hours):
        assert jobs.run_extract(spark, feed, details, airports, zone, quarantine) == [(day, hour)]
    kept = spark.read.parquet(quarantine).groupBy("hour").count().collect()
    want = {h: jobs.ex.extract(f, details, airports).rejected.count() for f, h in zip(feeds, hours)}
    assert {r["hour"]: r["count"] for r in kept} == want and min(want.values()) > 0
    assert zone.snapshots(spark) == sorted((day, h) for h in hours)

    # A rerun in which no row is accepted empties the snapshot and leaves the other alone.
    before = zone.read_snapshot(spark, (day, hours[0])).count()
    assert jobs.run_extract(spark, feeds[1], details, airports.limit(0), zone, quarantine) == []
    assert zone.read_snapshot(spark, (day, hours[1])).count() == 0
    assert zone.read_snapshot(spark, (day, hours[0])).count() == before > 0


def test_a_capped_run_stores_that_many_flights(spark, polls, scratch):
    feeds, details, airports, _ = polls
    zone = jobs.raw_zone_table(f"{scratch}/raw")
    jobs.run_extract(spark, feeds[0], details, airports, zone, f"{scratch}/quarantine", limit=3)
    assert zone.read(spark).count() == 3


def test_a_capped_run_leaves_snapshots_beyond_its_cap(spark, polls, scratch):
    feeds, details, airports, hours = polls
    zone, quarantine = jobs.raw_zone_table(f"{scratch}/raw"), f"{scratch}/quarantine"
    both = feeds[0].unionByName(feeds[1])
    jobs.run_extract(spark, both, details, airports, zone, quarantine)
    day, (later, earlier) = dt.date(2026, 3, 4), hours
    before = sorted(map(tuple, zone.read_snapshot(spark, (day, later)).collect()))
    # The cap is met in the earlier poll, whose rows come first in the feed.
    assert jobs.run_extract(spark, both, details, airports, zone, quarantine, limit=2) == [(day, earlier)]
    assert zone.read_snapshot(spark, (day, earlier)).count() == 2
    assert sorted(map(tuple, zone.read_snapshot(spark, (day, later)).collect())) == before != []


def test_ten_thousand_touched_snapshots(spark):
    keys = [(dt.date(2020, 1, 1) + dt.timedelta(days=k // 24), k % 24) for k in range(20_000)]
    stored = spark.createDataFrame(keys, "date date, hour int")
    assert sorted(map(tuple, touched_rows(stored, ["date", "hour"], keys[::2]).collect())) == keys[::2]


def test_newest_key_respects_filters_on_a_partitioned_zone(spark, scratch, small_dir):
    zone = jobs.raw_zone_table(f"{scratch}/raw")
    zone.write(jobs._raw(spark, small_dir).where("date >= '2026-03-13'"))
    stored = zone.read(spark)
    assert raw_zone.newest_key(stored) == (dt.date(2026, 3, 14), 10)
    assert raw_zone.newest_key(stored.where("date < '2026-03-14'"))[0] == dt.date(2026, 3, 13)


def test_an_empty_zone_gives_empty_indicators(spark, scratch):
    spark.createDataFrame([], INPUT_SCHEMAS["raw_flight"]).write.parquet(f"{scratch}/raw_flight.parquet")
    report = jobs.materialize_indicators(spark, scratch).collect()
    assert len(report) == 5 and {r["rows"] for r in report} == {0}
