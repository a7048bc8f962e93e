"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from skytally import jobs
from skytally.functions import to_distance
from skytally.plans import raw_zone


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
def test_distinct_flights_by_airline_within_5_percent(spark, tables_dir):
    feed = spark.read.parquet(f"{tables_dir}/flight_feed.parquet")
    exact = {
        r[0]: r[1]
        for r in feed.where(F.col("airline_icao").isNotNull())
        .groupBy("airline_icao").agg(F.count_distinct("id")).collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_distinct_flights_by_airline(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
def test_distinct_flights_per_snapshot_within_2_percent(spark, tables_dir):
    approx = {(r.date, r.hour): r.approx_flights for r in jobs.approx_distinct_flights_per_snapshot(spark, tables_dir).collect()}
    exact = {(r.date, r.hour): r.flights for r in jobs.feed_poll_summary(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.02 * v


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
def test_quantiles_within_one_percent_of_position(spark, tables_dir):
    raw = raw_zone.prepare(spark.read.parquet(f"{tables_dir}/raw_flight.parquet"))
    reg = raw.where(F.col("origin_airport_continent") == F.col("destination_airport_continent"))
    d = reg.select(
        F.col("origin_airport_continent").alias("c"),
        to_distance(F.col("distance_origine_destination_airports_km")).alias("d"),
    ).where(F.col("d").isNotNull())
    values = {}
    for r in d.collect():
        values.setdefault(r.c, []).append(r.d)
    got = {r.continent: r for r in jobs.approx_distance_quantiles_by_continent(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in ((0.5, got[c].p50_km), (0.9, got[c].p90_km), (0.99, got[c].p99_km)):
            exact_pos = math.ceil(q * n)
            ok = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ok and min(abs(p - exact_pos) for p in ok) <= max(1, 0.01 * n)
