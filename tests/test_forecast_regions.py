"""Forecast against a brute-force seasonal mean; learned regions against
nearest-centre assignment and traffic totals."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from skytally.plans import forecast, raw_zone, regions
from skytally.schemas import RAW_FLIGHT


def _row(i, airline, d, h):
    return (i, "M x", airline, "Name", "O", "o", "D", "d", "Asia", "Asia", "1.0", d, h)


def test_forecast_is_the_seasonal_mean_with_absences_as_zero(spark):
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=k) for k in range(9)]
    rows = []
    for k, d in enumerate(days):
        for h in (0, 2):
            rows += [_row(f"a{k}{h}{j}", "AAA", d, h) for j in range(k + h)]
            if k % 2 == 0:
                rows.append(_row(f"b{k}{h}", "BBB", d, h))
    raw = spark.createDataFrame(rows, RAW_FLIGHT)
    got = {
        (r.airline_icao, r.date, r.hour): r.forecast_flights
        for r in forecast.airline_traffic_forecast(raw, horizon=12, days=7, model="seasonal").collect()
    }
    window = days[-7:]
    aaa0 = sum(days.index(d) for d in window) / 7
    aaa2 = sum(days.index(d) + 2 for d in window) / 7
    bbb = sum(1 for d in window if days.index(d) % 2 == 0) / 7
    nxt = days[-1] + dt.timedelta(days=1)
    assert got[("AAA", nxt, 0)] == pytest.approx(aaa0)
    assert got[("AAA", nxt, 2)] == pytest.approx(aaa2)
    assert got[("BBB", nxt, 0)] == pytest.approx(bbb)
    assert ("AAA", days[-1], 4) not in got
    assert {k[1] for k in got} == {nxt}


def test_regions_assign_nearest_centre_and_keep_all_departures(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    airports = spark.read.parquet(f"{tables_dir}/airports.parquet")
    raw = spark.read.parquet(f"{tables_dir}/raw_flight.parquet")
    assigned = regions.airport_regions(airports, k=6, seed=3).collect()
    centres = {}
    for r in assigned:
        centres.setdefault(r.region, []).append((r.x, r.y, r.z))
    mean = {k: tuple(sum(c) / len(v) for c in zip(*v)) for k, v in centres.items()}
    for r in assigned:
        d = {k: math.dist((r.x, r.y, r.z), m) for k, m in mean.items()}
        assert d[r.region] <= min(d.values()) + 1e-6
    report = regions.airport_location_clusters(airports, raw, k=6, seed=3)
    located = {r.iata for r in assigned}
    p = raw_zone.prepare(raw)
    expected = p.where(F.col("origin_airport_iata").isin(list(located))).count()
    assert report.agg(F.sum("departures")).first()[0] == expected
    assert report.count() == 6


def test_level_forecast_is_the_mean_per_snapshot(spark):
    d0 = dt.date(2026, 3, 1)
    rows = [_row(f"a{k}", "AAA", d0, h) for k, h in enumerate([0, 0, 2, 4])] + [_row("b", "BBB", d0, 4)]
    raw = spark.createDataFrame(rows, RAW_FLIGHT)
    got = {(r.airline_icao, r.hour): (r.forecast_flights, r.basis_snapshots) for r in forecast.airline_traffic_forecast(raw, horizon=2).collect()}
    assert got == {("AAA", 6): (4 / 3, 3), ("AAA", 8): (4 / 3, 3), ("BBB", 6): (1 / 3, 3), ("BBB", 8): (1 / 3, 3)}


def test_forecast_beats_zero_on_held_out_hours(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = spark.read.parquet(f"{tables_dir}/raw_flight.parquet")
    level = forecast.backtest(raw, hold_hours=12, model="level")
    hours = F.unix_date("date").cast("long") * 24 + F.col("hour")
    newest = raw.agg(F.max(hours)).first()[0]
    actual = forecast.snapshot_counts(raw.where(hours > newest - 12))
    zero_mae = actual.agg(F.avg("flights")).first()[0]
    assert level < zero_mae
