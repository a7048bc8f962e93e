"""Column expressions: distance, text rules, snapshot keys, exact rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skytally.functions import (
    continent_from_timezone,
    haversine_km,
    manufacturer_from_model,
    round_half_up,
    snapshot_time,
    to_distance,
    utc_date,
    utc_hour,
)
from skytally.plans.indicators import exact_mean_2dp

DISTANCES = [
    ((0.0, 0.0), (0.0, 0.0), 0.0),
    ((0.0, 0.0), (0.0, 1.0), 111.19),
    ((0.0, 179.0), (0.0, -179.0), 222.39),
    ((0.0, 0.0), (0.0, 90.0), 10007.54),
    ((0.0, 0.0), (0.0, 180.0), 20015.09),
    ((None, 0.0), (0.0, 0.0), None),
]


def test_haversine_known_values(spark):
    rows = [(a[0], a[1], b[0], b[1]) for a, b, _ in DISTANCES]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = [
        r[0]
        for r in df.select(
            round_half_up(haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")))
        ).collect()
    ]
    assert got == [d for _, _, d in DISTANCES]


def test_haversine_symmetric_and_bounded(spark):
    pts = [(-90.0, 0.0), (89.9, 179.9), (0.0, -180.0), (45.5, 12.25), (-33.3, 151.2)]
    rows = [(a[0], a[1], b[0], b[1]) for a in pts for b in pts]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    d = df.select(
        "lat1", "lon1", "lat2", "lon2",
        haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("d"),
        haversine_km(F.col("lat2"), F.col("lon2"), F.col("lat1"), F.col("lon1")).alias("r"),
    ).collect()
    for row in d:
        assert row.d == pytest.approx(row.r, abs=1e-9)
        assert 0.0 <= row.d <= 20015.09


def test_text_rules(spark):
    rows = [
        ("Europe/Paris", "Airbus A320"),
        ("America/Argentina/Salta", "De Havilland Dash 8"),
        ("UTC", " Boeing 737"),
        ("N/A", "N/A"),
        (None, None),
        ("São_Tomé", "Ünïcode Jet"),
    ]
    df = spark.createDataFrame(rows, "tz string, model string")
    got = [
        tuple(r)
        for r in df.select(
            continent_from_timezone(F.col("tz")), manufacturer_from_model(F.col("model"))
        ).collect()
    ]
    assert got == [
        ("Europe", "Airbus"),
        ("America", "De"),
        ("UTC", ""),
        ("N", "N/A"),
        (None, None),
        ("São_Tomé", "Ünïcode"),
    ]


def test_distance_text(spark):
    texts = ["999.5", "15000.25", "N/A", "n/a", None, "", "12", "-3.5", "1e3", " 7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_distance(F.col("t"))).collect()]
    assert got == [999.5, 15000.25, None, None, None, None, 12.0, -3.5, None, None]


def test_snapshot_keys_ignore_session_time_zone(spark):
    ts = dt.datetime(2026, 3, 13, 23, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(ts,)], "ts timestamp")
        row = df.select(utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h")).first()
        assert (row.d, row.h) == (dt.date(2026, 3, 13), 23)
        t = df.select(
            F.unix_seconds(snapshot_time(F.lit(dt.date(2026, 3, 13)), F.lit(23))).alias("s")
        ).first().s
        assert t == int(dt.datetime(2026, 3, 13, 23, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_exact_mean_rounds_half_up(spark):
    # (sum of hundredths, count) -> mean rounded half up to two decimals
    cases = [(153302, 2, 766.51), (1, 2, 0.01), (20003, 2, 100.02), (3, 3, 0.01), (0, 0, None), (200, 3, 0.67)]
    df = spark.createDataFrame([(s, n) for s, n, _ in cases], "s long, n long")
    got = [r[0] for r in df.select(exact_mean_2dp(F.col("s"), F.col("n"))).collect()]
    assert got == [e for _, _, e in cases]
