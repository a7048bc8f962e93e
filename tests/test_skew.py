"""Hot keys: one flight holding most rows still gives exact per-flight results."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from skytally.plans import feed_reports as fr
from skytally.schemas import FLIGHT_DETAILS, FLIGHT_FEED

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _hav(a, b):
    if None in a or None in b:
        return 0.0
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


@pytest.fixture(scope="module")
def hot_feed(spark):
    # Made-up feed: flight "hot" is polled every 17 minutes for 60 hours, with a
    # replay of some deliveries and a NULL position; two other flights are short.
    rows, seq = [], 0
    for k in range(212):
        t = T0 + dt.timedelta(minutes=17 * k)
        lat = None if k == 50 else -40 + k * 0.37
        rows.append((seq, t, t + dt.timedelta(seconds=30), "hot", None, None, "AAA", "X", "Y", lat, (k * 1.7) % 360 - 180, 0, 0))
        if k % 10 == 0:
            rows.append((seq, t, t + dt.timedelta(hours=3), "hot", None, None, "AAA", "X", "Y", lat, (k * 1.7) % 360 - 180, 0, 0))
        seq += 1
    for fid, n in (("a", 3), ("b", 1)):
        for k in range(n):
            t = T0 + dt.timedelta(hours=k)
            rows.append((seq, t, t, fid, None, None, "BBB", "X", "Y", 10.0 + k, 20.0, 0, 0))
            seq += 1
    return spark.createDataFrame(rows, FLIGHT_FEED)


def test_track_of_a_hot_flight_matches_brute_force(hot_feed):
    got = {r.id: (r.points, r.track_km) for r in fr.flight_track_distance(hot_feed).collect()}
    pts = {}
    for r in sorted(hot_feed.collect(), key=lambda r: (r.feed_seq, r.received_at)):
        pts.setdefault(r.id, {}).setdefault(r.feed_seq, (r.polled_at, (r.latitude, r.longitude)))
    for fid, by_seq in pts.items():
        seqs = sorted(by_seq, key=lambda s: (by_seq[s][0], s))
        km = sum(_hav(by_seq[a][1], by_seq[b][1]) for a, b in zip(seqs, seqs[1:]))
        assert got[fid][0] == len(seqs)
        assert got[fid][1] == pytest.approx(km, rel=1e-9, abs=1e-9)


def test_asof_for_a_hot_flight_matches_brute_force(spark, hot_feed):
    fetch_times = [T0 + dt.timedelta(hours=h, minutes=5) for h in (0, 7, 7, 30)]
    details = spark.createDataFrame(
        [("hot", t, f"M{i}", "Air", None, None, None, None) for i, t in enumerate(fetch_times)],
        FLIGHT_DETAILS,
    )
    got = {r.feed_seq: r.aircraft_model for r in fr.feed_details_asof(hot_feed, details).collect()}
    for r in hot_feed.where("id = 'hot'").collect():
        polled = r.polled_at.replace(tzinfo=UTC) if r.polled_at.tzinfo is None else r.polled_at
        known = [(t, f"M{i}") for i, t in enumerate(fetch_times) if t <= polled]
        best = None
        if known:
            top = max(t for t, _ in known)
            best = min(m for t, m in known if t == top)
        assert got[r.feed_seq] == best
