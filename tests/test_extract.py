"""The extract's classification against a plain-Python version on random inputs."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skytally.plans import extract as ex
from skytally.schemas import AIRPORTS, FLIGHT_DETAILS, FLIGHT_FEED

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 7, 59, tzinfo=UTC)

# Made-up lookup: P3 has no coordinates, P4 sits at (0, 0).
AIRPORT_ROWS = [
    ("P1", None, "One", "C", 10.0, 20.0, 0),
    ("P2", None, "Two", "C", -5.5, 179.5, 0),
    ("P3", None, "Three", "C", None, None, 0),
    ("P4", None, "Four", "C", 0.0, 0.0, 0),
]
CODES = st.sampled_from(["P1", "P2", "P3", "P4", "ZZ", "N/A", "", None])
TEXT = st.sampled_from(["Name", "N/A", "", None, " lead"])
TZ = st.sampled_from(["Europe/Paris", "UTC", "N/A", None, "America/Argentina/Salta"])
FEED_ROW = st.tuples(st.sampled_from(["f1", "f2", "f3", "N/A"]), st.sampled_from(["AAA", "N/A", None, ""]), CODES, CODES)
DETAIL_ROW = st.tuples(st.sampled_from(["f1", "f2", "N/A"]), st.integers(0, 3), TEXT, TEXT, TEXT, TZ, TZ)


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(b[1] - a[1]) / 2
    ) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _expected(feed, details):
    latest = {}
    for d in details:
        key = (-d[1], *[(x is None, x or "") for x in d[2:]])
        if d[0] not in latest or key < latest[d[0]][0]:
            latest[d[0]] = (key, d)
    coords = {a[0]: (a[4], a[5]) for a in AIRPORT_ROWS}
    out = []
    for seq, (fid, airline, o, dst) in enumerate(feed):
        det = latest.get(fid)
        if det is None:
            out.append((seq, "no_details", None))
            continue
        _, (_, _, model, name, oname, otz, dtz) = det
        checked = [fid, model, airline, name, o, dst, oname, "Dest"]
        if "N/A" in checked:
            out.append((seq, "sentinel", None))
        elif o not in coords or dst not in coords:
            out.append((seq, "unknown_airport", None))
        elif None in coords[o] or None in coords[dst]:
            out.append((seq, "missing_coordinates", None))
        elif otz is None or dtz is None:
            out.append((seq, "missing_timezone", None))
        else:
            out.append((seq, None, round(_hav(coords[o], coords[dst]), 2)))
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(FEED_ROW, min_size=1, max_size=10), st.lists(DETAIL_ROW, max_size=8))
def test_classification_matches_plain_python(spark, feed, details):
    feed_df = spark.createDataFrame(
        [(i, T0, T0, f, None, None, a, o, d, None, None, None, None) for i, (f, a, o, d) in enumerate(feed)],
        FLIGHT_FEED,
    )
    det_df = spark.createDataFrame(
        [(i, T0 + dt.timedelta(hours=h), m, n, on, "Dest", ot, dt_) for i, h, m, n, on, ot, dt_ in details],
        FLIGHT_DETAILS,
    )
    got = ex.classify(feed_df, det_df, spark.createDataFrame(AIRPORT_ROWS, AIRPORTS))
    rows = {
        r.feed_seq: (r.reason, r.distance_origine_destination_airports_km, r.date, r.hour)
        for r in got.collect()
    }
    for seq, reason, dist in _expected(feed, details):
        assert rows[seq][0] == reason
        if reason is None:
            assert rows[seq][1] == dist
            assert rows[seq][2:] == (dt.date(2026, 3, 1), 7)
