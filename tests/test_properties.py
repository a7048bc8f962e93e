"""Laws: accepted plus rejected rows are the feed; repeats and partitioning do
not change distinct-count indicators; random snapshots match brute force."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skytally import jobs
from skytally.plans import extract as ex
from skytally.plans import indicators as ind
from skytally.plans import raw_zone
from skytally.schemas import RAW_FLIGHT


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
def test_accepted_plus_rejected_is_the_feed(spark, tables_dir):
    feed, details, airports = jobs._inputs(spark, tables_dir)
    parts = ex.extract(feed, details, airports)
    assert parts.accepted.count() + parts.rejected.count() == feed.count()


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
def test_repeats_and_partitioning_do_not_change_indicators(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/raw_flight.parquet")
    doubled = raw.unionByName(raw).repartition(7, "airline_icao")
    by = ("date", "hour")
    for name in (
        "airline_with_most_flights",
        "airline_with_most_active_regional_flights_by_continent",
        "average_flight_length_by_continent",
        "aircraft_manufacturer_with_most_active_flights",
        "longest_flight",
    ):
        plan = ind.INDICATORS[name]
        a = sorted(map(tuple, plan(raw_zone.prepare(raw), by=by).collect()), key=str)
        b = sorted(map(tuple, plan(raw_zone.prepare(doubled), by=by).collect()), key=str)
        assert a == b, name


CODES = st.sampled_from(["AAA", "BBB", "N/A", "n/a", "", None])
NAMES = st.sampled_from(["Alpha", "Alpha ", "N/A", None])
ROW = st.tuples(st.sampled_from(["f1", "f2", "f3", "f4", "N/A"]), CODES, NAMES)


def _brute_force(rows):
    groups = defaultdict(set)
    for i, code, name in rows:
        code = None if code == "N/A" else code
        name = None if name == "N/A" else name
        i = None if i == "N/A" else i
        groups[(code, name)].add(i)
    counts = {k: len({x for x in v if x is not None}) for k, v in groups.items()}

    def key(item):
        (code, name), n = item
        return (-n, code is None, code or "", name is None, name or "")

    (code, name), n = sorted(counts.items(), key=key)[0]
    return code, name, n


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=12))
def test_airline_with_most_flights_matches_brute_force(spark, rows):
    d = dt.date(2026, 3, 1)
    # Made-up raw rows over one snapshot, with sentinels, empty text and NULLs.
    data = [(i, "M", c, n, "O", "o", "D", "d", "Asia", "Asia", "1.0", d, 0) for i, c, n in rows]
    df = raw_zone.prepare(spark.createDataFrame(data, RAW_FLIGHT))
    assert tuple(ind.airline_with_most_flights(df).first()) == _brute_force(rows)
