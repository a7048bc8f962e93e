"""Streaming jobs on small landings: restarts, replays, late files, late fetches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skytally.plans import extract as ex
from skytally.plans import indicators as ind
from skytally.plans import raw_zone
from skytally.plans.feed_reports import first_delivery
from skytally.plans.indicators import airline_with_most_flights
from skytally.schemas import AIRPORTS, FLIGHT_DETAILS, FLIGHT_FEED, RAW_FLIGHT, RAW_FLIGHT_DATA
from skytally.sources import SnapshotTable
from skytally.streaming.details_upsert import DetailsUpsert
from skytally.streaming.feed_ingest import FeedIngest
from skytally.streaming.indicator_refresh import IndicatorRefresh
from skytally.streaming.scheduled_refresh import ScheduledRefresh
from skytally.streaming.window_counts import AirlineWindowCounts

UTC = dt.timezone.utc


def t(day, hour, minute=0):
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


# Made-up feed deliveries: (feed_seq, polled_at, received_at, id, airline, origin, destination)
WAVE1 = [
    (1, t(1, 0, 1), t(1, 0, 2), "f1", "AAA", "P01", "P02"),
    (2, t(1, 0, 1), t(1, 0, 2), "f2", "BBB", "P02", "P03"),
    (2, t(1, 0, 1), t(1, 0, 2), "f2", "BBB", "P02", "P03"),
    (3, t(1, 2, 1), t(1, 2, 3), "f1", "AAA", "P01", "P02"),
    (4, t(1, 2, 1), t(1, 2, 3), "f3", "N/A", "P01", "P03"),
    (5, t(1, 2, 1), t(1, 2, 3), "f4", "CCC", "P01", "ZZZ"),
]
WAVE2 = [
    (2, t(1, 0, 1), t(1, 5, 0), "f2", "BBB", "P02", "P03"),
    (6, t(1, 0, 1), t(1, 7, 0), "f5", "AAA", "P03", "P01"),
    (7, t(1, 4, 1), t(1, 4, 2), "f1", "AAA", "P01", "P02"),
    (8, t(1, 0, 30), t(1, 20, 0), "f6", "BBB", "P02", "P01"),
]


def _feed(spark, rows):
    full = [(s, p, r, i, None, None, a, o, d, 1.0, 2.0, 0, 0) for s, p, r, i, a, o, d in rows]
    return spark.createDataFrame(full, FLIGHT_FEED)


def _details(spark):
    rows = [
        (i, t(1, 0), f"Maker{i} X", f"Air {i}", "Alpha", "Beta", "Europe/Paris", "Europe/Rome")
        for i in ("f1", "f2", "f3", "f4", "f5", "f6")
    ]
    return spark.createDataFrame(rows, FLIGHT_DETAILS)


def _airports(spark):
    rows = [("P01", None, "A1", "C", 0.0, 0.0, 0), ("P02", None, "A2", "C", 0.0, 1.0, 0), ("P03", None, "A3", "C", 1.0, 1.0, 0)]
    return spark.createDataFrame(rows, AIRPORTS)


def test_feed_ingest_resumes_and_equals_batch_extract(spark, scratch):
    landing = f"{scratch}/landing"
    job = FeedIngest(spark, landing, _details(spark), _airports(spark), scratch)
    _feed(spark, WAVE1).write.mode("append").parquet(landing)
    job.run_available()
    _feed(spark, WAVE2).write.mode("append").parquet(landing)
    FeedIngest(spark, landing, _details(spark), _airports(spark), scratch).run_available()
    job.run_available()
    got = sorted(tuple(r) for r in job.result().collect())
    all_rows = _feed(spark, WAVE1 + WAVE2)
    want = ex.extract(first_delivery(all_rows), _details(spark), _airports(spark)).accepted
    assert got == sorted(tuple(r) for r in want.collect())
    assert sorted(r.feed_seq for r in job.result().collect()) == [1, 2, 3, 6, 7, 8]
    reasons = {r.feed_seq: r.reason for r in job.rejected().collect()}
    assert reasons == {4: "sentinel", 5: "unknown_airport"}


def test_details_upsert_keeps_newest_fetch(spark, scratch):
    landing = f"{scratch}/details"
    job = DetailsUpsert(spark, landing, scratch, compact_every=1)
    newer = [("f1", t(2, 0), "Model B", "Air", None, None, None, None), ("f2", t(1, 0), "M", "N/A", None, None, None, None)]
    older = [("f1", t(1, 0), "Model A", "Air", None, None, None, None), ("f2", t(1, 0), "L", "N/A", None, None, None, None)]
    spark.createDataFrame(newer, FLIGHT_DETAILS).write.mode("append").parquet(landing)
    job.run_available()
    spark.createDataFrame(older, FLIGHT_DETAILS).write.mode("append").parquet(landing)
    job.run_available()
    got = {r.id: (r.aircraft_model, r.airline_name) for r in job.result().collect()}
    assert got == {"f1": ("Model B", "Air"), "f2": ("L", "N/A")}


def test_window_counts_leave_out_and_quarantine_too_late_rows(spark, scratch):
    landing = f"{scratch}/feed"
    job = AirlineWindowCounts(spark, landing, scratch)
    _feed(spark, WAVE1).write.mode("append").parquet(landing)
    job.run_available()
    _feed(spark, WAVE2).write.mode("append").parquet(landing)
    job.run_available()
    got = {(r.window_start.replace(tzinfo=None), r.airline_icao): r.flights for r in job.result().collect()}
    w0 = dt.datetime(2026, 3, 1, 0, 0)
    w2 = dt.datetime(2026, 3, 1, 2, 0)
    w4 = dt.datetime(2026, 3, 1, 4, 0)
    assert got == {(w0, "AAA"): 2, (w0, "BBB"): 1, (w2, "AAA"): 1, (w2, "CCC"): 1, (w4, "AAA"): 1}
    late = [r.feed_seq for r in spark.read.parquet(job.too_late).collect()]
    assert late == [8]


def test_indicator_refresh_recomputes_snapshot_of_late_file(spark, scratch):
    d = dt.date(2026, 3, 1)
    rows = [
        ("a", "M x", "AAA", "Alpha", "O", "o", "D", "d", "Asia", "Asia", "1.0", d, 0),
        ("b", "M x", "BBB", "Beta", "O", "o", "D", "d", "Asia", "Asia", "1.0", d, 0),
        ("c", "M x", "BBB", "Beta", "O", "o", "D", "d", "Asia", "Asia", "1.0", d, 2),
    ]
    late = [("d", "M x", "AAA", "Alpha", "O", "o", "D", "d", "Asia", "Asia", "1.0", d, 0),
            ("e", "M x", "AAA", "Alpha", "O", "o", "D", "d", "Asia", "Asia", "1.0", d, 0)]
    zone = SnapshotTable(f"{scratch}/raw", RAW_FLIGHT_DATA)
    job = IndicatorRefresh(spark, zone, scratch)
    zone.append(spark.createDataFrame(rows, RAW_FLIGHT))
    job.run_available()
    first = {(r.date, r.hour): (r.airline_icao, r.flights_number) for r in job.result().collect()}
    assert first == {(d, 0): ("AAA", 1), (d, 2): ("BBB", 1)}
    zone.append(spark.createDataFrame(late, RAW_FLIGHT))
    job.run_available()
    # The last batch runs again, as after a failure between its writes and its commit.
    job.process(spark.createDataFrame(late, RAW_FLIGHT), 1)
    got = sorted(tuple(r) for r in job.result().collect())
    all_rows = raw_zone.prepare(spark.createDataFrame(rows + late, RAW_FLIGHT))
    want = sorted(tuple(r) for r in airline_with_most_flights(all_rows, by=("date", "hour")).collect())
    assert got == want
    for name in job.store.names:
        expected = ind.INDICATORS[name](all_rows, by=("date", "hour")).collect()
        assert sorted(map(tuple, job.result(name).collect())) == sorted(map(tuple, expected)), name
    assert dict(((r.date, r.hour), r.flights_number) for r in job.result().collect())[(d, 0)] == 3


def test_details_upsert_with_and_without_compaction_agree(spark, scratch):
    rows = [
        ("f1", t(1, 3), "M3", "Air", None, None, None, None),
        ("f1", t(1, 1), "M1", "Air", None, None, None, None),
        ("f2", t(1, 2), "Z", None, None, None, None, None),
        ("f2", t(1, 2), "A", None, None, None, None, None),
        ("f3", t(1, 5), "K", "N/A", None, None, None, None),
        ("f1", t(1, 2), "M2", "Air", None, None, None, None),
    ]
    results = []
    for every in (1, 2, 100):
        landing = f"{scratch}/land-{every}"
        job = DetailsUpsert(spark, landing, f"{scratch}/root-{every}", compact_every=every)
        for r in rows:
            spark.createDataFrame([r], FLIGHT_DETAILS).write.mode("append").parquet(landing)
            job.run_available()
        results.append(sorted(tuple(x) for x in job.result().collect()))
    assert results[0] == results[1] == results[2]
    assert {r[0]: r[2] for r in results[0]} == {"f1": "M3", "f2": "A", "f3": "K"}


def test_feed_ingest_takes_a_replay_with_another_poll_time_once(spark, scratch):
    landing = f"{scratch}/landing-replay"
    job = FeedIngest(spark, landing, _details(spark), _airports(spark), scratch + "/replay")
    # Made-up replay: feed_seq 1 delivered again later with a different poll time.
    first = [(1, t(1, 0, 1), t(1, 0, 2), "f1", "AAA", "P01", "P02")]
    replay = [(1, t(1, 2, 1), t(1, 3, 0), "f1", "AAA", "P01", "P02")]
    _feed(spark, first).write.mode("append").parquet(landing)
    job.run_available()
    _feed(spark, replay).write.mode("append").parquet(landing)
    job.run_available()
    got = [(r.feed_seq, r.hour) for r in job.result().collect()]
    assert got == [(1, 0)]


def test_window_counts_take_the_earliest_delivery(spark, scratch):
    # Made-up replays with another id, airline and poll time; the last comes after the window's lateness.
    first = [(1, t(1, 0, 1), t(1, 0, 2), "f1", "AAA", "P01", "P02"), (2, t(1, 0, 1), t(1, 0, 2), "f2", "AAA", "P01", "P02")]
    replays = [(1, t(1, 0, 1), t(1, 1, 0), "f9", "BBB", "P01", "P02"), (2, t(1, 2, 1), t(1, 3, 0), "f2", "AAA", "P01", "P02"), (1, t(1, 0, 1), t(1, 23, 0), "f1", "AAA", "P01", "P02")]
    job = AirlineWindowCounts(spark, f"{scratch}/feed", scratch)
    assert job.result().collect() == []
    for rows in (first, replays[:1], replays[1:]):
        _feed(spark, rows).write.mode("append").parquet(job.landing)
        job.run_available()
    assert [(r.window_start.hour, r.airline_icao, r.flights) for r in job.result().collect()] == [(0, "AAA", 2)]
    assert spark.read.schema(FLIGHT_FEED).parquet(job.too_late).count() == 0


def test_feed_ingest_writes_few_files_from_many_tasks(spark, scratch):
    # Made-up deliveries of 40 snapshots, one in ten of them without an airline, that every task holds some of.
    rows = [(i, t(1 + i % 40 // 20, i % 20), t(3, 0), f"f{i % 6 + 1}", "N/A" if i % 10 == 9 else "AAA", "P01", "P02") for i in range(800)]
    job = FeedIngest(spark, f"{scratch}/landing", _details(spark), _airports(spark), scratch)
    spread = _feed(spark, rows).repartition(16)
    job.process(spread, 0)
    job.process(_feed(spark, rows[:5] + [(900, *rows[0][1:])]), 1)
    assert job.result().count() + job.rejected().count() == 801
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for path, partitions in ((job.zone, 40), (job.quarantine, 4), (job.ledger.path, 2)):
        assert len(spark.read.parquet(path).inputFiles()) <= partitions + tasks


def test_scheduled_refresh_updates_the_snapshots_of_late_rows(spark, scratch):
    job = ScheduledRefresh(spark, f"{scratch}/feed", _details(spark), _airports(spark), scratch)
    assert job.indicators().collect() == [] and job.result().collect() == []
    for rows in (WAVE1, WAVE2):
        _feed(spark, rows).write.mode("append").parquet(job.landing)
        job.run_available()
    accepted = ex.extract(first_delivery(_feed(spark, WAVE1 + WAVE2)), _details(spark), _airports(spark)).accepted
    shown = job.indicators()
    for name in job.store.names:
        expected = ind.INDICATORS[name](accepted, by=("date", "hour"))
        found = shown.where(F.col("indicator") == name).select(expected.columns)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect())), name
