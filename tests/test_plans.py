"""Physical plans: pruned snapshot reads, broadcast lookups, no Python in tasks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skytally import jobs
from skytally.plans import extract as ex
from skytally.plans import pipeline, raw_zone, zone_reports
from skytally.sources import SnapshotTable, footer_session, read_table
from skytally.schemas import RAW_FLIGHT_DATA


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_snapshot_filter_reaches_the_scan(spark, small_dir):
    snap = raw_zone.newest(read_table(spark, small_dir, "raw_flight"))
    plan = _plan(snap)
    assert "PushedFilters" in plan and "EqualTo(date" in plan and "EqualTo(hour" in plan


def test_partitioned_zone_prunes_folders(spark, small_dir, scratch):
    zone = SnapshotTable(f"{scratch}/zone", RAW_FLIGHT_DATA)
    zone.write(read_table(spark, small_dir, "raw_flight"), cluster_by=("id",))
    stored = zone.read(spark)
    key = raw_zone.newest_key(stored)
    assert key == zone.newest_snapshot(spark)
    plan = _plan(raw_zone.snapshot(stored, key))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PartitionFilters" in scan and f"= {key[0].isoformat()}" in scan and f"= {key[1]})" in scan


def test_extract_broadcasts_airports_after_size_check(spark, small_dir):
    feed, details, airports = jobs._inputs(spark, small_dir)
    plan = _plan(ex.classify(feed, details, airports))
    assert plan.count("BroadcastHashJoin") >= 2


def test_no_python_evaluation_in_plans(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_flight")
    for df in (
        zone_reports.busiest_routes(raw),
        zone_reports.rolling_24h_airline_activity(raw),
        zone_reports.snapshot_quality_report(raw),
        ex.classify(*jobs._inputs(spark, small_dir)),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_distinct_counts_aggregate_partially_before_the_shuffle(spark, small_dir):
    raw = read_table(spark, small_dir, "raw_flight")
    plan = _plan(zone_reports.top3_airlines_per_snapshot(raw))
    assert "partial_count" in plan or "partial_count(distinct" in plan
    assert "WindowGroupLimit" in plan


def test_backfill_reads_the_raw_zone_once(spark, small_dir, scratch):
    raw = read_table(spark, small_dir, "raw_flight")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    pipeline.backfill(spark, raw.mapInArrow(counted, raw.schema), pipeline.IndicatorStore(f"{scratch}/transformed"))
    assert read.value == raw.count()


def test_newest_date_comes_from_file_footers(spark, small_dir):
    raw = read_table(footer_session(spark), small_dir, "raw_flight")
    plan = _plan(raw.select(F.max("date")))
    assert "PushedAggregation: [MAX(date)]" in plan
    assert raw_zone.newest_key(raw) == raw_zone.newest_key(read_table(spark, small_dir, "raw_flight"))
    assert raw_zone.newest_key(raw.where("date < '2026-03-10'"))[0].day == 9
