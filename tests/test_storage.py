"""Snapshot tables: lossless CSV, replacing only written snapshots, empty
snapshots, deletes limited to tables this run created, retention."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.plans import retention
from skytally.schemas import FLIGHT_FEED, RAW_FLIGHT_DATA
from skytally.sources import LEGACY_CSV, SnapshotTable
from skytally.sources.landed_json import read_json_records

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])
D1, D2 = dt.date(2026, 3, 13), dt.date(2026, 3, 14)
ODD = ["", None, " pad ", "a|b", 'q"x', "São", "line1\nline2", "N/A", "x,y", "  "]


def _rows(values, key):
    return [(str(i), v, key[0], key[1]) for i, v in enumerate(values)]


def _df(spark, rows):
    return spark.createDataFrame(rows, "k string, v string, date date, hour int")


def test_lossless_round_trip_keeps_every_value(spark, scratch):
    table = SnapshotTable(f"{scratch}/t", SCHEMA)
    table.write(_df(spark, _rows(ODD, (D1, 8))))
    back = sorted((r.k, r.v, r.date, r.hour) for r in table.read(spark).collect())
    assert back == sorted(_rows(ODD, (D1, 8)))
    assert os.path.isdir(table.snapshot_path((D1, 8)).replace("file:", ""))
    assert table.snapshot_path((D1, 8)).endswith("date=2026-03-13/hour=08")


def test_legacy_dialect_loses_what_the_lossless_one_keeps(spark, scratch):
    table = SnapshotTable(f"{scratch}/legacy", SCHEMA, dialect=LEGACY_CSV)
    table.write(_df(spark, _rows([" pad ", ""], (D1, 8))))
    back = {r.k: r.v for r in table.read(spark).collect()}
    assert back["0"] == "pad" and back["1"] is None


def test_write_replaces_only_its_snapshots(spark, scratch):
    table = SnapshotTable(f"{scratch}/h", SCHEMA)
    table.write(_df(spark, _rows(["a", "b"], (D1, 8)) + _rows(["c"], (D2, 10))))
    table.write(_df(spark, _rows(["z"], (D2, 10))))
    table.write(_df(spark, _rows(["z"], (D2, 10))))
    got = sorted((r.v, r.date, r.hour) for r in table.read(spark).collect())
    assert got == [("a", D1, 8), ("b", D1, 8), ("z", D2, 10)]
    assert table.snapshots(spark) == [(D1, 8), (D2, 10)]
    assert table.newest_snapshot(spark) == (D2, 10)


def test_empty_result_clears_its_snapshot(spark, scratch):
    table = SnapshotTable(f"{scratch}/e", SCHEMA)
    assert table.replace_snapshot(spark.createDataFrame([("1", "x")], SCHEMA), (D1, 8)) == 1
    assert table.replace_snapshot(spark.createDataFrame([], SCHEMA), (D1, 8)) == 0
    assert table.read_snapshot(spark, (D1, 8)).count() == 0
    assert table.snapshots(spark) == [(D1, 8)]


def test_deletes_only_in_tables_created_by_this_run(spark, scratch):
    made = SnapshotTable.create(spark, f"{scratch}/owned", SCHEMA)
    made.write(_df(spark, _rows(["a"], (D1, 8)) + _rows(["b"], (D2, 10))))
    assert made.drop_snapshots(spark, [(D1, 8)]) == [(D1, 8)]
    assert made.snapshots(spark) == [(D2, 10)]
    other = SnapshotTable(made.path, SCHEMA)
    with pytest.raises(PermissionError):
        other.drop_snapshots(spark, [(D2, 10)])
    with pytest.raises(FileExistsError):
        SnapshotTable.create(spark, made.path, SCHEMA)


def test_retention_marks_and_purges(spark, scratch):
    days = [dt.date(2026, 3, d) for d in (9, 10, 11, 12, 13, 14)]
    rows = [r for d in days for r in _rows(["x", "y"], (d, 0))]
    zone = SnapshotTable.create(spark, f"{scratch}/zone", SCHEMA)
    zone.write(_df(spark, rows))
    inv = {(r.date, r.hour): (r.rows, r.expired) for r in retention.inventory(_df(spark, rows)).collect()}
    assert inv[(dt.date(2026, 3, 11), 0)] == (2, True)
    assert inv[(dt.date(2026, 3, 12), 0)] == (2, False)
    listed = retention.purge(spark, [zone])
    assert zone.snapshots(spark) == [(d, 0) for d in days]
    assert sorted(listed[zone.path]) == [(d, 0) for d in days[:3]]
    retention.purge(spark, [zone], delete=True)
    assert zone.snapshots(spark) == [(d, 0) for d in days[3:]]
    assert zone.read(spark).count() == 6


def test_whole_table_overwrite_drops_other_snapshots(spark, scratch):
    table = SnapshotTable(f"{scratch}/w", SCHEMA)
    table.write(_df(spark, _rows(["a"], (D1, 8)) + _rows(["b"], (D2, 10))))
    table.write(_df(spark, _rows(["c"], (D2, 10))), replace="table")
    assert table.snapshots(spark) == [(D2, 10)]
    assert [r.v for r in table.read(spark).collect()] == ["c"]


def test_etl_rerun_into_the_same_folder_leaves_the_same_tables(spark, small_dir, scratch):
    from skytally import jobs

    root = f"{scratch}/etl"
    first = sorted(map(tuple, jobs.etl_end_to_end(spark, small_dir, root).collect()))
    zone = jobs.raw_zone_table(f"{root}/raw/flight")
    before = sorted(map(tuple, zone.read(spark).collect()), key=str)
    second = sorted(map(tuple, jobs.etl_end_to_end(spark, small_dir, root).collect()))
    after = sorted(map(tuple, zone.read(spark).collect()), key=str)
    assert first == second
    assert before == after


def test_extract_tables_in_the_legacy_dialect(spark, small_dir, scratch):
    from skytally import jobs
    from skytally.sources import LEGACY_CSV

    keys = jobs.extract_tables(spark, small_dir, f"{scratch}/legacy-zone", LEGACY_CSV)
    zone = jobs.raw_zone_table(f"{scratch}/legacy-zone/raw/flight", LEGACY_CSV)
    assert keys["flight"] == zone.snapshots(spark)
    lossless = jobs.extract_flight_snapshot(spark, small_dir)
    assert zone.read(spark).count() == lossless.count()


def test_header_in_another_order_is_refused(spark, scratch):
    table = SnapshotTable(f"{scratch}/order", SCHEMA)
    table.write(_df(spark, _rows(["a"], (D1, 8))))
    swapped = SnapshotTable(table.path, T.StructType(list(reversed(SCHEMA.fields))))
    with pytest.raises(Exception):
        swapped.read(spark).collect()


def test_readback_continues_past_an_unreadable_table(spark, small_dir, scratch):
    from skytally.plans import pipeline, raw_zone

    raw = spark.read.parquet(f"{small_dir}/raw_flight.parquet")
    store = pipeline.IndicatorStore(f"{scratch}/store")
    key = raw_zone.newest_key(raw)
    pipeline.materialize_snapshot(spark, raw, store, key)
    # Deliberately corrupted for the test: a file whose header names other columns.
    bad = store.table("longest_flight")
    spark.createDataFrame([("x",)], "nope string").write.mode("append").option("header", "true").option("sep", "|").csv(
        bad.snapshot_path(key)
    )
    report = {r.indicator: (r.date, r.hour, r.rows) for r in pipeline.readback(spark, store).collect()}
    assert report["longest_flight"] == (None, None, 0)
    assert report["airline_with_most_flights"] == (key[0], key[1], 1)
    assert len(report) == 5


def test_files_are_bounded_in_rows(spark, scratch):
    table = SnapshotTable(f"{scratch}/bounded", SCHEMA, max_records_per_file=3)
    table.write(_df(spark, _rows([str(i) for i in range(10)], (D1, 8))).coalesce(1))
    files = [f for f in os.listdir(table.snapshot_path((D1, 8)).replace("file:", "")) if f.endswith(".csv")]
    assert len(files) == 4
    assert table.read(spark).count() == 10


def test_retention_job_purges_zone_and_indicator_tables_alike(spark, small_dir, scratch):
    import datetime as _dt

    from skytally import jobs
    from skytally.plans.pipeline import IndicatorStore

    root = f"{scratch}/retention"
    report = {(r.date, r.hour): r.expired for r in jobs.raw_retention_purge(spark, small_dir, delete=True, root=root).collect()}
    newest = max(d for d, _ in report)
    kept = sorted(k for k, expired in report.items() if not expired)
    assert all(d > newest - _dt.timedelta(days=3) for d, _ in kept)
    assert jobs.raw_zone_table(f"{root}/raw/flight").snapshots(spark) == kept
    store = IndicatorStore(f"{root}/transformed")
    for name in store.names:
        assert store.table(name).snapshots(spark) == kept


def test_one_lossless_file_is_read_by_several_tasks(spark, scratch):
    # Made-up names with line breaks, backslashes and texts that look like the format's own codes.
    names = ["two\nlines", "a\r\nb", "back\\slash", "\\n", "\\s", "\\\\n", "\\N", "", " ", '"quoted"|', None, "\\"]
    rows = [(f"{i}", names[i % len(names)], *[None] * (len(RAW_FLIGHT_DATA) - 2), D1, 8) for i in range(20_000)]
    zone = SnapshotTable(f"{scratch}/split", RAW_FLIGHT_DATA)
    zone.write(spark.createDataFrame(rows, zone.full_schema).coalesce(1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        stored = zone.read(spark)
        assert len(stored.inputFiles()) == 1 and stored.select(F.spark_partition_id()).distinct().count() > 3
        assert sorted(map(repr, stored.collect())) == sorted(repr(r) for r in spark.createDataFrame(rows, zone.full_schema).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_json_records_that_are_malformed_keep_their_text(spark, scratch):
    # Made-up lines: sound records first, then ones cut off, followed by others, of another kind or with misfitting values.
    sound = ['{"feed_seq": 1, "id": "a\\nb", "altitude": 5, "extra": 1}', '{"feed_seq": 2, "polled_at": "2026-03-01T00:00:01.123456Z"}', "{}", ' {"id": ""} ']
    broken = ['{"feed_seq": 3', '{"feed_seq": 4} {"feed_seq": 5}', '[{"feed_seq": 6}]', '{"feed_seq": 7}]', "8", "null", "text", '{"altitude": "high"}', '{"feed_seq": 9.5}']
    spark.createDataFrame([(line,) for line in [*sound, *broken, "", "  "]], "value string").write.text(f"{scratch}/json")
    found = read_json_records(spark, f"{scratch}/json", FLIGHT_FEED).collect()
    assert sorted(r["malformed_text"] for r in found if r["malformed_text"] is not None) == sorted(broken)
    assert all(r[name] is None for r in found if r["malformed_text"] is not None for name in FLIGHT_FEED.names)
    kept = {(r["feed_seq"], r["id"], r["altitude"], r["polled_at"] and r["polled_at"].microsecond) for r in found if r["malformed_text"] is None}
    assert kept == {(1, "a\nb", 5, None), (2, None, None, 123456), (None, None, None, None), (None, "", None, None)}
