"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the Parquet tables it needs from `tables_dir` with explicit
schemas and returns a DataFrame. Jobs that store tables work in a fresh
folder under the shared `spark.checkpoint.dir` and return what they read
back from storage, so the result shows what was actually written.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.config import DEFAULT_FIRST_N, DISTANCE, EXTRACT_TABLES, INDICATOR_NAMES, RAW_COLUMNS, RETENTION_DAYS
from skytally.functions import sentinel_to_null, to_distance
from skytally.plans import audit, connections, flight_tables, forecast, monitoring, quarantine, regions, repairs, retention, views
from skytally.plans import extract as ex
from skytally.plans import feed_reports as fr
from skytally.plans import network as net
from skytally.plans import raw_zone
from skytally.plans import zone_reports as zr
from skytally.plans import indicators as ind
from skytally.plans.pipeline import (
    REPORT_SCHEMA,
    IndicatorStore,
    backfill,
    display,
    materialize_snapshot,
    newest_stored,
    readback,
)
from skytally.schemas import FLIGHT_FEED, INDICATOR_SCHEMAS, RAW_FLIGHT_DATA, TYPED_FLIGHT_DATA
from skytally.sources import fs
from skytally.sources import LOSSLESS_CSV, CsvDialect, SnapshotTable, footer_session, new_workspace, read_table
from skytally.sources.landed_json import MALFORMED, read_json_records

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_flight")


def _newest_key(spark: SparkSession, tables_dir: str) -> raw_zone.SnapshotKey | None:
    """The newest snapshot of the raw zone; its date comes from file footers where they hold statistics."""
    try:
        return raw_zone.newest_key(_raw(footer_session(spark), tables_dir))
    except Exception as exc:
        log.warning("no newest key from file footers, reading the key columns: %s", str(exc).split("\n")[0])
        return raw_zone.newest_key(_raw(spark, tables_dir))


def _newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_zone.snapshot(_raw(spark, tables_dir), _newest_key(spark, tables_dir))


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "flight_feed"),
        read_table(spark, tables_dir, "flight_details"),
        read_table(spark, tables_dir, "airports"),
    )


def raw_zone_table(path: str, dialect: CsvDialect = LOSSLESS_CSV) -> SnapshotTable:
    """The raw `flight` zone at `path`: text columns, pipe-separated CSV in
    `dialect` (lossless by default; `LEGACY_CSV` for the plain dialect)."""
    return SnapshotTable(path, RAW_FLIGHT_DATA, "csv", dialect)


# ---------------------------------------------------------------- indicators


def _stored_indicator(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    key = _newest_key(spark, tables_dir)
    if key is None:
        return spark.createDataFrame([], INDICATOR_SCHEMAS[name])
    store = IndicatorStore(new_workspace(spark, name), names=(name,))
    materialize_snapshot(spark, _raw(spark, tables_dir), store, key)
    return newest_stored(spark, store, name)


def airline_with_most_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot: the airline (code, name) with the most distinct flights, stored."""
    return _stored_indicator(spark, tables_dir, "airline_with_most_flights")


def airline_with_most_active_regional_flights_by_continent(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Newest snapshot: per continent, the airline with the most regional flights, stored."""
    return _stored_indicator(
        spark, tables_dir, "airline_with_most_active_regional_flights_by_continent"
    )


def longest_flight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot: the flight with the greatest numeric distance, stored."""
    return _stored_indicator(spark, tables_dir, "longest_flight")


def average_flight_length_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot: mean regional distance per continent, stored."""
    return _stored_indicator(spark, tables_dir, "average_flight_length_by_continent")


def aircraft_manufacturer_with_most_active_flights(
    spark: SparkSession, tables_dir: str
) -> DataFrame:
    """Newest snapshot: the manufacturer with the most distinct flights, stored."""
    return _stored_indicator(spark, tables_dir, "aircraft_manufacturer_with_most_active_flights")


def longest_flight_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot: the longest flight when distances compare as text."""
    return ind.longest_flight(latest_snapshot(spark, tables_dir), as_text=True)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the newest snapshot with sentinels as NULL; distance stays text."""
    return raw_zone.prepare(_newest(spark, tables_dir))


def flights_with_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot rows that carry an airline code, distance as a number."""
    snap = raw_zone.typed(_newest(spark, tables_dir))
    return snap.where(F.col("airline_icao").isNotNull())


# ---------------------------------------------------------------- pipeline


def materialize_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the five indicators of the newest raw snapshot; reports rows stored."""
    key = _newest_key(spark, tables_dir)
    if key is None:
        return spark.createDataFrame([(name, None, None, 0) for name in INDICATOR_NAMES], REPORT_SCHEMA)
    store = IndicatorStore(new_workspace(spark, "indicators"))
    return materialize_snapshot(spark, _raw(spark, tables_dir), store, key)


def indicator_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the newest snapshot's indicators and shows every stored row, with its snapshot."""
    store = IndicatorStore(new_workspace(spark, "indicator-display"))
    key = _newest_key(spark, tables_dir)
    if key is not None:
        materialize_snapshot(spark, _raw(spark, tables_dir), store, key)
    return display(spark, store, key)


def indicator_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the five indicators for every raw snapshot; reports rows stored."""
    store = IndicatorStore(new_workspace(spark, "indicator-backfill"))
    return backfill(spark, _raw(spark, tables_dir), store)


def indicator_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores every snapshot's indicators, then reads back each table's newest one."""
    store = IndicatorStore(new_workspace(spark, "indicator-readback"))
    backfill(spark, _raw(spark, tables_dir), store)
    return readback(spark, store)


# ---------------------------------------------------------------- extract


def _stored_zone(spark: SparkSession, zone: SnapshotTable) -> DataFrame:
    stored = zone.read(spark)
    return stored.withColumn(DISTANCE, to_distance(F.col(DISTANCE)))


def extract_flight_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Extracts the whole feed into the raw zone under `root` (by default a fresh
    folder) and returns the stored rows.

    Rejected rows go to a quarantine table beside the zone, with their reason.
    """
    feed, details, airports = _inputs(spark, tables_dir)
    root = root or new_workspace(spark, "extract")
    zone = raw_zone_table(f"{root}/raw/flight")
    run_extract(spark, feed, details, airports, zone, f"{root}/quarantine/flight")
    return _stored_zone(spark, zone)


def run_extract(spark, feed, details, airports, zone: SnapshotTable, quarantine_path: str, limit: int | None = None):
    """One extract run: stores accepted rows, at most `limit` of them in feed order, by snapshot, and rejected
    rows with their reason in the quarantine, by snapshot too. Returns the keys of the snapshots stored.

    The classified feed is written once to the shared folder and both tables are
    made from it. A rerun replaces the snapshots it writes. One that the feed
    covers without an accepted (or rejected) row is emptied; one whose accepted
    rows all lie beyond `limit` keeps what it holds.
    """
    work = f"{new_workspace(spark, 'classified')}/feed"
    classified = ex.classify(feed, details, airports)
    classified.write.parquet(work)
    classified = spark.read.schema(classified.schema).parquet(work)
    parts = ex.split(classified)
    quarantine = SnapshotTable(
        quarantine_path, StructType([f for f in parts.rejected.schema if f.name not in ("date", "hour")]), "parquet"
    )
    covered = _keys(classified)
    stored = []
    for table, found, most, by in ((zone, parts.accepted, limit, "id"), (quarantine, parts.rejected, None, "feed_seq")):
        rows = ex.first_n(found, most)
        keys = _keys(rows)
        gone = set(covered) - set(_keys(found) if most else keys)
        stale = gone & set(table.snapshots(spark)) if gone and fs.exists(spark, table.path) else set()
        table.write(rows, cluster_by=(by,))
        for key in sorted(stale):
            table.replace_snapshot(spark.createDataFrame([], table.schema), key)
        stored.append(keys)
    return stored[0]


def _keys(rows: DataFrame) -> list:
    """The snapshot keys of `rows`, ascending."""
    return sorted((r["date"], r["hour"]) for r in rows.select("date", "hour").distinct().collect())


def extract_tables(
    spark: SparkSession, tables_dir: str, root: str, dialect: CsvDialect = LOSSLESS_CSV
) -> dict[str, list]:
    """Runs the extract for every configured table spec into `root`; returns
    the snapshot keys stored per table."""
    builders = {"flight": _extract_flight}
    return {
        spec.name: builders[spec.name](spark, tables_dir, f"{root}/{spec.folder}", f"{root}/quarantine/{spec.name}", dialect)
        for spec in EXTRACT_TABLES
    }


def _extract_flight(spark, tables_dir, zone_path, quarantine_path, dialect):
    feed, details, airports = _inputs(spark, tables_dir)
    return run_extract(spark, feed, details, airports, raw_zone_table(zone_path, dialect), quarantine_path)


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row the extract does not store, with the first reason it fails."""
    return ex.extract(*_inputs(spark, tables_dir)).rejected.select("feed_seq", "id", "reason")


def rejection_summary_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows per snapshot and status: accepted or the rejection reason."""
    return ex.rejection_summary(ex.classify(*_inputs(spark, tables_dir)))


def first_n_accepted(spark: SparkSession, tables_dir: str, n: int | None = DEFAULT_FIRST_N) -> DataFrame:
    """The first `n` accepted feed rows in feed order, with their raw-zone columns."""
    span = read_table(footer_session(spark), tables_dir, "flight_feed")
    return ex.first_accepted(*_inputs(spark, tables_dir), n, span)


def etl_end_to_end(spark: SparkSession, tables_dir: str, root: str | None = None, limit: int | None = None) -> DataFrame:
    """Extract into the raw zone, store the newest snapshot's indicators, read back.

    One snapshot key, the newest the extract wrote, is passed to every stage.
    With `limit`, at most that many flights are stored, in feed order.
    `root` defaults to a fresh folder; running again into the same `root`
    replaces the same snapshots, so the stored tables end unchanged.
    """
    feed, details, airports = _inputs(spark, tables_dir)
    root = root or new_workspace(spark, "etl")
    zone = raw_zone_table(f"{root}/raw/flight")
    keys = run_extract(spark, feed, details, airports, zone, f"{root}/quarantine/flight", limit)
    store = IndicatorStore(f"{root}/transformed")
    if not keys:
        return readback(spark, store)
    materialize_snapshot(spark, zone.read(spark), store, keys[-1])
    return readback(spark, store, keys[-1])


# ---------------------------------------------------------------- history


_BY_SNAPSHOT = ("date", "hour")


def longest_flight_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest-flight indicator for every stored raw snapshot."""
    return ind.longest_flight(raw_zone.prepare(_raw(spark, tables_dir)), by=_BY_SNAPSHOT)


def regional_leader_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-continent regional airline indicator for every raw snapshot,
    stored under each snapshot's date and hour and read back."""
    name = "airline_with_most_active_regional_flights_by_continent"
    result = ind.INDICATORS[name](raw_zone.prepare(_raw(spark, tables_dir)), by=_BY_SNAPSHOT)
    table = SnapshotTable(f"{new_workspace(spark, 'regional-leader-history')}/{name}", INDICATOR_SCHEMAS[name])
    table.write(result, one_file_per_snapshot=True)
    return table.read(spark).select("date", "hour", *table.columns)


def regional_length_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average regional flight length per continent for every raw snapshot."""
    return ind.average_flight_length_by_continent(raw_zone.prepare(_raw(spark, tables_dir)), by=_BY_SNAPSHOT)


def manufacturer_leader_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading aircraft manufacturer for every raw snapshot."""
    return ind.aircraft_manufacturer_with_most_active_flights(raw_zone.prepare(_raw(spark, tables_dir)), by=_BY_SNAPSHOT)


# ---------------------------------------------------------------- raw-zone reports


def _zone_report(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(_raw(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


airline_name_variants = _zone_report(zr.airline_name_variants)
airlines_sharing_routes = _zone_report(zr.airlines_sharing_routes)
busiest_routes = _zone_report(zr.busiest_routes)
busiest_airports = _zone_report(zr.busiest_airports)
continent_pair_matrix = _zone_report(zr.continent_pair_matrix)
daily_distinct_flights_by_airline = _zone_report(zr.daily_distinct_flights_by_airline)
distance_band_histogram = _zone_report(zr.distance_band_histogram)
flight_snapshot_presence = _zone_report(zr.flight_snapshot_presence)
manufacturer_share_by_continent = _zone_report(zr.manufacturer_share_by_continent)
new_routes_by_day = _zone_report(zr.new_routes_by_day)
hub_share_by_airline = _zone_report(zr.hub_share_by_airline)
top_airlines_per_continent = _zone_report(zr.top_airlines_per_continent)
top3_airlines_per_snapshot = _zone_report(zr.top3_airlines_per_snapshot)
airline_flight_counts_by_snapshot = _zone_report(zr.airline_flight_counts_by_snapshot)
airline_rank_movement = _zone_report(zr.airline_rank_movement)
rolling_24h_airline_activity = _zone_report(zr.rolling_24h_airline_activity)
snapshot_flight_turnover = _zone_report(zr.snapshot_flight_turnover)
snapshot_quality_report = _zone_report(zr.snapshot_quality_report)
approx_distance_quantiles_by_continent = _zone_report(zr.approx_distance_quantiles_by_continent)
route_network_components = _zone_report(net.route_network_components)
airport_pagerank = _zone_report(net.airport_pagerank)
hub_hop_distance = _zone_report(net.hub_hop_distance)


def stored_distance_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route in the raw zone: recomputed distance, rows, rows that disagree."""
    return audit.stored_distance_audit(_raw(spark, tables_dir), read_table(spark, tables_dir, "airports"))


# ---------------------------------------------------------------- feed and details reports


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "flight_feed")


def _details(spark, tables_dir):
    return read_table(spark, tables_dir, "flight_details")


def _airports(spark, tables_dir):
    return read_table(spark, tables_dir, "airports")


def feed_poll_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed snapshot: rows, deliveries, flights, airlines and timing."""
    return fr.feed_poll_summary(_feed(spark, tables_dir))


def feed_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows delivered more than once."""
    return fr.feed_duplicate_report(_feed(spark, tables_dir))


def feed_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed snapshot: late and very late deliveries, worst delay."""
    return fr.feed_late_arrivals(_feed(spark, tables_dir))


def flight_track_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight: length of the track through its polled positions."""
    return fr.flight_track_distance(_feed(spark, tables_dir))


def approx_distinct_flights_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct flights per airline code over the whole feed."""
    return fr.approx_distinct_flights_by_airline(_feed(spark, tables_dir))


def approx_distinct_flights_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct flights per feed snapshot."""
    return fr.approx_distinct_flights_per_snapshot(_feed(spark, tables_dir))


def approx_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most delivered directed routes in the feed."""
    return fr.approx_top_routes(_feed(spark, tables_dir))


def unknown_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport codes in the feed that the airport lookup lacks."""
    return fr.unknown_airport_codes(_feed(spark, tables_dir), _airports(spark, tables_dir))


def airports_missing_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports without usable coordinates and the feed rows they affect."""
    return fr.airports_missing_coordinates(_airports(spark, tables_dir), _feed(spark, tables_dir))


def route_distance_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle distance of every airport pair the feed flies between."""
    return fr.route_distance_km(_feed(spark, tables_dir), _airports(spark, tables_dir))


def continent_from_timezone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continent label of every time-zone name in the details."""
    return fr.continent_from_timezone_report(_details(spark, tables_dir))


def manufacturer_from_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manufacturer of every aircraft model text in the details."""
    return fr.manufacturer_from_model_report(_details(spark, tables_dir))


def details_refetch_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights fetched more than once and whether their details changed."""
    return fr.details_refetch_changes(_details(spark, tables_dir))


def feed_details_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery with the details known at its poll time."""
    return fr.feed_details_asof(_feed(spark, tables_dir), _details(spark, tables_dir))


# ---------------------------------------------------------------- storage


def raw_zone_to_typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the raw zone as a typed Parquet table by snapshot and reads it back."""
    table = SnapshotTable.create(
        spark, f"{new_workspace(spark, 'typed')}/flight", TYPED_FLIGHT_DATA, fmt="parquet"
    )
    table.write(raw_zone.typed(_raw(spark, tables_dir)), cluster_by=("id",))
    return table.read(spark)


def csv_lossless_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the raw zone as lossless pipe-separated CSV by snapshot and reads it back."""
    zone = SnapshotTable.create(spark, f"{new_workspace(spark, 'csv')}/flight", RAW_FLIGHT_DATA)
    zone.write(_raw(spark, tables_dir), cluster_by=("id",))
    return zone.read(spark)


def load_landed_records(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Loads feed rows that landed as JSON lines and returns every record as stored under `root`.

    Sound records go to `kind=records`, the text of malformed ones to
    `kind=quarantine`, in one pass over the files. `root` must be a new folder.
    """
    landed = read_json_records(spark, landing, FLIGHT_FEED)
    kind = F.when(F.col(MALFORMED).isNull(), "records").otherwise("quarantine")
    landed.withColumn("kind", kind).write.partitionBy("kind").parquet(root)
    return spark.read.schema(landed.schema).parquet(root).select(*landed.columns)


def raw_retention_purge(
    spark: SparkSession, tables_dir: str, days: int = RETENTION_DAYS, delete: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Lists every snapshot of the raw zone with its rows and retention status.

    With `delete`, it also stores the zone and its indicators under `root` (by
    default a fresh folder) and removes the expired snapshots from both."""
    raw = _raw(spark, tables_dir)
    report = retention.inventory(raw, days=days)
    if not delete:
        return report
    root = root or new_workspace(spark, "retention")
    zone = SnapshotTable.create(spark, f"{root}/raw/flight", RAW_FLIGHT_DATA)
    zone.write(raw, cluster_by=("id",))
    store = IndicatorStore.create(spark, f"{root}/transformed")
    backfill(spark, raw, store)
    tables = [zone] + [store.table(n) for n in store.names]
    retention.purge(spark, tables, days=days, delete=True)
    return report


def sql_over_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the raw zone (sentinels as NULL) and the newest indicators as SQL
    views, and reports per-snapshot volume through SQL."""
    raw = _raw(spark, tables_dir)
    store = IndicatorStore(new_workspace(spark, "sql-views"))
    key = _newest_key(spark, tables_dir)
    if key is not None:
        materialize_snapshot(spark, raw, store, key)
    views.register(spark, raw, store)
    return spark.sql(zr.snapshot_volume_sql(views.RAW_VIEW))


# ---------------------------------------------------------------- open-ended reports


def airline_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline, forecast distinct flights for the next six snapshots (12 hours)."""
    return forecast.airline_traffic_forecast(_raw(spark, tables_dir))


def airport_location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports grouped into learned regions by location, with each region's traffic."""
    return regions.airport_location_clusters(_airports(spark, tables_dir), _raw(spark, tables_dir))


def rejections_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows per airline code and extract status (accepted or rejection reason)."""
    return ex.rejections_by_airline(ex.classify(*_inputs(spark, tables_dir)))


airline_distance_summary = _zone_report(zr.airline_distance_summary)


def route_rejection_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered routes with rejected feed rows: rows, rejected rows and share, main reason."""
    return ex.route_rejection_hotspots(ex.classify(*_inputs(spark, tables_dir)))


airline_distance_by_snapshot = _zone_report(zr.airline_distance_by_snapshot)


def airline_feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline code: deliveries, late deliveries and their share, longest delay."""
    return fr.airline_feed_latency(_feed(spark, tables_dir))


dashboard_traffic_cube = _zone_report(zr.dashboard_traffic_cube)


# ---------------------------------------------------------------- tables about flights, monitoring


def _written(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """`rows` as a stored table, registered as an SQL view under its name."""
    path = f"{new_workspace(spark, name)}/{name}"
    rows.write.parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)
    stored.createOrReplaceTempView(name)
    return stored


def flight_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per flight: sightings, newest details and airports; stored, and registered for SQL as `flight_facts`."""
    return _written(spark, flight_tables.flight_facts(*_inputs(spark, tables_dir)), "flight_facts")


def flight_details_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each flight's details with its time span; stored, and registered for SQL as `details_history`."""
    return _written(spark, flight_tables.details_history(_details(spark, tables_dir)), "details_history")


def _stored_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's first delivery, classified; stored, as several plans read it."""
    feed, details, airports = _inputs(spark, tables_dir)
    classified = ex.classify(fr.first_delivery(feed.select(*ex.FEED_COLUMNS)), details, airports)
    path = f"{new_workspace(spark, 'deliveries')}/feed"
    classified.write.parquet(path)
    return spark.read.schema(classified.schema).parquet(path)


def snapshot_completeness(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per snapshot: feed rows, accepted rows, and those a raw zone filled at `as_of` (by default the last poll) lacks."""
    if as_of is None:
        as_of = _feed(footer_session(spark), tables_dir).select(F.max("polled_at")).first()[0]
    classified = _stored_deliveries(spark, tables_dir)
    zone = raw_zone_table(f"{new_workspace(spark, 'completeness')}/raw/flight")
    zone.write(ex.split(classified.where(F.col("received_at") <= F.lit(as_of))).accepted, cluster_by=("id",))
    return monitoring.snapshot_completeness(classified, zone.read(spark))


def indicator_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and indicator: feed rows that came after its publication, and whether they changed it."""
    return monitoring.indicator_restatements(_stored_deliveries(spark, tables_dir).where("reason is null"))


def airport_disruption_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports with at most half of the flights usual at that hour of the day, per snapshot."""
    return monitoring.airport_disruption_alerts(_feed(spark, tables_dir))


def one_stop_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport pairs without a nonstop flight that flights connect with one stop: connections, stops and the best stop."""
    return connections.one_stop_connections(_feed(spark, tables_dir))


def expected_airport_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot, airport and coming hour: airborne flights due then, by position and speed."""
    return connections.expected_arrivals(_feed(spark, tables_dir), _airports(spark, tables_dir))


# ---------------------------------------------------------------- repairs of the raw zone


def airline_identity_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with missing airline codes filled in from their names, and one spelling per code."""
    return repairs.airline_identity(_raw(spark, tables_dir)).select("id", "date", "hour", "airline_icao", "airline_name", "code_filled")


def route_data_repair(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stores the raw zone under `root` (by default a fresh folder) with missing continents and distances filled in; returns them for every row."""
    rows = repairs.route_data(_raw(spark, tables_dir), _airports(spark, tables_dir))
    zone = SnapshotTable(f"{root or new_workspace(spark, 'route-repair')}/raw/flight", StructType([*RAW_FLIGHT_DATA]).add("repaired", "boolean"), "parquet")
    zone.write(rows, cluster_by=("id",))
    ends = ("origin_airport_continent", "destination_airport_continent")
    return _stored_zone(spark, zone).select(sentinel_to_null(F.col("id")).alias("id"), "date", "hour", *ends, DISTANCE, "repaired")


def quarantine_retry(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every feed row that fails when it lands, with the reason and the time at which newer details let it pass.

    Under `root` (by default a fresh folder), the raw zone gets the rows that
    pass at once or later, in the snapshot of their poll; the quarantine keeps
    those that never pass.
    """
    feed, details, airports = _inputs(spark, tables_dir)
    root = root or new_workspace(spark, "quarantine-retry")
    work = f"{new_workspace(spark, 'arrivals')}/feed"
    landed = quarantine.on_arrival(feed, details, airports)
    landed.write.parquet(work)
    landed = spark.read.schema(landed.schema).parquet(work)
    failed = quarantine.retried(landed.where("reason is not null"), airports)
    columns = ["feed_seq", *RAW_COLUMNS, "date", "hour"]
    passed = landed.where("reason is null").select(columns).unionByName(failed.where("reason is null").select(columns))
    raw_zone_table(f"{root}/raw/flight").write(passed, cluster_by=("id",))
    waiting = failed.where("reason is not null").select("feed_seq", "id", F.col("first_reason").alias("reason"), "date", "hour")
    SnapshotTable(f"{root}/quarantine/flight", waiting.drop("date", "hour").schema, "parquet").write(waiting, cluster_by=("feed_seq",))
    return failed.select("feed_seq", "id", "date", "hour", F.col("first_reason").alias("reason"), "recovered_at")
