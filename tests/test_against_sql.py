"""Every job with expected-result SQL returns the same rows as DuckDB on the same tables.

Runs on the smallest scale and on the odd copy of the tables (NULLs, repeated
rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from skytally import jobs
from skytally.plans import connections as co
from skytally.plans import extract as ex
from skytally.plans import feed_reports as fr
from skytally.plans import flight_tables as ft
from skytally.plans import indicators as ind
from skytally.plans import monitoring as mo
from skytally.plans import network as net
from skytally.plans import pipeline as pl
from skytally.plans import quarantine as qu
from skytally.plans import repairs as re
from skytally.plans import zone_reports as zr
from tests.helpers import duckdb_rows, multiset, rows_of

CASES = {
    "airline_with_most_flights": (jobs.airline_with_most_flights, ind.AIRLINE_WITH_MOST_FLIGHTS_SQL),
    "airline_with_most_active_regional_flights_by_continent": (
        jobs.airline_with_most_active_regional_flights_by_continent,
        ind.AIRLINE_WITH_MOST_ACTIVE_REGIONAL_FLIGHTS_BY_CONTINENT_SQL,
    ),
    "longest_flight": (jobs.longest_flight_job, ind.LONGEST_FLIGHT_SQL),
    "longest_flight_text_order": (jobs.longest_flight_text_order, ind.LONGEST_FLIGHT_TEXT_ORDER_SQL),
    "average_flight_length_by_continent": (
        jobs.average_flight_length_by_continent,
        ind.AVERAGE_FLIGHT_LENGTH_BY_CONTINENT_SQL,
    ),
    "aircraft_manufacturer_with_most_active_flights": (
        jobs.aircraft_manufacturer_with_most_active_flights,
        ind.AIRCRAFT_MANUFACTURER_WITH_MOST_ACTIVE_FLIGHTS_SQL,
    ),
    "latest_snapshot": (jobs.latest_snapshot, ind.LATEST_SNAPSHOT_SQL),
    "flights_with_airline": (jobs.flights_with_airline, ind.FLIGHTS_WITH_AIRLINE_SQL),
    "longest_flight_history": (jobs.longest_flight_history, ind.LONGEST_FLIGHT_HISTORY_SQL),
    "regional_leader_history": (jobs.regional_leader_history, ind.REGIONAL_LEADER_HISTORY_SQL),
    "regional_length_history": (jobs.regional_length_history, ind.REGIONAL_LENGTH_HISTORY_SQL),
    "manufacturer_leader_history": (jobs.manufacturer_leader_history, ind.MANUFACTURER_LEADER_HISTORY_SQL),
    "materialize_indicators": (jobs.materialize_indicators, pl.MATERIALIZE_INDICATORS_SQL),
    "indicator_backfill": (jobs.indicator_backfill, pl.INDICATOR_BACKFILL_SQL),
    "indicator_readback": (jobs.indicator_readback, pl.INDICATOR_READBACK_SQL),
    "dashboard_traffic_cube": (jobs.dashboard_traffic_cube, zr.DASHBOARD_TRAFFIC_CUBE_SQL),
    "flight_fact_table": (jobs.flight_fact_table, ft.FLIGHT_FACTS_SQL),
    "flight_details_history": (jobs.flight_details_history, ft.DETAILS_HISTORY_SQL),
    "snapshot_completeness": (jobs.snapshot_completeness, mo.SNAPSHOT_COMPLETENESS_SQL),
    "indicator_restatements": (jobs.indicator_restatements, mo.INDICATOR_RESTATEMENTS_SQL),
    "airport_disruption_alerts": (jobs.airport_disruption_alerts, mo.AIRPORT_DISRUPTION_ALERTS_SQL),
    "one_stop_connections": (jobs.one_stop_connections, co.ONE_STOP_CONNECTIONS_SQL),
    "expected_airport_arrivals": (jobs.expected_airport_arrivals, co.EXPECTED_ARRIVALS_SQL),
    "airline_identity_repair": (jobs.airline_identity_repair, re.AIRLINE_IDENTITY_SQL),
    "route_data_repair": (jobs.route_data_repair, re.ROUTE_DATA_SQL),
    "quarantine_retry": (jobs.quarantine_retry, qu.QUARANTINE_RETRY_SQL),
    "indicator_display": (jobs.indicator_display, pl.INDICATOR_DISPLAY_SQL),
    "raw_retention_purge": (jobs.raw_retention_purge, pl.RAW_RETENTION_PURGE_SQL),
    "extract_flight_snapshot": (jobs.extract_flight_snapshot, ex.EXTRACT_FLIGHT_SNAPSHOT_SQL),
    "rejected_records": (jobs.rejected_records, ex.REJECTED_RECORDS_SQL),
    "rejection_summary_by_snapshot": (jobs.rejection_summary_by_snapshot, ex.REJECTION_SUMMARY_BY_SNAPSHOT_SQL),
    "first_n_accepted": (jobs.first_n_accepted, ex.FIRST_N_ACCEPTED_SQL),
    "etl_end_to_end": (jobs.etl_end_to_end, ex.ETL_END_TO_END_SQL),
    "airline_name_variants": (jobs.airline_name_variants, zr.AIRLINE_NAME_VARIANTS_SQL),
    "airlines_sharing_routes": (jobs.airlines_sharing_routes, zr.AIRLINES_SHARING_ROUTES_SQL),
    "busiest_routes": (jobs.busiest_routes, zr.BUSIEST_ROUTES_SQL),
    "busiest_airports": (jobs.busiest_airports, zr.BUSIEST_AIRPORTS_SQL),
    "continent_pair_matrix": (jobs.continent_pair_matrix, zr.CONTINENT_PAIR_MATRIX_SQL),
    "daily_distinct_flights_by_airline": (
        jobs.daily_distinct_flights_by_airline,
        zr.DAILY_DISTINCT_FLIGHTS_BY_AIRLINE_SQL,
    ),
    "distance_band_histogram": (jobs.distance_band_histogram, zr.DISTANCE_BAND_HISTOGRAM_SQL),
    "flight_snapshot_presence": (jobs.flight_snapshot_presence, zr.FLIGHT_SNAPSHOT_PRESENCE_SQL),
    "manufacturer_share_by_continent": (
        jobs.manufacturer_share_by_continent,
        zr.MANUFACTURER_SHARE_BY_CONTINENT_SQL,
    ),
    "new_routes_by_day": (jobs.new_routes_by_day, zr.NEW_ROUTES_BY_DAY_SQL),
    "hub_share_by_airline": (jobs.hub_share_by_airline, zr.HUB_SHARE_BY_AIRLINE_SQL),
    "top_airlines_per_continent": (jobs.top_airlines_per_continent, zr.TOP_AIRLINES_PER_CONTINENT_SQL),
    "top3_airlines_per_snapshot": (jobs.top3_airlines_per_snapshot, zr.TOP3_AIRLINES_PER_SNAPSHOT_SQL),
    "airline_flight_counts_by_snapshot": (
        jobs.airline_flight_counts_by_snapshot,
        zr.AIRLINE_FLIGHT_COUNTS_BY_SNAPSHOT_SQL,
    ),
    "airline_rank_movement": (jobs.airline_rank_movement, zr.AIRLINE_RANK_MOVEMENT_SQL),
    "rolling_24h_airline_activity": (jobs.rolling_24h_airline_activity, zr.ROLLING_24H_AIRLINE_ACTIVITY_SQL),
    "snapshot_flight_turnover": (jobs.snapshot_flight_turnover, zr.SNAPSHOT_FLIGHT_TURNOVER_SQL),
    "snapshot_quality_report": (jobs.snapshot_quality_report, zr.SNAPSHOT_QUALITY_REPORT_SQL),
    "sql_over_snapshots": (jobs.sql_over_snapshots, zr.SQL_OVER_SNAPSHOTS_SQL),
    "stored_distance_audit": (jobs.stored_distance_audit, zr.STORED_DISTANCE_AUDIT_SQL),
    "raw_zone_to_typed_table": (jobs.raw_zone_to_typed_table, zr.RAW_ZONE_TO_TYPED_TABLE_SQL),
    "csv_lossless_round_trip": (jobs.csv_lossless_round_trip, zr.CSV_LOSSLESS_ROUND_TRIP_SQL),
    "route_network_components": (jobs.route_network_components, net.ROUTE_NETWORK_COMPONENTS_SQL),
    "hub_hop_distance": (jobs.hub_hop_distance, net.HUB_HOP_DISTANCE_SQL),
    "feed_poll_summary": (jobs.feed_poll_summary, fr.FEED_POLL_SUMMARY_SQL),
    "feed_duplicate_report": (jobs.feed_duplicate_report, fr.FEED_DUPLICATE_REPORT_SQL),
    "feed_late_arrivals": (jobs.feed_late_arrivals, fr.FEED_LATE_ARRIVALS_SQL),
    "flight_track_distance": (jobs.flight_track_distance, fr.FLIGHT_TRACK_DISTANCE_SQL),
    "approx_top_routes": (jobs.approx_top_routes, fr.APPROX_TOP_ROUTES_SQL),
    "unknown_airport_codes": (jobs.unknown_airport_codes, fr.UNKNOWN_AIRPORT_CODES_SQL),
    "airports_missing_coordinates": (jobs.airports_missing_coordinates, fr.AIRPORTS_MISSING_COORDINATES_SQL),
    "route_distance_km": (jobs.route_distance_km, fr.ROUTE_DISTANCE_KM_SQL),
    "continent_from_timezone": (jobs.continent_from_timezone, fr.CONTINENT_FROM_TIMEZONE_SQL),
    "manufacturer_from_model": (jobs.manufacturer_from_model, fr.MANUFACTURER_FROM_MODEL_SQL),
    "details_refetch_changes": (jobs.details_refetch_changes, fr.DETAILS_REFETCH_CHANGES_SQL),
    "feed_details_asof": (jobs.feed_details_asof, fr.FEED_DETAILS_ASOF_SQL),
    "rejections_by_airline": (jobs.rejections_by_airline, ex.REJECTIONS_BY_AIRLINE_SQL),
    "airline_distance_summary": (jobs.airline_distance_summary, zr.AIRLINE_DISTANCE_SUMMARY_SQL),
    "airline_distance_by_snapshot": (jobs.airline_distance_by_snapshot, zr.AIRLINE_DISTANCE_BY_SNAPSHOT_SQL),
    "route_rejection_hotspots": (jobs.route_rejection_hotspots, ex.ROUTE_REJECTION_HOTSPOTS_SQL),
    "airline_feed_latency": (jobs.airline_feed_latency, fr.AIRLINE_FEED_LATENCY_SQL),
}


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("tables_dir", _dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, name, tables_dir):
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    expected, columns = duckdb_rows(tables_dir, sql)
    assert df.columns == columns
    assert multiset(rows_of(df)) == multiset(expected)
