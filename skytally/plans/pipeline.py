"""Storing, backfilling and reading back the indicator tables.

Indicator tables live under one root folder, one `SnapshotTable` per name, in
the lossless CSV dialect with one file per snapshot. Storing a snapshot
replaces exactly that snapshot's folder, so an indicator that became empty
leaves an empty snapshot, never a stale one, and earlier snapshots stay.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.config import INDICATOR_NAMES, SNAPSHOT_KEY
from skytally.plans import indicators as ind
from skytally.plans import raw_zone
from skytally.plans.indicators import INDICATORS
from skytally.schemas import DISPLAY_SCHEMA, INDICATOR_SCHEMAS
from skytally.sources import fs, new_workspace
from skytally.sources.zone import LOSSLESS_CSV, CsvDialect, SnapshotTable

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("indicator", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)


class IndicatorStore:
    """The indicator tables under `root`, one folder per indicator name."""

    def __init__(self, root: str, names: Sequence[str] = INDICATOR_NAMES,
                 dialect: CsvDialect = LOSSLESS_CSV, owned: bool = False):
        self.root = root.rstrip("/")
        self.names = tuple(names)
        self.dialect = dialect
        self.owned = owned

    @classmethod
    def create(cls, spark: SparkSession, root: str, names: Sequence[str] = INDICATOR_NAMES) -> "IndicatorStore":
        """A store in a folder that must not exist yet, owned by this run."""
        if fs.exists(spark, root):
            raise FileExistsError(f"{root} already exists; pick a new folder for a new store")
        return cls(root, names, owned=True)

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(
            f"{self.root}/{name}", INDICATOR_SCHEMAS[name], "csv", self.dialect, owned=self.owned
        )


def materialize_snapshot(
    spark: SparkSession, raw: DataFrame, store: IndicatorStore, key
) -> DataFrame:
    """Computes every indicator on snapshot `key` of `raw` and stores each one.

    The snapshot is read once (literal filter, so pruned) and cached for the
    five plans; the five results are cached and counted together in one job,
    then each is written: rows replace the snapshot atomically at commit, an
    empty result clears it. Returns one row per indicator with the key and the
    number of rows stored under it.
    """
    snap = raw_zone.prepare(raw_zone.snapshot(raw, key)).persist()
    results = {}
    try:
        for name in store.names:
            table = store.table(name)
            r = INDICATORS[name](snap)
            results[name] = r.select(*[F.col(c) for c in table.columns]).persist()
        counted = None
        for name, r in results.items():
            c = r.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("indicator"), "n")
            counted = c if counted is None else counted.unionByName(c)
        counts = {row["indicator"]: int(row["n"]) for row in counted.collect()}
        rows = []
        for name, r in results.items():
            store.table(name).store_snapshot(r, key, counts[name])
            rows.append((name, key[0], int(key[1]), counts[name]))
    finally:
        for r in results.values():
            r.unpersist()
        snap.unpersist()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def backfill(spark: SparkSession, raw: DataFrame, store: IndicatorStore) -> DataFrame:
    """Stores every indicator for every snapshot of `raw`, which is read once.

    The rows are first reduced to sightings in the shared folder. Returns the
    rows stored per indicator and snapshot (one row each).
    """
    seen = ind.sightings(raw_zone.prepare(raw))
    path = new_workspace(spark, "sightings")
    seen.write.parquet(path)
    return store_snapshots(spark, spark.read.schema(seen.schema).parquet(path), store)


def store_snapshots(spark: SparkSession, seen: DataFrame, store: IndicatorStore) -> DataFrame:
    """Stores every indicator for every snapshot that `seen`, a table of sightings, holds.

    All snapshots are computed together and written in one job per indicator,
    one file per snapshot; snapshots whose indicator is empty get an empty
    folder, so a rerun leaves identical tables. Returns the rows stored per
    indicator and snapshot, counted on the results that were written.
    """
    by = list(SNAPSHOT_KEY)
    totals = ind.group_totals(seen).persist()
    report = []
    try:
        # Every sighting has an airline group, NULL or not, so the totals name every snapshot.
        keys = [(r["date"], r["hour"]) for r in totals.select(*by).distinct().orderBy(*by).collect()]
        for name, result in ind.indicators_of_totals(seen, totals).items():
            if name not in store.names:
                continue
            table = store.table(name)
            result = result.persist()
            try:
                counts = {(r["date"], r["hour"]): r["count"] for r in result.groupBy(*by).count().collect()}
                if counts:
                    table.write(result, one_file_per_snapshot=True)
            finally:
                result.unpersist()
            empty = spark.createDataFrame([], INDICATOR_SCHEMAS[name])
            for key in keys:
                if key not in counts:
                    table.replace_snapshot(empty, key)
                report.append((name, key[0], int(key[1]), int(counts.get(key, 0))))
    finally:
        totals.unpersist()
    return spark.createDataFrame(report, REPORT_SCHEMA)


def readback(spark: SparkSession, store: IndicatorStore, key=None) -> DataFrame:
    """Key and row count of every indicator's snapshot `key`, by default its newest stored one.

    A missing or unreadable table is logged and reported with NULL key and
    zero rows; the other tables are still read.
    """
    rows = []
    for name in store.names:
        try:
            table = store.table(name)
            found = key or table.newest_snapshot(spark)
            if found is None:
                rows.append((name, None, None, 0))
                continue
            # The hash makes Spark read every column; a mere count would pass over files it cannot read.
            n = table.read_snapshot(spark, found).agg(F.count("*"), F.max(F.xxhash64("*"))).first()[0]
            rows.append((name, found[0], int(found[1]), int(n)))
        except Exception as exc:  # one failing table must not stop the rest
            log.error("indicator %s could not be read back: %s", name, exc)
            rows.append((name, None, None, 0))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def display(spark: SparkSession, store: IndicatorStore, key=None) -> DataFrame:
    """Every row of each indicator's snapshot `key`, by default its newest, with the indicator's name.

    All indicators share one layout; columns that one lacks are NULL. A
    missing or unreadable table is logged and left out. An indicator has at
    most one row per continent, so the rows pass through the driver, which is
    how an unreadable file is noticed here and not by the reader.
    """
    rows = []
    for name in store.names:
        try:
            table = store.table(name)
            found = key or table.newest_snapshot(spark)
            if found is not None:
                rows += [{"indicator": name, **r.asDict()} for r in table.read_snapshot(spark, found).collect()]
        except Exception as exc:  # one failing table must not stop the rest
            log.error("indicator %s could not be read back: %s", name, exc)
    return spark.createDataFrame([tuple(r.get(f.name) for f in DISPLAY_SCHEMA) for r in rows], DISPLAY_SCHEMA)


def history(spark: SparkSession, store: IndicatorStore) -> DataFrame:
    """Every stored row of every indicator and snapshot, in the layout of `display`."""
    out = spark.createDataFrame([], DISPLAY_SCHEMA)
    for name in store.names:
        table = store.table(name)
        if fs.exists(spark, table.path):
            out = out.unionByName(table.read(spark).withColumn("indicator", F.lit(name)), allowMissingColumns=True)
    return out


def newest_stored(spark: SparkSession, store: IndicatorStore, name: str) -> DataFrame:
    """The data columns of an indicator's newest stored snapshot."""
    table = store.table(name)
    key = table.newest_snapshot(spark)
    if key is None:
        return spark.createDataFrame([], INDICATOR_SCHEMAS[name])
    return table.read_snapshot(spark, key).select(*table.columns)


# Expected results as SQL (DuckDB dialect) over the tables registered under their names:
# rows each indicator holds per snapshot of the whole raw zone (`rf`).
_INDICATOR_ROWS_SQL = """
WITH rf AS (
  SELECT nullif(origin_airport_continent, 'N/A') AS oc,
         nullif(destination_airport_continent, 'N/A') AS dc, date, hour
  FROM raw_flight
), keys AS (
  SELECT DISTINCT date, hour FROM rf
), regional AS (
  SELECT date, hour, count(DISTINCT oc) AS n FROM rf WHERE oc = dc GROUP BY 1, 2
), counts AS (
  SELECT 'airline_with_most_flights' AS indicator, date, hour, 1 AS rows FROM keys
  UNION ALL
  SELECT 'airline_with_most_active_regional_flights_by_continent', k.date, k.hour, coalesce(r.n, 0)
  FROM keys k LEFT JOIN regional r USING (date, hour)
  UNION ALL
  SELECT 'longest_flight', date, hour, 1 FROM keys
  UNION ALL
  SELECT 'average_flight_length_by_continent', k.date, k.hour, coalesce(r.n, 0)
  FROM keys k LEFT JOIN regional r USING (date, hour)
  UNION ALL
  SELECT 'aircraft_manufacturer_with_most_active_flights', date, hour, 1 FROM keys
)
"""

INDICATOR_BACKFILL_SQL = _INDICATOR_ROWS_SQL + """
SELECT indicator, date, hour, rows::BIGINT AS rows FROM counts
"""

MATERIALIZE_INDICATORS_SQL = _INDICATOR_ROWS_SQL + """
, newest AS (
  SELECT date, hour FROM keys ORDER BY date DESC, hour DESC LIMIT 1
)
SELECT indicator, date, hour, rows::BIGINT AS rows FROM counts JOIN newest USING (date, hour)
"""

INDICATOR_READBACK_SQL = MATERIALIZE_INDICATORS_SQL

# Rows of all five indicators for every snapshot of `rf` (raw rows with sentinels as NULL).
INDICATOR_ROWS_SQL = """
, shown AS (
  SELECT 'airline_with_most_flights' AS indicator, * FROM (
    SELECT date, hour, airline_icao, airline_name, count(DISTINCT id)::BIGINT AS flights_number
    FROM rf GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY date, hour ORDER BY flights_number DESC,
            airline_icao ASC NULLS LAST, airline_name ASC NULLS LAST) = 1)
  UNION ALL BY NAME
  SELECT 'airline_with_most_active_regional_flights_by_continent' AS indicator, * FROM (
    SELECT date, hour, origin_airport_continent AS continent, airline_icao, airline_name,
           count(DISTINCT id)::BIGINT AS flights_number
    FROM rf WHERE origin_airport_continent = destination_airport_continent GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (PARTITION BY date, hour, continent ORDER BY flights_number DESC,
            airline_icao ASC NULLS LAST, airline_name ASC NULLS LAST) = 1)
  UNION ALL BY NAME
  SELECT 'longest_flight' AS indicator, * FROM (
    SELECT date, hour, id, aircraft_model, airline_name, origin_airport_name, destination_airport_name,
           TRY_CAST(distance_origine_destination_airports_km AS DOUBLE) AS distance_origine_destination_airports_km
    FROM rf
    QUALIFY row_number() OVER (PARTITION BY date, hour ORDER BY
            TRY_CAST(rf.distance_origine_destination_airports_km AS DOUBLE) DESC NULLS LAST,
            id ASC NULLS LAST, aircraft_model ASC NULLS LAST, airline_name ASC NULLS LAST,
            origin_airport_name ASC NULLS LAST, destination_airport_name ASC NULLS LAST) = 1)
  UNION ALL BY NAME
  SELECT 'average_flight_length_by_continent' AS indicator, date, hour, continent,
         CASE WHEN count(h) > 0 THEN floor((2 * sum(h) + count(h)) / (2 * count(h))) / 100.0 END::DOUBLE
           AS average_flight_length_km
  FROM (SELECT date, hour, origin_airport_continent AS continent,
               round(TRY_CAST(distance_origine_destination_airports_km AS DOUBLE) * 100)::BIGINT AS h
        FROM rf WHERE origin_airport_continent = destination_airport_continent)
  GROUP BY date, hour, continent
  UNION ALL BY NAME
  SELECT 'aircraft_manufacturer_with_most_active_flights' AS indicator, * FROM (
    SELECT date, hour, split_part(aircraft_model, ' ', 1) AS aircraft_manufacturer,
           count(DISTINCT id)::BIGINT AS flights_number
    FROM rf GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY date, hour ORDER BY flights_number DESC,
            aircraft_manufacturer ASC NULLS LAST) = 1)
)
SELECT indicator, date, hour, continent, airline_icao, airline_name, aircraft_manufacturer, flights_number,
       average_flight_length_km, id, aircraft_model, origin_airport_name, destination_airport_name,
       distance_origine_destination_airports_km
FROM shown
"""

INDICATOR_DISPLAY_SQL = ind.NEWEST_RAW_SQL + ", rf AS (SELECT * FROM snap)" + INDICATOR_ROWS_SQL

RAW_RETENTION_PURGE_SQL = """
SELECT date, hour, count(*)::BIGINT AS rows,
       date <= (SELECT max(date) FROM raw_flight) - INTERVAL 3 DAY AS expired
FROM raw_flight GROUP BY date, hour
"""
