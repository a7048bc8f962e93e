"""Watching the pipeline and the network: gaps in the raw zone, changed indicators, quiet airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.config import INDICATOR_NAMES, SENTINEL, SNAPSHOT_KEY
from skytally.functions import snapshot_date, snapshot_hour
from skytally.plans import indicators as ind
from skytally.plans.extract import CLASSIFIED_SQL
from skytally.plans.feed_reports import first_delivery
from skytally.plans.flight_tables import FIRST_DELIVERIES_SQL
from skytally.plans.pipeline import INDICATOR_ROWS_SQL

_KEY = list(SNAPSHOT_KEY)


def snapshot_completeness(classified: DataFrame, zone: DataFrame) -> DataFrame:
    """Per snapshot of the feed: its rows, how many the extract accepts, and how many of those `zone` lacks."""
    due = classified.groupBy(*_KEY).agg(F.count("*").alias("feed_rows"), F.count_if(F.col("reason").isNull()).alias("accepted_rows"))
    stored = zone.groupBy(*_KEY).agg(F.count("*").alias("stored_rows"))
    found = F.coalesce("stored_rows", F.lit(0))
    return due.join(stored, _KEY, "left").select(
        *_KEY, "feed_rows", "accepted_rows", found.alias("stored_rows"), (F.col("accepted_rows") - found).alias("missing_rows")
    )


def indicator_restatements(accepted: DataFrame, published_after_hours: int = 2) -> DataFrame:
    """Per snapshot and indicator: accepted rows that came after its publication, and whether they changed it.

    `accepted` holds accepted feed rows with `received_at`. A snapshot is
    published `published_after_hours` after the start of its hour.
    """
    published_at = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400 + (F.col("hour") + published_after_hours) * 3600)
    accepted = accepted.withColumn("is_late", F.col("received_at") >= published_at)

    def computed(rows: DataFrame) -> dict[str, DataFrame]:
        """Each indicator's rows of a snapshot as one sorted list; there are few, at most one a continent."""
        seen = ind.single_sightings(rows)
        # Four indicators read the totals, which are few, so they are stored once.
        results = ind.indicators_of_totals(seen, ind.group_totals(seen).checkpoint())
        return {
            name: r.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct(*(c for c in r.columns if c not in _KEY)))).alias("rows"))
            for name, r in results.items()
        }

    final, published = computed(accepted), computed(accepted.where("not is_late"))
    late = accepted.groupBy(*_KEY).agg(F.count_if("is_late").alias("late_rows"))
    out = None
    for name in INDICATOR_NAMES:
        before = published[name].withColumnRenamed("rows", "rows_before")
        both = late.join(final[name], _KEY, "left").join(before, _KEY, "left")
        part = both.select(F.lit(name).alias("indicator"), *_KEY, "late_rows", (~F.col("rows").eqNullSafe(F.col("rows_before"))).alias("changed"))
        out = part if out is None else out.unionByName(part)
    return out


def airport_disruption_alerts(feed: DataFrame, least_snapshots: int = 3, least_usual: int = 10) -> DataFrame:
    """Snapshots in which an airport has at most half of the flights usual at that hour of the day.

    `usual_flights` is the median over all earlier snapshots of the hour, in
    which an airport that is not named has no flights. Only airports that reach
    `least_usual` at some time of that hour can raise an alert, so only those
    are filled up with empty snapshots.
    """
    rows = first_delivery(feed).select(snapshot_date(F.col("polled_at")).alias("date"), snapshot_hour(F.col("polled_at")).alias("hour"), "id", "origin_airport_iata", "destination_airport_iata")
    named = rows.select(*_KEY, "id", F.explode(F.array_distinct(F.array("origin_airport_iata", "destination_airport_iata"))).alias("airport_iata"))
    counts = named.where(~F.col("airport_iata").isin("", SENTINEL)).groupBy(*_KEY, "airport_iata").agg(F.count_distinct("id").alias("flights"))
    busy = counts.groupBy("hour", "airport_iata").agg(F.max("flights").alias("most")).where(F.col("most") >= least_usual).drop("most")
    every = rows.select(*_KEY).distinct().join(busy, "hour")
    filled = every.join(counts, [*_KEY, "airport_iata"], "left").fillna(0, "flights")
    earlier = Window.partitionBy("airport_iata", "hour").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    past = filled.withColumn("past", F.sort_array(F.collect_list("flights").over(earlier))).where(F.size("past") >= least_snapshots)
    n = F.size("past")
    usual = (F.get("past", F.floor((n - 1) / 2).cast("int")) + F.get("past", F.floor(n / 2).cast("int"))) / 2
    alerts = past.withColumn("usual_flights", usual).where((F.col("usual_flights") >= least_usual) & (2 * F.col("flights") <= F.col("usual_flights")))
    return alerts.select(*_KEY, "airport_iata", "flights", "usual_flights")


# Expected results as SQL (DuckDB dialect) over the tables registered under their names.
# The accepted feed rows, each in its first delivery.
ACCEPTED_DELIVERIES_SQL = CLASSIFIED_SQL.replace(
    "FROM flight_feed f\n", "FROM (SELECT * FROM flight_feed QUALIFY row_number() OVER (PARTITION BY feed_seq ORDER BY received_at) = 1) f\n"
)

SNAPSHOT_COMPLETENESS_SQL = ACCEPTED_DELIVERIES_SQL + """
, first AS (SELECT feed_seq, min(received_at) AS received_at FROM flight_feed GROUP BY feed_seq)
SELECT date, hour, count(*)::BIGINT AS feed_rows, count(*) FILTER (reason IS NULL)::BIGINT AS accepted_rows,
       count(*) FILTER (reason IS NULL AND received_at <= as_of)::BIGINT AS stored_rows,
       count(*) FILTER (reason IS NULL AND received_at > as_of)::BIGINT AS missing_rows
FROM c JOIN first USING (feed_seq), (SELECT max(polled_at) AS as_of FROM flight_feed) GROUP BY date, hour
"""

_LISTED_SQL = "SELECT indicator, date, hour, list(r::VARCHAR ORDER BY r::VARCHAR) AS rows FROM ({}) r GROUP BY 1, 2, 3"
INDICATOR_RESTATEMENTS_SQL = (
    ACCEPTED_DELIVERIES_SQL
    + """
, first AS (SELECT feed_seq, min(received_at) AS received_at FROM flight_feed GROUP BY feed_seq)
, timed AS (SELECT a.*, received_at >= (date::TIMESTAMP + to_hours(hour + 2)) AS is_late FROM accepted a JOIN first USING (feed_seq))
, final AS (""" + _LISTED_SQL.format("WITH rf AS (SELECT * FROM timed)" + INDICATOR_ROWS_SQL) + """)
, published AS (""" + _LISTED_SQL.format("WITH rf AS (SELECT * FROM timed WHERE NOT is_late)" + INDICATOR_ROWS_SQL) + """)
, late AS (SELECT date, hour, count(*) FILTER (is_late)::BIGINT AS late_rows FROM timed GROUP BY 1, 2)
SELECT indicator, date, hour, late_rows, f.rows IS DISTINCT FROM p.rows AS changed
FROM late CROSS JOIN (SELECT unnest([""" + ", ".join(f"'{name}'" for name in INDICATOR_NAMES) + """]) AS indicator)
LEFT JOIN final f USING (indicator, date, hour) LEFT JOIN published p USING (indicator, date, hour)
"""
)

AIRPORT_DISRUPTION_ALERTS_SQL = FIRST_DELIVERIES_SQL + """
, s AS (SELECT polled_at::DATE AS date, hour(polled_at)::INT AS hour, * FROM f)
, named AS (
  SELECT date, hour, id, origin_airport_iata AS code FROM s UNION ALL SELECT date, hour, id, destination_airport_iata FROM s
), codes AS (SELECT DISTINCT code FROM named WHERE code NOT IN ('', 'N/A'))
, filled AS (
  SELECT k.date, k.hour, code, count(DISTINCT id)::BIGINT AS flights
  FROM (SELECT DISTINCT date, hour FROM s) k CROSS JOIN codes LEFT JOIN named n USING (date, hour, code) GROUP BY 1, 2, 3
), usual AS (
  SELECT *, median(flights) OVER w AS usual_flights, count(*) OVER w AS n FROM filled
  WINDOW w AS (PARTITION BY code, hour ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT date, hour, code AS airport_iata, flights, usual_flights FROM usual
WHERE n >= 3 AND usual_flights >= 10 AND flights <= usual_flights / 2
"""
