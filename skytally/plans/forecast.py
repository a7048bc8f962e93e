"""Forecast of each airline's distinct flights in the coming snapshots.

Two models, both averages over all stored snapshots (or the last `days` days), with
snapshots where an airline did not appear counting as zero:

- `level` (default): the airline's mean distinct flights per snapshot.
- `seasonal`: the mean over snapshots taken at the same hour of the day.

On held-out hours of the stored history (see `backtest`), the level model had
the lower absolute error at every scale tried: per-airline counts per
snapshot are small, and the hour-of-day split mostly adds noise.

Everything is aggregated on Spark: counts per (snapshot, airline), sums per
airline (and hour), divided by the number of snapshots in the window. Future
snapshots follow the poll cadence after the newest one and are attached as a
literal array, so no join multiplies airlines by horizons.
"""

from __future__ import annotations

from datetime import date as Date
from datetime import date as date_type
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.plans import raw_zone


def snapshot_counts(raw: DataFrame) -> DataFrame:
    """Distinct flights per (date, hour, airline_icao); sentinels as NULL, NULL codes dropped."""
    p = raw_zone.prepare(raw).where(F.col("airline_icao").isNotNull())
    return p.groupBy("date", "hour", "airline_icao").agg(F.count_distinct("id").alias("flights"))


def future_keys(newest: tuple[Date, int], horizon: int, cadence_hours: int) -> list[tuple[Date, int]]:
    start = datetime(newest[0].year, newest[0].month, newest[0].day, newest[1], tzinfo=timezone.utc)
    out = []
    for k in range(1, horizon + 1):
        t = start + timedelta(hours=cadence_hours * k)
        out.append((t.date(), t.hour))
    return out


def airline_traffic_forecast(
    raw: DataFrame, horizon: int = 6, cadence_hours: int = 2, days: int | None = None, model: str = "level"
) -> DataFrame:
    """Per airline and each of the next `horizon` snapshots: forecast distinct flights."""
    if model not in ("level", "seasonal"):
        raise ValueError("model must be 'level' or 'seasonal'")
    spark = raw.sparkSession
    newest = raw_zone.newest_key(raw)
    if newest is None:
        return spark.createDataFrame(
            [], "airline_icao string, date date, hour int, forecast_flights double, basis_snapshots bigint"
        )
    window = raw if days is None else raw.where(F.col("date") >= F.lit(newest[0] - timedelta(days=days - 1)))
    counts = snapshot_counts(window)
    future = F.array(*[F.struct(F.lit(d).alias("date"), F.lit(h).alias("hour")) for d, h in future_keys(newest, horizon, cadence_hours)])
    if model == "level":
        n = window.select("date", "hour").distinct().count()
        per_airline = counts.groupBy("airline_icao").agg((F.sum("flights") / F.lit(n)).alias("forecast_flights"))
        out = per_airline.select("airline_icao", F.explode(future).alias("k"), "forecast_flights", F.lit(n).alias("basis_snapshots"))
    else:
        # Snapshots present per hour of day in the window: at most 24 rows.
        per_hour = window.select("date", "hour").distinct().groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
        sums = counts.groupBy("airline_icao", "hour").agg(F.sum("flights").alias("total"))
        profile = sums.join(F.broadcast(per_hour), "hour").select(
            "airline_icao", "hour", (F.col("total") / F.col("n")).alias("forecast_flights"), F.col("n").alias("basis_snapshots")
        )
        out = profile.select("*", F.explode(future).alias("k")).where(F.col("k.hour") == F.col("hour")).drop("hour")
    return out.select(
        "airline_icao",
        F.col("k.date").alias("date"),
        F.col("k.hour").cast("int").alias("hour"),
        F.col("forecast_flights").cast("double"),
        F.col("basis_snapshots").cast("long"),
    )


def backtest(raw: DataFrame, hold_hours: int = 12, model: str = "level", **kwargs) -> float:
    """Mean absolute error of the forecast over the last `hold_hours` of history,
    forecasting from the snapshots before them (airlines absent count as zero)."""
    newest = raw_zone.newest_key(raw)
    if newest is None:
        return 0.0
    hours = F.unix_date("date").cast("long") * 24 + F.col("hour").cast("long")
    last = (newest[0] - date_type(1970, 1, 1)).days * 24 + newest[1]
    cut = last - hold_hours
    train = raw.where(hours <= F.lit(cut))
    actual = snapshot_counts(raw.where(hours > F.lit(cut)))
    horizon = max(1, hold_hours // kwargs.get("cadence_hours", 2))
    fc = airline_traffic_forecast(train, horizon=horizon, model=model, **kwargs)
    keys = ["airline_icao", "date", "hour"]
    both = actual.join(fc, keys, "full").na.fill(0, ["flights", "forecast_flights"])
    both = both.join(actual.select("date", "hour").distinct(), ["date", "hour"], "left_semi")
    err = both.agg(F.avg(F.abs(F.col("flights") - F.col("forecast_flights")))).first()[0]
    return float(err or 0.0)
