"""Retention of snapshot-partitioned tables.

The inventory marks a snapshot expired when its date is on or before the
as-of date minus the retention in days. Deleting is a separate, explicit
call, and applies to the raw zone and the indicator tables alike.
"""

from __future__ import annotations

from datetime import date as Date
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.config import RETENTION_DAYS
from skytally.sources.zone import SnapshotTable


def inventory(zone: DataFrame, as_of: Date | None = None, days: int = RETENTION_DAYS) -> DataFrame:
    """One row per snapshot: rows stored and whether retention expires it.

    `as_of` defaults to the greatest date present.
    """
    per = zone.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("rows"))
    if as_of is None:
        # One row per snapshot, so this tiny window is cheap at any data size.
        ref = F.max("date").over(Window.partitionBy())
    else:
        ref = F.lit(as_of)
    return per.select(
        "date", "hour", "rows", (F.col("date") <= F.date_sub(ref, days)).alias("expired")
    )


def expired_keys(keys, as_of: Date | None = None, days: int = RETENTION_DAYS):
    """The snapshot keys (date, hour) that retention expires."""
    keys = list(keys)
    if not keys:
        return []
    ref = as_of or max(d for d, _ in keys)
    cutoff = ref - timedelta(days=days)
    return [k for k in keys if k[0] <= cutoff]


def purge(
    spark: SparkSession,
    tables: list[SnapshotTable],
    as_of: Date | None = None,
    days: int = RETENTION_DAYS,
    delete: bool = False,
) -> dict[str, list]:
    """Expired snapshot keys per table; their folders are deleted only with `delete`.

    `as_of` defaults to the greatest date in the first table (the raw zone),
    so indicator tables follow the raw zone's clock.
    """
    if not tables:
        return {}
    if as_of is None:
        first = tables[0].snapshots(spark)
        as_of = max(d for d, _ in first) if first else None
    out = {}
    for t in tables:
        keys = expired_keys(t.snapshots(spark), as_of, days)
        out[t.path] = t.drop_snapshots(spark, keys) if delete else keys
    return out
