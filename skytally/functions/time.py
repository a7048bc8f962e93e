"""Snapshot keys from timestamps, independent of the session time zone.

Spark renders dates and hours in the session time zone. Snapshot keys are UTC
by definition, so they are computed from epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """UTC hour (0-23) of a timestamp."""
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


snapshot_date = utc_date
snapshot_hour = utc_hour


def snapshot_time(date: Column, hour: Column) -> Column:
    """The instant of a snapshot: its date at its hour, 00 minutes, UTC."""
    seconds = F.unix_date(date).cast("long") * F.lit(86400) + hour.cast("long") * F.lit(3600)
    return F.timestamp_seconds(seconds)
