"""The raw zone as the indicator jobs see it.

`prepare` turns sentinel text into NULL; `typed` also reads the distance as a
number. `newest_key` finds the greatest (date, hour) pair and `snapshot` keeps
one snapshot through a literal filter, which the scan uses to prune folders
(or Parquet row groups) instead of ranking every row.
"""

from __future__ import annotations

from datetime import date as Date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.config import DISTANCE, RAW_COLUMNS
from skytally.functions import null_sentinels, to_distance

SnapshotKey = tuple[Date, int]


def prepare(raw: DataFrame) -> DataFrame:
    """Raw rows with every cell exactly 'N/A' turned into NULL; distance stays text."""
    return null_sentinels(raw, RAW_COLUMNS)


def typed(raw: DataFrame) -> DataFrame:
    """Raw rows with sentinels as NULL and the distance read as a double."""
    p = prepare(raw)
    return p.withColumn(DISTANCE, to_distance(F.col(DISTANCE)))


def newest_key(raw: DataFrame) -> SnapshotKey | None:
    """The greatest (date, hour) pair, date first, among the rows of `raw`.

    The greatest date comes first, then the greatest hour among its rows, so
    the hour's filter prunes all other days. On a table read through
    `footer_session` file footers give the date without reading any row; on a
    filtered one both steps read the key columns. For a whole stored zone,
    `SnapshotTable.newest_snapshot` answers from the folder names.
    """
    day = raw.select(F.max("date")).first()[0]
    hour = None if day is None else raw.where(F.col("date") == F.lit(day)).select(F.max("hour")).first()[0]
    if day is not None and hour is None:  # that day's rows carry no hour
        return newest_key(raw.where("hour is not null"))
    return None if day is None else (day, hour)


def snapshot(raw: DataFrame, key: SnapshotKey | None) -> DataFrame:
    """Rows of one snapshot by literal filter; no rows when `key` is None."""
    if key is None:
        return raw.where(F.lit(False))
    d, h = key
    return raw.where((F.col("date") == F.lit(d)) & (F.col("hour") == F.lit(int(h))))


def newest(raw: DataFrame) -> DataFrame:
    """All rows of the newest snapshot, repeats kept."""
    return snapshot(raw, newest_key(raw))
