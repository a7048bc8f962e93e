"""Broadcasting a dimension side only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.config import BROADCAST_MAX_ROWS


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when `df` holds at most `max_rows` rows.

    The count reads at most `max_rows + 1` rows, so it stays cheap even when
    the side turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` with a broadcast hint if it passes `fits_broadcast`; otherwise `df`
    unchanged, left to Spark's shuffle joins and AQE's runtime choice."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
