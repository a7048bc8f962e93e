"""Keeping one row per key: the newest version, ties broken deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skytally.operators.ranking import asc, desc, top_rows


def latest_per_key(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """One row per `key`: the greatest `version`; among equal versions the row
    smallest in column order, NULLs last.

    Planned as a partitioned window with a partial group limit, so the shuffle
    carries at most one row per key and task.
    """
    rest = [c for c in df.columns if c not in key and c != version]
    return top_rows(df, [desc(version), *[asc(c) for c in rest]], k=1, by=list(key))
