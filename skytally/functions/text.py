"""Text rules of the flight data: sentinels, continents, manufacturers, numbers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.config import SENTINEL

# A decimal number as the raw zone writes it: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def sentinel_to_null(c: Column) -> Column:
    """NULL when the cell is exactly the sentinel text (case-sensitive)."""
    return F.nullif(c, F.lit(SENTINEL))


def null_sentinels(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turns every string cell equal to the sentinel into NULL, keeping column order."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = set(columns)
    return df.select(
        *[sentinel_to_null(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def is_decimal_text(c: Column) -> Column:
    """True when the text reads as a plain decimal number."""
    return c.rlike(DECIMAL_PATTERN)


def to_distance(c: Column) -> Column:
    """Reads distance text as a double; sentinel, NULL and non-numbers give NULL."""
    return F.when(is_decimal_text(c), c.cast("double"))


def continent_from_timezone(tz: Column) -> Column:
    """Text before the first '/', or the whole text without one ('N/A' gives 'N')."""
    return F.substring_index(tz, "/", 1)


def manufacturer_from_model(model: Column) -> Column:
    """Text before the first space; empty for a leading space; NULL stays NULL."""
    return F.substring_index(model, " ", 1)
