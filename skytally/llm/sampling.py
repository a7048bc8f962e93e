"""Choosing a share of rows by the hash of a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def within_share(hashed: Column, share: float) -> Column:
    """Whether a 64-bit hash lies in the lowest `share` (0 to 1) of all hashes; exact for shares however small."""
    limit = int(share * 2**64) - 2**63
    return hashed.isNotNull() if limit >= 2**63 else hashed < F.lit(limit)
