"""Relational building blocks composed from DataFrame operations."""

from skytally.operators.ranking import Order, asc, desc, top_rows
from skytally.operators.dedup import latest_per_key
from skytally.operators.broadcast import broadcast_if_small, fits_broadcast

__all__ = [
    "Order",
    "asc",
    "broadcast_if_small",
    "fits_broadcast",
    "desc",
    "latest_per_key",
    "top_rows",
]
