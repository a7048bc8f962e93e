"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in `links` (a, b): root is the smallest node it is connected to.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Links
    never outnumber the input by more than a constant and end as stars.
    """
    edges = stored(_down(links), "components")
    before = _fingerprint(edges)
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _down(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = stored(_down(small.unionByName(low.select("a", F.col("m").alias("b")))), "components")
        now = _fingerprint(after)
        if now == before:
            break
        edges, before = after, now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _down(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and hash sum of the links, to see whether a step changed them."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
