"""The production run: new feed files in, current indicators out.

A scheduler calls `run_available` every two hours (or `python -m skytally
refresh`). Each run takes the feed files that landed since the one before,
stores their accepted rows in the raw zone, quarantines the others, and brings
the indicators of every snapshot they belong to up to date, however late they
arrive. A run that was stopped resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import indicators as ind
from skytally.plans.pipeline import IndicatorStore, history, store_snapshots
from skytally.streaming.feed_ingest import KEY, FeedIngest
from skytally.streaming.merge import touched_rows


class ScheduledRefresh(FeedIngest):
    def __init__(self, spark: SparkSession, landing: str, details: DataFrame, airports: DataFrame, root: str):
        super().__init__(spark, landing, details, airports, root)
        self.store = IndicatorStore(f"{self.root}/transformed")

    def process(self, batch: DataFrame, batch_id: int) -> list[tuple]:
        keys = super().process(batch, batch_id)
        if keys:
            rows = touched_rows(super().result(), KEY, keys)
            # Accepted rows hold no missing-value text and one row per delivery, so they are sightings as they stand.
            store_snapshots(self.spark, ind.single_sightings(rows), self.store)
        return keys

    def indicators(self) -> DataFrame:
        """Every indicator row of every snapshot, in one layout."""
        return history(self.spark, self.store)
