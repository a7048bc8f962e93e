"""Keeping every snapshot's indicators current as raw-zone files arrive.

The raw zone is read as a stream of files. Each micro-batch is reduced to its
sightings (the distinct rows in the columns that indicators use, with their
number), which are stored by snapshot. A snapshot's indicators come from all
its stored sightings, so a late file adds its own to them and the zone's files
are never read again. A batch that is replayed after a failure replaces the
sightings it had stored, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.config import SNAPSHOT_KEY
from skytally.plans import indicators as ind
from skytally.plans import raw_zone
from skytally.plans.pipeline import IndicatorStore, store_snapshots
from skytally.schemas import INDICATOR_SCHEMAS, with_snapshot
from skytally.sources import fs
from skytally.sources.zone import SnapshotTable
from skytally.streaming.merge import touched_rows

KEY = list(SNAPSHOT_KEY)


class IndicatorRefresh:
    def __init__(self, spark: SparkSession, zone: SnapshotTable, root: str):
        self.spark = spark
        self.zone = zone
        self.root = root.rstrip("/")
        self.store = IndicatorStore(f"{self.root}/transformed")
        self.sightings = f"{self.root}/state/sightings"
        self.checkpoint = f"{self.root}/checkpoints/indicators"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        seen = ind.sightings(raw_zone.prepare(batch)).withColumn("batch_id", F.lit(batch_id))
        # One task a snapshot writes its file; several snapshots can share a task.
        (
            seen.repartition(*KEY)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*KEY, "batch_id")
            .parquet(self.sightings)
        )
        stored = self.spark.read.schema(seen.schema).parquet(self.sightings)
        keys = [(r["date"], r["hour"]) for r in stored.where(F.col("batch_id") == batch_id).select(*KEY).distinct().collect()]
        if keys:
            store_snapshots(self.spark, ind.merged_sightings(touched_rows(stored, KEY, keys)), self.store)

    def run_available(self) -> None:
        """Processes every zone file not yet processed, then stops."""
        q = (
            self.zone.stream(self.spark)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def result(self, name: str = "airline_with_most_flights") -> DataFrame:
        """One indicator's rows for every snapshot refreshed so far; none before the first file."""
        table = self.store.table(name)
        if not fs.exists(self.spark, table.path):
            return self.spark.createDataFrame([], with_snapshot(INDICATOR_SCHEMAS[name])).select(*KEY, *table.columns)
        return table.read(self.spark).select(*KEY, *table.columns)
