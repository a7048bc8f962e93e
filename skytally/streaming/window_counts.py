"""Distinct flights per airline in two-hour event-time windows, from the feed stream.

Windows start at even UTC hours and take rows by `polled_at`. Only a row's
first delivery counts; replays are dropped, whatever they hold. A delivery
that arrives (`received_at`) later than `lateness_hours` after its window's end
goes to a quarantine instead, so a window is final once that time has passed.
Each batch stores the flights it adds by window; replacing its own rows when it
is replayed, it never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.config import SENTINEL
from skytally.schemas import FLIGHT_FEED, WINDOW_FLIGHTS
from skytally.sources import fs
from skytally.streaming.deliveries import DeliveryLedger

_WINDOW_SECONDS = 2 * 3600


def _windowed(feed: DataFrame) -> DataFrame:
    start = F.floor(F.unix_seconds("polled_at") / F.lit(_WINDOW_SECONDS)) * F.lit(_WINDOW_SECONDS)
    return feed.withColumn("window_start", F.timestamp_seconds(start)).withColumn(
        "window_end", F.timestamp_seconds(start + F.lit(_WINDOW_SECONDS))
    )


class AirlineWindowCounts:
    def __init__(self, spark: SparkSession, landing: str, root: str, lateness_hours: int = 6):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")
        self.flights = f"{self.root}/state/flights"
        self.too_late = f"{self.root}/quarantine/too_late"
        self.ledger = DeliveryLedger(spark, f"{self.root}/state/seen")
        self.lateness_hours = lateness_hours

    def _store(self, rows: DataFrame, path: str, *partitions: str) -> None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partitions)
            .parquet(path)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fresh = _windowed(self.ledger.take(batch, batch_id)).withColumn("batch_id", F.lit(batch_id))
        on_time = F.col("received_at") <= F.col("window_end") + F.expr(f"INTERVAL {self.lateness_hours} HOURS")
        usable = F.col("airline_icao").isNotNull() & ~F.col("airline_icao").isin("", SENTINEL)
        counted = fresh.where(on_time & usable).select(
            "window_start", "window_end", "airline_icao", "id", F.unix_seconds("window_start").alias("window_key"), "batch_id"
        )
        self._store(counted.distinct(), self.flights, "window_key", "batch_id")
        self._store(fresh.where(~on_time), self.too_late, "batch_id")

    def run_available(self) -> None:
        """Processes every landed file not yet processed, then stops."""
        stream = self.spark.readStream.schema(FLIGHT_FEED).parquet(self.landing)
        q = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoints/counts")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def result(self) -> DataFrame:
        """Flights per window and airline so far; none before the first file."""
        if not fs.exists(self.spark, self.flights):
            stored = self.spark.createDataFrame([], WINDOW_FLIGHTS)
        else:
            stored = self.spark.read.schema(WINDOW_FLIGHTS).parquet(self.flights)
        return stored.groupBy("window_start", "window_end", "airline_icao").agg(F.count_distinct("id").alias("flights"))
