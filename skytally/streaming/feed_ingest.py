"""Streaming ingest of the flight feed into a snapshot-partitioned raw zone.

Each micro-batch keeps the first delivery of every `feed_seq` it carries and
drops those already seen in earlier batches, classifies the rest exactly as
the batch extract does (same joins to details and airports, same reasons),
quarantines rejected rows and rewrites the snapshots its accepted rows belong
to, however late they arrive.

State lives under `root`: the ledger of deliveries taken, `quarantine` and the
zone itself (both partitioned by snapshot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.config import RAW_COLUMNS
from skytally.plans import extract as ex
from skytally.schemas import ACCEPTED_FLIGHT, FLIGHT_FEED, REJECTED_FLIGHT
from skytally.sources import fs
from skytally.streaming.deliveries import DeliveryLedger
from skytally.streaming.merge import rewrite_partitions

KEY = ["date", "hour"]


class FeedIngest:
    def __init__(self, spark: SparkSession, landing: str, details: DataFrame, airports: DataFrame, root: str):
        self.spark = spark
        self.landing = landing
        self.details = details
        self.airports = airports
        self.root = root.rstrip("/")
        self.zone = f"{self.root}/raw/flight"
        self.ledger = DeliveryLedger(spark, f"{self.root}/state/seen")
        self.quarantine = f"{self.root}/quarantine/flight"
        self.checkpoint = f"{self.root}/checkpoints/feed"

    def process(self, batch: DataFrame, batch_id: int) -> list[tuple]:
        """Takes one batch; returns the snapshots that accepted rows went to."""
        spark = self.spark
        fresh = self.ledger.take(batch.select(*ex.FEED_COLUMNS), batch_id)
        # Only the batch's own flights need their newest details looked up.
        details = self.details.join(fresh.select("id").distinct(), "id", "left_semi")
        classified = ex.classify(fresh, details, self.airports).checkpoint()
        parts = ex.split(classified)
        (
            parts.rejected.withColumn("batch_id", F.lit(batch_id))
            .repartitionByRange(*KEY, "feed_seq")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*KEY, "batch_id")
            .parquet(self.quarantine)
        )
        return rewrite_partitions(
            spark,
            self.zone,
            parts.accepted.select("feed_seq", *RAW_COLUMNS, *KEY),
            KEY,
            lambda rows: rows.dropDuplicates(["feed_seq"]),
            cluster_by=("feed_seq",),
        )

    def run_available(self) -> None:
        """Processes every landed file not yet processed, then stops."""
        stream = self.spark.readStream.schema(FLIGHT_FEED).parquet(self.landing)
        q = (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def result(self) -> DataFrame:
        """Accepted rows stored so far, one per feed_seq; none before the first file."""
        if not fs.exists(self.spark, self.zone):
            return self.spark.createDataFrame([], ACCEPTED_FLIGHT)
        return self.spark.read.schema(ACCEPTED_FLIGHT).parquet(self.zone)

    def rejected(self) -> DataFrame:
        """Rejected rows so far, with their reason."""
        if not fs.exists(self.spark, self.quarantine):
            return self.spark.createDataFrame([], REJECTED_FLIGHT)
        return self.spark.read.schema(REJECTED_FLIGHT).parquet(self.quarantine)
