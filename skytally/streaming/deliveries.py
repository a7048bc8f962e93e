"""Which deliveries of the feed are first ones, across all batches of a stream.

Every `feed_seq` taken is written to a ledger, partitioned by feed_seq range
and batch. A batch reads only the ranges it carries, wherever a replay's poll
time falls, and a batch that is replayed after a failure ignores its own
entries, so it takes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans.feed_reports import first_delivery
from skytally.sources import fs

SEQ_RANGE = 1_000_000


class DeliveryLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of `batch` that no earlier batch delivered, one per feed_seq; they are now taken."""
        fresh = first_delivery(batch).withColumn("seq_range", F.floor(F.col("feed_seq") / F.lit(SEQ_RANGE))).checkpoint()
        ranges = [r["seq_range"] for r in fresh.select("seq_range").distinct().collect()]
        if ranges and fs.exists(self.spark, self.path):
            earlier = (
                self.spark.read.parquet(self.path)
                .where(F.col("seq_range").isin(ranges) & (F.col("batch_id") < F.lit(batch_id)))
                .select("feed_seq")
            )
            fresh = fresh.join(earlier, "feed_seq", "left_anti").checkpoint()
        if ranges:
            (
                fresh.select("feed_seq", "seq_range", F.lit(batch_id).alias("batch_id"))
                # One task per range, which bounds its rows: a range gets one file a batch, not one from every task.
                .repartition("seq_range")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("seq_range", "batch_id")
                .parquet(self.path)
            )
        return fresh.drop("seq_range")
