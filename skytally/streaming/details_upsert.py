"""A current-details table: one row per flight id, upserted from a stream of fetches.

Layout under `root/current/`: a compacted `base/v=<batch>` version holding one
row per id, and one `delta/batch_id=<n>` folder per micro-batch holding that
batch's newest fetch per id. A micro-batch only writes its own delta (cost
grows with the batch, not with the table); every `compact_every` batches the
deltas are folded into a new base version.

The current view resolves only the ids present in deltas: base rows of other
ids pass through an anti-join, and for touched ids the fetch with the greatest
`fetched_at` wins (ties: smallest in column order, NULLs last), so an older
fetch arriving late never replaces a newer one. Writing a delta or a base
version overwrites a folder named by the batch id, and a base version counts
only once its write has committed, so a replayed batch ends as if run once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import fits_broadcast, latest_per_key
from skytally.schemas import FLIGHT_DETAILS
from skytally.sources import fs

DETAIL_COLUMNS = [f.name for f in FLIGHT_DETAILS.fields]
_VERSION_RE = re.compile(r"/v=(\d+)$")


class DetailsUpsert:
    def __init__(self, spark: SparkSession, landing: str, root: str, compact_every: int = 8):
        self.spark = spark
        self.landing = landing
        self.root = root.rstrip("/")
        self.base = f"{self.root}/current/base"
        self.delta = f"{self.root}/current/delta"
        self.checkpoint = f"{self.root}/checkpoints/details"
        self.compact_every = compact_every

    def _base_version(self, upto: int | None) -> int | None:
        """The newest committed base version at or before batch `upto`."""
        best = None
        for d in fs.glob_dirs(self.spark, f"{self.base}/v=*"):
            m = _VERSION_RE.search(d.rstrip("/"))
            if not m or not fs.exists(self.spark, f"{d.rstrip('/')}/_SUCCESS"):
                continue
            v = int(m.group(1))
            if (upto is None or v <= upto) and (best is None or v > best):
                best = v
        return best

    def current(self, upto: int | None = None) -> DataFrame:
        """The table as of batch `upto` (all batches when None)."""
        spark = self.spark
        v = self._base_version(upto)
        base = (
            spark.read.schema(FLIGHT_DETAILS).parquet(f"{self.base}/v={v}")
            if v is not None
            else spark.createDataFrame([], FLIGHT_DETAILS)
        )
        if not fs.exists(spark, self.delta):
            return base
        deltas = spark.read.parquet(self.delta)
        if v is not None:
            deltas = deltas.where(F.col("batch_id") > F.lit(v))
        if upto is not None:
            deltas = deltas.where(F.col("batch_id") <= F.lit(upto))
        deltas = deltas.select(*DETAIL_COLUMNS)
        ids = deltas.select("id").distinct()
        if fits_broadcast(ids):
            ids = F.broadcast(ids)
        untouched = base.join(ids, "id", "left_anti")
        touched = latest_per_key(deltas.unionByName(base.join(ids, "id", "left_semi")), ["id"], "fetched_at")
        return untouched.unionByName(touched.select(*DETAIL_COLUMNS))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        newest = latest_per_key(batch.select(*DETAIL_COLUMNS), ["id"], "fetched_at")
        newest.write.mode("overwrite").parquet(f"{self.delta}/batch_id={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto: int) -> None:
        """Folds every delta up to batch `upto` into base version `upto`."""
        merged = self.current(upto).checkpoint()
        merged.write.mode("overwrite").parquet(f"{self.base}/v={upto}")

    def run_available(self) -> None:
        q = (
            self.spark.readStream.schema(FLIGHT_DETAILS)
            .parquet(self.landing)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def result(self) -> DataFrame:
        return self.current()
