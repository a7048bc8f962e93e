"""Rewriting only the partitions a micro-batch touches.

Structured Streaming's file sink only appends. Tables whose partitions must
be recomputed when late rows arrive (a snapshot of the raw zone, the counts of
an event-time window) are kept as Parquet folders partitioned by that key, and
each micro-batch rewrites just the partitions it touches:

1. read the stored rows of those partitions (a literal filter, so pruned),
2. combine them with the batch and keep what the table should hold,
3. checkpoint the result to the shared folder, so the write below no longer
   reads the files it replaces,
4. replace those partitions with a dynamic overwrite, committed atomically.

Replaying a batch after a failure repeats the same steps on the same inputs,
so the table ends as if the batch ran once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.sources import fs


def touched_rows(stored: DataFrame, part_cols: Sequence[str], keys: list[tuple]) -> DataFrame:
    """The rows of `stored` in the partitions `keys`.

    The literal list on the first key column prunes folders; a semi-join keeps
    the exact keys, so the plan stays small for any number of them.
    """
    first = F.col(part_cols[0]).isin(sorted({k[0] for k in keys if k[0] is not None}))
    if any(k[0] is None for k in keys):
        first |= F.col(part_cols[0]).isNull()
    schema = StructType([stored.schema[c] for c in part_cols])
    wanted = stored.sparkSession.createDataFrame(keys, schema)
    same = reduce(and_, (stored[c].eqNullSafe(wanted[c]) for c in part_cols))
    return stored.where(first).join(wanted, same, "left_semi")


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    part_cols: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    cluster_by: Sequence[str] = (),
) -> list[tuple]:
    """Replaces the partitions of `path` that `batch` touches with
    `combine(stored rows of those partitions ∪ batch)`.

    The touched partition keys are collected to the driver; there is one per
    partition value in the batch (snapshots, windows or hash buckets), never
    one per row. Returns them.

    With `cluster_by`, rows are range-partitioned on the partition columns and
    these before they are written. The number of files is then close to that of
    tasks plus partitions instead of their product.
    """
    keys = [tuple(r) for r in batch.select(*part_cols).distinct().collect()]
    if not keys:
        return []
    rows = batch
    if fs.exists(spark, path):
        stored = touched_rows(spark.read.schema(batch.schema).parquet(path), part_cols, keys)
        rows = stored.unionByName(batch)
    merged = combine(rows).checkpoint()
    if cluster_by:
        merged = merged.repartitionByRange(*part_cols, *cluster_by)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*part_cols)
        .parquet(path)
    )
    return keys
