"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skytally.sources import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` once as Parquet under `spark.checkpoint.dir` and reads it back.

    Later steps read the files, so a lost executor costs no recomputation and
    every reader sees the same rows.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
