"""File-system checks and deletes through Spark's Hadoop file system.

Paths may use any scheme Spark is configured for. Deleting is confined to
tables the library created itself in the same run (see `SnapshotTable.owned`).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def delete_tree(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.delete(p, True))


def glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the directories matching a glob pattern (empty if none)."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [str(st.getPath().toString()) for st in found if st.isDirectory()]
