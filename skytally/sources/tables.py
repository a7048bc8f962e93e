"""Reading the input tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.schemas import INPUT_SCHEMAS


def footer_session(spark: SparkSession) -> SparkSession:
    """A session of the same application that answers MIN, MAX and COUNT of whole Parquet tables from file footers.

    Spark pushes such aggregates down only through its newer Parquet source,
    so they get a session of their own; filtered tables are read as usual.
    """
    footers = spark.newSession()
    footers.conf.set("spark.sql.sources.useV1SourceList", "")
    footers.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return footers


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table under a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one input table as Parquet with its declared schema.

    The path may be a single file or a folder (including a Hive-partitioned one);
    columns are matched by name, so the schema fixes types, not file order.
    """
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))
