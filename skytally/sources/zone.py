"""Snapshot-partitioned tables: the raw zone and the indicator tables.

A `SnapshotTable` is a folder of files laid out as `date=YYYY-MM-DD/hour=HH/`.
Writes replace only the snapshots they carry (dynamic partition overwrite), so
history survives; a snapshot that must become empty is replaced through its
own folder, which leaves it empty rather than stale. Reads use an explicit
schema and recover `date` and `hour` from the folder names.

Two CSV dialects are offered. `LEGACY_CSV` is the plain pipe-separated
dialect with Spark's defaults: it trims spaces, reads empty text as NULL and
splits values holding a line break. `LOSSLESS_CSV` keeps every value: empty text is
quoted, spaces are kept and line breaks are written as escapes, so every line
is one row and a large file is read by several tasks. Parquet is offered for
typed tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date as Date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally.sources import fs

_PARTITION_RE = re.compile(r"/date=(\d{4}-\d{2}-\d{2})/hour=(\d{1,2})(?:/|$)")


@dataclass(frozen=True)
class CsvDialect:
    """Options of one CSV dialect, split into those for writing and reading."""

    write_options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)
    # Codes for characters that must not stand in a value, written in this order and read back in reverse.
    # Each code is a backslash and a letter, and the backslash has a code itself, so no two can be mistaken.
    escapes: tuple[tuple[str, str], ...] = ()

    def encode(self, text: Column) -> Column:
        for character, code in self.escapes:
            text = F.replace(text, F.lit(character), F.lit(code))
        return text

    def decode(self, text: Column) -> Column:
        for character, code in reversed(self.escapes):
            text = F.replace(text, F.lit(code), F.lit(character))
        return text


_COMMON = {"sep": "|", "header": "true", "encoding": "UTF-8"}

# Reads check each file's header against the explicit schema, so a file with
# another column order fails instead of binding values to the wrong names.
_CHECKED = {"enforceSchema": "false"}

LEGACY_CSV = CsvDialect(write_options=dict(_COMMON), read_options={**_COMMON, **_CHECKED})

LOSSLESS_CSV = CsvDialect(
    write_options={
        **_COMMON,
        "quote": '"',
        "escape": '"',
        "nullValue": "\\N",
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_COMMON,
        **_CHECKED,
        "quote": '"',
        "escape": '"',
        "nullValue": "\\N",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
    escapes=(("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")),
)


def _hour_text(c):
    return F.lpad(c.cast("string"), 2, "0")


@dataclass
class SnapshotTable:
    """A table partitioned by snapshot (`date`, `hour`) at `path`.

    `schema` lists the data columns (without date and hour). `fmt` is "csv" or
    "parquet"; CSV tables store every column as text in schema order.
    """

    path: str
    schema: T.StructType
    fmt: str = "csv"
    dialect: CsvDialect = LOSSLESS_CSV
    written: set = field(default_factory=set)
    owned: bool = False
    # Upper bound on rows per written file, so that no task writes one huge file.
    max_records_per_file: int = 20_000_000

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv",
               dialect: CsvDialect = LOSSLESS_CSV) -> "SnapshotTable":
        """A new table at a path that must not exist yet.

        The table is marked as owned by this run, which is what allows
        `drop_snapshots` to delete its folders later in the same run.
        """
        if fs.exists(spark, path):
            raise FileExistsError(f"{path} already exists; pick a new folder for a new table")
        return cls(path, schema, fmt, dialect, owned=True)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def full_schema(self) -> T.StructType:
        return T.StructType(
            list(self.schema.fields)
            + [T.StructField("date", T.DateType(), True), T.StructField("hour", T.IntegerType(), True)]
        )

    def _stored_columns(self, df: DataFrame) -> list:
        if self.fmt == "csv":
            return [self.dialect.encode(F.col(c).cast("string")).alias(c) for c in self.columns]
        return [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]

    def _writer(self, df: DataFrame):
        w = df.write.option("maxRecordsPerFile", self.max_records_per_file)
        if self.fmt == "csv":
            return w.format("csv").options(**self.dialect.write_options)
        return w.format(self.fmt)

    def write(self, df: DataFrame, one_file_per_snapshot: bool = False,
              cluster_by: tuple[str, ...] | None = None, replace: str = "snapshots") -> None:
        """Writes `df` (data columns plus date and hour), replacing only its snapshots.

        Columns are selected by name. With `one_file_per_snapshot`, each snapshot
        is gathered into one task, which suits small result tables. With
        `cluster_by`, rows are range-partitioned on (date, hour, *cluster_by):
        small snapshots share a task and a large snapshot is split over several,
        so the file count stays near the task count plus the snapshot count
        instead of their product. Otherwise `df` keeps its own partitioning.

        `replace="table"` replaces the whole table instead, as a plain
        overwrite does, dropping every snapshot `df` does not carry.
        """
        if replace not in ("snapshots", "table"):
            raise ValueError("replace must be 'snapshots' or 'table'")
        out = df.select(
            *self._stored_columns(df),
            F.col("date").cast("date").alias("date"),
            _hour_text(F.col("hour")).alias("hour"),
        )
        if one_file_per_snapshot:
            # A number of its own: without one, adaptive execution merges the small partitions into one task.
            out = out.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "date", "hour")
        elif cluster_by is not None:
            out = out.repartitionByRange("date", "hour", *cluster_by)
        mode = "dynamic" if replace == "snapshots" else "static"
        (
            self._writer(out)
            .mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy("date", "hour")
            .save(self.path)
        )

    def append(self, df: DataFrame) -> None:
        """Adds the rows of `df` as new files in their snapshots' folders.

        This is how late files land in a zone that a stream reads: existing
        files stay, so a file source sees only the new ones.
        """
        out = df.select(
            *self._stored_columns(df),
            F.col("date").cast("date").alias("date"),
            _hour_text(F.col("hour")).alias("hour"),
        )
        self._writer(out).mode("append").partitionBy("date", "hour").save(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The table's files as a stream; each new file is read once, with date
        and hour from its folder names."""
        return self._load(spark.readStream)

    def snapshot_path(self, key: tuple[Date, int]) -> str:
        d, h = key
        return f"{self.path.rstrip('/')}/date={d.isoformat()}/hour={int(h):02d}"

    def replace_snapshot(self, df: DataFrame, key: tuple[Date, int]) -> int:
        """Replaces one snapshot with the rows of `df` in a single file.

        `df` holds the data columns; its date and hour, if any, are ignored in
        favour of `key`. Returns the number of rows stored. Meant for small
        results such as indicators: `df` is cached, and when it has rows they
        replace the snapshot atomically at
        job commit (dynamic overwrite), so a failed run leaves the old rows in
        place. An empty `df` clears the snapshot's folder instead, leaving the
        snapshot present but empty rather than stale.
        """
        d, h = key
        data = df.select(*self.columns).persist()
        try:
            n = data.count()
            if n == 0:
                self._writer(data.select(*self._stored_columns(data)).coalesce(1)).mode("overwrite").save(self.snapshot_path(key))
            else:
                keyed = data.select(*self.columns, F.lit(d).alias("date"), F.lit(int(h)).alias("hour"))
                self.write(keyed, one_file_per_snapshot=True)
        finally:
            data.unpersist()
        self.written.add((d, int(h)))
        return n

    def store_snapshot(self, df: DataFrame, key: tuple[Date, int], rows: int) -> None:
        """Like `replace_snapshot` for a result whose row count is already known."""
        d, h = key
        data = df.select(*self.columns)
        if rows == 0:
            self._writer(data.select(*self._stored_columns(data)).coalesce(1)).mode("overwrite").save(self.snapshot_path(key))
        else:
            # One snapshot only: merging partitions gives its single file without a shuffle.
            keyed = data.select(*self.columns, F.lit(d).alias("date"), F.lit(int(h)).alias("hour"))
            self.write(keyed.coalesce(1))
        self.written.add((d, int(h)))

    def drop_snapshots(self, spark: SparkSession, keys) -> list[tuple[Date, int]]:
        """Deletes the folders of `keys`; only for a table this run created.

        Returns the keys whose folders were removed.
        """
        if not self.owned:
            raise PermissionError(f"{self.path} was not created by this run; refusing to delete")
        removed = []
        for key in keys:
            if fs.delete_tree(spark, self.snapshot_path(key)):
                removed.append((key[0], int(key[1])))
        return removed

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored snapshots, with an explicit schema; date and hour from folders."""
        return self._load(spark.read.option("basePath", self.path))

    def _load(self, reader) -> DataFrame:
        if self.fmt != "csv":
            return reader.schema(self.full_schema).format(self.fmt).load(self.path)
        rows = reader.schema(self.full_schema).format("csv").options(**self.dialect.read_options).load(self.path)
        if not self.dialect.escapes:
            return rows
        texts = {f.name for f in self.schema if isinstance(f.dataType, T.StringType)}
        return rows.select(*(self.dialect.decode(F.col(c)).alias(c) if c in texts else F.col(c) for c in rows.columns))

    def read_snapshot(self, spark: SparkSession, key: tuple[Date, int]) -> DataFrame:
        """One snapshot; the literal key filter prunes every other folder."""
        d, h = key
        return self.read(spark).where((F.col("date") == F.lit(d)) & (F.col("hour") == F.lit(int(h))))

    def snapshots(self, spark: SparkSession) -> list[tuple[Date, int]]:
        """Stored snapshot keys, ascending, from the snapshot folders alone.

        Only `date=*/hour=*` directories are listed, so the cost grows with the
        number of snapshots, not with the number of files or rows. Raises when
        the table does not exist.
        """
        if not fs.exists(spark, self.path):
            raise FileNotFoundError(self.path)
        keys = set()
        for d in fs.glob_dirs(spark, f"{self.path.rstrip('/')}/date=*/hour=*"):
            m = _PARTITION_RE.search(d)
            if m:
                keys.add((Date.fromisoformat(m.group(1)), int(m.group(2))))
        return sorted(keys)

    def newest_snapshot(self, spark: SparkSession) -> tuple[Date, int] | None:
        keys = self.snapshots(spark)
        return keys[-1] if keys else None
