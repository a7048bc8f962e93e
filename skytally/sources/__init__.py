"""Readers and writers: input tables, the snapshot-partitioned zones, workspaces."""

from skytally.sources.tables import footer_session, read_table
from skytally.sources.workspace import new_workspace, shared_dir
from skytally.sources.zone import (
    LEGACY_CSV,
    LOSSLESS_CSV,
    CsvDialect,
    SnapshotTable,
)

__all__ = [
    "LEGACY_CSV",
    "LOSSLESS_CSV",
    "CsvDialect",
    "SnapshotTable",
    "footer_session",
    "new_workspace",
    "read_table",
    "shared_dir",
]
