"""Copies of earlier texts, found with compressed tries over ranges of the text order.

Rows are dealt out by a prefix of their text. A prefix that holds more than a
partition's fair share of the bytes is lengthened until its texts part, so a
common opening does not land in one task. Every task inserts its texts whole
into a trie whose terminals hold the smallest id, and then walks the trie to
mark the rows above that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX = 16
SMALLEST_SHARE = 1 << 20
_TRIE_BYTES = 32 << 20


class TextTrie:
    """A node of a compressed trie: the bytes that lead to it, its children by first byte, and the rows that end here."""

    __slots__ = ("edge", "children", "least", "rows")

    def __init__(self, edge: bytes = b""):
        self.edge = edge
        self.children: dict[int, TextTrie] = {}
        self.least = None
        self.rows: list = []

    def _child(self, text: bytes, at: int) -> TextTrie:
        """The child that leads towards `text` from position `at`; an edge that parts from the text is split there."""
        child = self.children.get(text[at])
        if child is None:
            child = self.children[text[at]] = TextTrie(text[at:])
        elif not text.startswith(child.edge, at):
            low, high = 1, len(child.edge) - 1
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if text.startswith(child.edge[:middle], at) else (low, middle - 1)
            fork = self.children[text[at]] = TextTrie(child.edge[:low])
            child.edge = child.edge[low:]
            fork.children[child.edge[0]] = child
            child = fork
        return child

    def insert(self, text: bytes, key, row) -> int:
        """Adds a row under its text; returns the bytes that the trie has grown by."""
        node, at = self, 0
        while at < len(text):
            node = node._child(text, at)
            at += len(node.edge)
        grown = 0 if node.rows else len(text)
        node.rows.append((key, row))
        node.least = key if node.least is None else min(node.least, key)
        return grown

    def walk(self) -> Iterator[tuple[object, object, bool]]:
        """(key, row, whether the same text has a smaller key) of every row."""
        nodes = [self]
        while nodes:
            node = nodes.pop()
            nodes.extend(node.children.values())
            for key, row in node.rows:
                yield key, row, key > node.least


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive ordered by prefix, so a trie can be given up between two prefixes once it is large."""

    def marked(trie: TextTrie) -> pa.RecordBatch:
        keys, rows, copies = zip(*trie.walk())
        return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(rows, payload), pa.array(copies)], ["doc_id", "row", "is_copy"])

    trie, size, last = TextTrie(), 0, None
    for batch in batches:
        kind, payload = batch.column("doc_id").type, batch.column("row").type
        for text, key, row, prefix in zip(*(batch.column(n) for n in ("text", "doc_id", "row")), batch.column("prefix").to_pylist()):
            if size > _TRIE_BYTES and prefix != last:
                yield marked(trie)
                trie, size = TextTrie(), 0
            size += trie.insert(text.as_py(), key.as_py(), row.as_py())
            last = prefix
    if last is not None:
        yield marked(trie)


def with_adaptive_prefix(rows: DataFrame) -> DataFrame:
    """`rows` with `prefix`: the first characters of `text`, more of them where many bytes of texts share them."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = max(SMALLEST_SHARE, total // partitions)
    length, prefix, open_rows = PREFIX, F.substring("text", 1, PREFIX), rows
    while True:
        # Each of these prefixes holds more than a share of all bytes, so there are at most as many as partitions.
        key = F.xxhash64(F.substring("text", 1, length))
        open_rows = open_rows.where(F.length("text") > length)
        heavy = open_rows.groupBy(key.alias("key")).agg(F.sum(F.octet_length("text")).alias("n")).where(F.col("n") > share)
        keys = [r["key"] for r in heavy.select("key").collect()]
        if not keys:
            return rows.withColumn("prefix", prefix)
        open_rows = open_rows.where(key.isin(keys))
        length *= 2
        prefix = F.when(key.isin(keys), F.substring("text", 1, length)).otherwise(prefix)


def mark_copies(rows: DataFrame) -> DataFrame:
    """(doc_id, row, is_copy) of `rows` (doc_id, text, row): whether the same text occurs with a smaller doc_id.

    `doc_id` and `text` must not be null. Rows that share both are no copies of
    each other.
    """
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    placed = with_adaptive_prefix(rows).repartitionByRange("prefix").sortWithinPartitions("prefix")
    return placed.withColumn("text", F.col("text").cast("binary")).mapInArrow(_mark, f"doc_id {kinds['doc_id']}, row {kinds['row']}, is_copy boolean")
