"""Byte passages that occur before, in an earlier document or earlier in the same one.

A window is `length` consecutive bytes of a text. Windows are dealt out by
their minimiser: the byte string of `_GRAM` bytes inside the window that has
the smallest hash. Equal windows have equal minimisers, and neighbouring
windows mostly share theirs, so a run of windows travels as one row with a hash
of its bytes.

- A minimiser that occurs once has no repeated window.
- Of equal runs, every one but the first is repeated.
- Where a minimiser has different runs, the first run of each kind is cut into
  parts of up to eight windows. All windows of a part hold the same bytes but
  for seven on either side, so a part travels as a hash of these common bytes
  and the few around them. Parts are sorted out like runs; only where they
  differ are windows compared one by one.

Rows of one minimiser or window are only counted and reduced to their first
place, which Spark does before and after the shuffle, so passages that very
many documents share are no burden to a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.storage import stored
from skytally.llm.text_arrays import RangeHashes, row_blocks, utf8_column

LENGTH = 100
_GRAM = 32
_PART = 8
_BLOCK_BYTES = 1 << 21
_PLACE_BITS = 32


def _window_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, start, windows, place of the minimiser, its hash, content hash) of every run of windows with one minimiser.

    Starts count from the text's, the minimiser's place from the run's.
    """
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    if len(data) < length:
        return none
    gram = min(_GRAM, length)
    hashes = RangeHashes(data)
    at = np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    place = np.uint64((1 << _PLACE_BITS) - 1)
    low, span, width = (grams & ~place) | at.astype(np.uint64), 1, length - gram + 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < width:
        low = np.minimum(low[: span - width], low[width - span :])
    chosen = (low & place).astype(np.int64)
    last = bounds[1:] - length
    inside = np.zeros(len(chosen) + 1, np.int32)
    full = last >= bounds[:-1]
    np.add.at(inside, bounds[:-1][full], 1)
    np.add.at(inside, last[full] + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    begins = inside.copy()
    begins[1:] &= chosen[1:] != chosen[:-1]
    begins[bounds[:-1][full]] = True
    start = np.flatnonzero(begins)
    if len(start) == 0:
        return none
    text = np.searchsorted(bounds, start, side="right") - 1
    end = np.minimum(np.append(start[1:], len(data)), last[text] + 1)
    return text, start - bounds[text], end - start, chosen[start] - start, grams[chosen[start]], hashes.of(start, end + length - 1)


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = utf8_column(batch.column("text"))
        for a, b in row_blocks(offsets, _BLOCK_BYTES):
            text, *columns = _window_runs(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
            rows = pa.array(a + text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(rows), batch.column("row").take(rows), *(pa.array(x.view(np.int64)) for x in columns)],
                ["doc", "row", "start", "n", "place", "key", "content"],
            )


def _run_parts(data: np.ndarray, start: np.ndarray, n: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(start, windows, top, common hash, bytes before, bytes after) of the parts of the given runs of one text.

    A window belongs to the part that its distance to the minimiser gives, so
    equal windows lie in parts with equal common bytes. The window at the start
    of a part takes `top` bytes before the common ones, each later window one
    less, and so many after them that it is complete. The nearest byte is the
    lowest of the number.
    """
    lowest = (place - n + 1) // _PART
    count = place // _PART - lowest + 1
    run = np.repeat(np.arange(len(start)), count)
    part = lowest[run] + np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    minimiser = start[run] + place[run]
    far = np.minimum(place[run], part * _PART + _PART - 1)
    near = np.maximum(place[run] - n[run] + 1, part * _PART)
    common = minimiser - part * _PART
    end = common + length - _PART + 1
    top = far - part * _PART
    after = _PART - 1 - (near - part * _PART)
    left, right = np.zeros(len(run), np.int64), np.zeros(len(run), np.int64)
    for k in range(_PART - 1):
        left |= np.where(k < top, data[np.maximum(common - 1 - k, 0)], 0).astype(np.int64) << (8 * k)
        right |= np.where(k < after, data[np.minimum(end + k, len(data) - 1)], 0).astype(np.int64) << (8 * k)
    return minimiser - far, far - near + 1, top, RangeHashes(data).of(common, end).view(np.int64), left, right


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = utf8_column(batch.column("text"))
        runs = batch.column("runs")
        for a, b in row_blocks(offsets, _BLOCK_BYTES):
            found = []
            for i in range(a, b):
                start, n, place = (f.to_numpy() for f in runs[i].values.flatten())
                found.append(_run_parts(raw[offsets[i] : offsets[i + 1]], start, n, place, length))
            row = pa.array(np.repeat(np.arange(a, b), [len(f[0]) for f in found]))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(row), batch.column("row").take(row), *columns], ["doc", "row", "start", "n", "top", "key", "left", "right"]
            )


def _later() -> Column:
    return F.struct("doc", "start") != F.col("first")


def _sorted_out(runs: DataFrame, name: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """(runs equal to an earlier one, first runs of each kind whose key has several kinds, with `columns`).

    Runs with equal `key` may share windows; with equal `content` too, they share all.
    The answer is stored, so later steps neither move nor join the runs again.
    """
    keys = stored(runs.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key"), f"passages-{name}-keys")
    shared = stored(runs.join(keys, "key"), f"passages-{name}-shared")
    kinds = shared.groupBy("key").agg((F.min("content") != F.max("content")).alias("several"))
    first = shared.groupBy("key", "content").agg(F.min(F.struct("doc", "start")).alias("first")).join(kinds, "key")
    placed = shared.join(first, ["key", "content"]).withColumn("later", _later()).where("later or several")
    placed = stored(placed.select("doc", "row", "start", "n", *columns, "later"), f"passages-{name}")
    return placed.where("later").select("doc", "row", "start", "n"), placed.where("not later").drop("later")


def _removed(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = utf8_column(batch.column("text"))
        out = []
        for i, runs in enumerate(batch.column("runs").to_pylist()):
            data = raw[offsets[i] : offsets[i + 1]]
            edge = np.zeros(len(data) + 1, np.int64)
            for r in runs or ():
                edge[r["start"]] += 1
                edge[r["start"] + r["n"] + length - 1] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        size, removed, spans, kept = zip(*out) if out else ((),) * 4
        digest = [hashlib.sha256(k).hexdigest() for k in kept]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (size, removed, spans)), pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def _window_hash(before: Column) -> Column:
    """Hash of the window of a part that takes `before` bytes before the common ones."""

    def nearest(side: str, count: Column) -> Column:
        return F.col(side).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (count * 8).cast("int")) - 1)

    return F.xxhash64("key", before, nearest("left", before), nearest("right", _PART - 1 - before))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of `docs`.

    Removes each byte covered by a window of `length` bytes (8 or more) that also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    All windows are judged on the input. `kept` holds the remaining bytes,
    n_spans counts the stretches removed. Null texts are empty. Rows with equal
    doc_ids count as one document read in parallel: windows at the same start
    do not repeat each other. Rows without a doc_id come last. Other columns
    are not read.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64("doc_id", text).alias("row"), text.alias("text"))
    runs = texts.where(F.octet_length("text") >= length).select("doc", "row", "text").mapInArrow(
        lambda it: _runs(it, length), "doc long, row long, start long, n long, place long, key long, content long"
    )
    whole, mixed = _sorted_out(runs, "runs", "place")
    mixed = mixed.groupBy("doc", "row").agg(F.collect_set(F.struct("start", "n", "place")).alias("runs"))
    parts = stored(
        texts.select("doc", "row", "text").join(mixed, ["doc", "row"]).select("doc", "row", "text", "runs").mapInArrow(
            lambda it: _parts(it, length), "doc long, row long, start long, n long, top long, key long, left long, right long"
        ),
        "passages-cut",
    )
    equal, mixed = _sorted_out(parts.withColumn("content", F.xxhash64("n", "top", "left", "right")), "parts", "top", "key", "left", "right")
    single = stored(
        mixed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("k"))
        .select("doc", "row", (F.col("start") + F.col("k")).alias("start"), _window_hash(F.col("top") - F.col("k")).alias("window")),
        "passages-windows",
    )
    first = single.groupBy("window").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("times")).where("times > 1")
    windows = stored(single.join(first, "window").where(_later()).select("doc", "row", "start", F.lit(1).cast("long").alias("n")), "passages-repeated")
    repeated = whole.unionByName(equal).unionByName(windows).groupBy("doc", "row").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(repeated, ["doc", "row"], "left").select("doc_id", "text", "runs")
        .mapInArrow(lambda it: _removed(it, length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )
