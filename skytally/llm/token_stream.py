"""Training sequences cut from the corpus's tokens laid end to end.

The first pass tokenises every document and numbers its tokens within its
partition. The partitions' totals, added up in order, then give each partition
its place in the whole corpus, and so each token. The second pass cuts that
stream into sequences of a fixed length; a document that crosses a boundary
gets one record on either side of it.

Only the end of the stream can fall short of a sequence. It is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.packing import WordIds
from skytally.llm.storage import stored

CAPACITY = 4096
END_ID = 2
_BATCH_BYTES = 8 << 20
_word_ids = lru_cache(1)(WordIds)


def _tokenised(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    words = _word_ids(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    task, before = TaskContext.get().partitionId(), 0

    def batch_of(doc_ids: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
        nonlocal before
        counts = np.array([len(x) // 4 for x in ids], np.int64)
        starts = before + np.cumsum(counts) - counts
        before += int(counts.sum())
        return pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(np.full(len(ids), task, np.int32)), pa.array(starts), pa.array(counts), pa.array(ids, pa.binary())],
            ["doc_id", "task", "before", "doc_tokens", "ids"],
        )

    for batch in batches:
        ids, size, first = [], 0, 0
        for text in batch.column("text"):
            ids.append(words.of_text(text.as_py()) + end)
            size += len(ids[-1])
            if size >= _BATCH_BYTES:
                yield batch_of(batch.column("doc_id").slice(first, len(ids)), ids)
                ids, size, first = [], 0, first + len(ids)
        if ids:
            yield batch_of(batch.column("doc_id").slice(first), ids)


def last_sequences(total: int, capacity: int) -> list[tuple[int, int, int]]:
    """(sequence, first token, end) of the sequences that hold what whole ones leave over: powers of two, largest first."""
    sequence, at = divmod(total, capacity)[0], total - total % capacity
    found = []
    while at < total:
        size = 1 << ((total - at).bit_length() - 1)
        found.append((sequence, at, at + size))
        sequence, at = sequence + 1, at + size
    return found


def cut_token_stream(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    `ids` holds the piece's token ids as little-endian 4-byte numbers, `start`
    counts its document's tokens before it. A document's tokens end with
    `end_id`. A null text is empty and gives that one token. Rows with equal or
    null doc_ids are separate documents. An empty table gives no rows. Other
    columns of `docs` are not read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    tokens = stored(
        texts.mapInArrow(
            lambda it: _tokenised(it, tokenizer_file, end_id), f"doc_id {kind}, task int, before long, doc_tokens long, ids binary"
        ),
        "token-stream",
    )
    totals = tokens.groupBy("task").agg(F.sum("doc_tokens").alias("n"))
    total = totals.agg(F.sum("n")).first()[0] or 0
    whole = total - total % capacity
    # One row a task, so both the running sum and its broadcast stay small.
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    placed = tokens.join(F.broadcast(places), "task").select(
        "doc_id", "doc_tokens", "ids", (F.col("base") + F.col("before")).alias("first"), (F.col("base") + F.col("before") + F.col("doc_tokens")).alias("end")
    )
    full = F.expr(
        f"if(first < {whole}, transform(sequence(first div {capacity}, (least(end, {whole}) - 1) div {capacity}),"
        f" k -> struct(k as id, k * {capacity} as first, (k + 1) * {capacity} as end)), array())"
    )
    last = F.array(*(F.struct(*(F.lit(v).cast("long").alias(n) for n, v in zip(("id", "first", "end"), s))) for s in last_sequences(total, capacity)))
    crossed = F.filter(last, lambda s: (s["first"] < F.col("end")) & (s["end"] > F.col("first")))

    def piece(s):
        start = F.greatest(s["first"], F.col("first"))
        length = F.least(s["end"], F.col("end")) - start
        skipped = start - F.col("first")
        return F.struct(
            skipped.alias("start"), length.alias("length"),
            F.substring(F.col("ids"), (skipped * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"),
            s["id"].alias("sequence_id"), (start - s["first"]).alias("offset"),
        )

    sequences = F.concat(full, crossed) if total % capacity else full
    pieces = placed.select("doc_id", "doc_tokens", F.transform(sequences, piece).alias("pieces"))
    return pieces.select("doc_id", "doc_tokens", F.inline("pieces")).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )
