"""Packing tokenised documents into sequences of a fixed length by bin completion.

Documents of equal length are interchangeable, so the search runs on the
histogram of lengths, which has at most `capacity` entries however large the
corpus is. It takes the largest length left and looks for the fillings of the
rest of its sequence that no other filling dominates, best fit first, and
repeats the chosen pattern as often as the counts allow. The plan, a list of
patterns with their repetitions, then gives every piece its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skytally.llm.storage import stored

CAPACITY = 4096
END_ID = 1
MOST_PIECES = 5
SEARCH_STEPS = 5_000
_CACHED_WORDS = 400_000
_CACHED_LENGTH = 48


class _ByteCharacters(dict):
    """How the vocabulary writes a character (by code point): one printable character for each of its UTF-8 bytes."""

    def __init__(self):
        super().__init__()
        self._write = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, code: int) -> str:
        found = self[code] = self._write(chr(code))[0][0]
        return found


class WordIds(dict):
    """Token ids, as little-endian 4-byte numbers, of strings without white space.

    The tokenizer never joins text across white space, so the ids of a text
    are those of its parts in order. It lower-cases letters and parts them from
    punctuation, so a run of letters goes to its merge model at once, and only
    lower-case runs and parts of other kinds are remembered.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self._encode, self._merge = tokenizer.encode, tokenizer.model.tokenize
        self._characters = _ByteCharacters()

    def ids(self, text: str) -> bytes:
        return np.array(self._encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        if part.isalpha() and max(part) < "\u0130":  # later letters can change in number when lower-cased or composed
            lower = part.lower()
            if lower != part:
                return self[lower]
            found = np.array([token.id for token in self._merge(part.translate(self._characters))], "<u4").tobytes()
        else:
            body = part.rstrip(punctuation)
            if body != part and body.isalpha():
                return self[body] + self[part[len(body) :]]
            found = self.ids(part)
        if len(part) <= _CACHED_LENGTH:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[part] = found
        return found

    def of_text(self, text: str) -> bytes:
        # str.split() also splits at these four control characters, which the tokenizer keeps.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.ids(text)
        return b"".join(map(self.__getitem__, text.split()))


_WORD_IDS: dict[str, WordIds] = {}


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_file: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    words = _WORD_IDS.get(tokenizer_file) or _WORD_IDS.setdefault(tokenizer_file, WordIds(tokenizer_file))
    end = np.array([end_id], "<u4").tobytes()
    task = TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    for batch in batches:
        rows = []
        for i, text in enumerate(batch.column("text")):
            ids = words.of_text(text.as_py()) + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start : start + 4 * capacity]
                length = len(part) // 4
                rows.append((i, piece, start // 4, length, zlib.crc32(part), seen[length]))
                seen[length] += 1
        at, piece, start, length, crc, nth = (np.array(c, np.int64) for c in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc)), pa.array(np.full(len(at), task, np.int32)), pa.array(nth)],
            ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"],
        )


def _fill(gap: int, lengths: list[int], left: dict[int, int], depth: int, effort: list[int]) -> tuple[int, ...]:
    """The lengths, at most `depth` of them, that fill `gap` best; of equally good fillings the one with the largest pieces.

    A single length that fills the gap dominates every split of it, so larger
    pieces come first and the search ends at a full gap. Branches that cannot
    waste less than the best filling so far are pruned. `effort` holds the
    steps left; when they are spent, the best filling found stands.
    """
    at = bisect_right(lengths, gap) - 1
    best: tuple[int, ...] = ()
    most = 0
    while at >= 0 and most < gap and lengths[at] * depth > most and effort[0] > 0:
        size = lengths[at]
        effort[0] -= 1
        if left[size]:
            left[size] -= 1
            rest = _fill(gap - size, lengths, left, depth - 1, effort) if depth > 1 and gap > size else ()
            left[size] += 1
            if size + sum(rest) > most:
                best, most = (size, *rest), size + sum(rest)
        at -= 1
    return best


def _complete(histogram: dict[int, int], capacity: int, depth: int, most: float) -> list[tuple[tuple[int, ...], int]] | None:
    """A plan whose sequences are completed by fillings of up to `depth` pieces; None once it wastes too much to need under `most`."""
    left, lengths = dict(histogram), sorted(histogram)
    waste = most * capacity - sum(k * n for k, n in left.items())
    plan: list[tuple[tuple[int, ...], int]] = []
    while lengths:
        pattern = [lengths[-1]]
        left[pattern[0]] -= 1
        while (gap := capacity - sum(pattern)) and (more := _fill(gap, lengths, left, depth, [SEARCH_STEPS])):
            for size in more:
                left[size] -= 1
            pattern += more
        uses = {size: pattern.count(size) for size in pattern}
        again = min(left[size] // n for size, n in uses.items())
        for size, n in uses.items():
            left[size] -= n * again
        plan.append((tuple(pattern), again + 1))
        waste -= (capacity - sum(pattern)) * (again + 1)
        if waste <= 0:
            return None
        lengths = [size for size in lengths if left[size]]
    return plan


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (lengths, largest first) with their repetitions, covering the histogram of lengths.

    The first plan takes the best fit piece by piece. It is the incumbent for
    searches over larger fillings, which end when a plan needs no more
    sequences than the tokens, or the pieces over half a sequence, require.
    """
    histogram = {k: n for k, n in histogram.items() if n}
    least = max(-(-sum(k * n for k, n in histogram.items()) // capacity), sum(n for k, n in histogram.items() if 2 * k > capacity))
    best: list[tuple[tuple[int, ...], int]] = []
    most = float("inf")
    for depth in range(1, MOST_PIECES + 1):
        if plan := _complete(histogram, capacity, depth, most):
            count = sum(times for _, times in plan)
            if count < most:
                best, most = plan, count
        if most <= least:
            break
    return best


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """(length, first rank, sequence of that rank, offset) of every slot of the plan, by length and rank."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for size in pattern:
            rows.append((size, rank.get(size, 0), sequence, offset))
            rank[size] = rank.get(size, 0) + times
            offset += size
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def _assign(batches: Iterator[pa.RecordBatch], places: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    length, first, sequence, offset = places
    key = (length << 48) | first
    for batch in batches:
        rank = batch.column("rank").to_numpy()
        at = np.searchsorted(key, (batch.column("length").to_numpy() << 48) | rank, side="right") - 1
        kept = [n for n in batch.schema.names if n != "rank"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in kept), pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])], [*kept, "sequence_id", "offset"]
        )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its place: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A document's tokens end with `end_id`; only documents over `capacity`
    tokens are cut, into pieces of `capacity`. A null text is empty and gives
    one token. Rows with equal or null doc_ids are packed like any other.
    Other columns of `docs` are not read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    pieces = stored(
        texts.mapInArrow(
            lambda it: _pieces(it, tokenizer_file, capacity, end_id),
            f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long",
        ),
        "packing-pieces",
    )
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    plan = plan_sequences({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    places = _places(plan)
    return (
        pieces.join(starts, ["length", "task"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("rank"))
        .mapInArrow(lambda it: _assign(it, places), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
