"""How quality filters over documents interact, whatever order they run in.

Every document gets the set of filters that it fails. Documents with equal
sets behave alike under any order, so the sets are counted per language, and
all orders are evaluated on those few counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.storage import stored
from skytally.llm.text_arrays import utf8_column
from skytally.llm.text_tries import mark_copies

# Failed filters are bits of one number, A the lowest: too few words, repetitive, many capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << i for i in range(len(FILTERS)))
FEWEST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3

_SPACE = re.compile(rb"[\x09-\x0d\x20]")
_PART_BYTES = 1 << 20
_KNOWN_BYTES = 32 << 20
_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_SYMBOL = np.isin(_BYTES, list(b"#$%&*|"))
_LEADING = (_BYTES & 0xC0) != 0x80  # one such byte a character


def _word_counts(text: bytes) -> tuple[int, int]:
    """(words, distinct words), taken in parts so that a long text is never held as a list of words."""
    words, distinct, at = 0, set(), 0
    while at < len(text):
        space = _SPACE.search(text, at + _PART_BYTES)
        end = space.start() if space else len(text)
        part = text[at:end].split()
        words += len(part)
        distinct.update(part)
        at = end
    return words, len(distinct)


def _failures(text: bytes, values: np.ndarray) -> int:
    words, distinct = _word_counts(text)
    capitals, characters = np.count_nonzero(_CAPITAL[values]), np.count_nonzero(_LEADING[values])
    return (
        SHORT * (words < FEWEST_WORDS)
        + REPETITIVE * (100 * distinct < LEAST_DISTINCT_PERCENT * words)
        + CAPITALS * bool(100 * capitals > MOST_CAPITALS_PERCENT * characters)
        + SYMBOLS * bool(_SYMBOL[values].any())
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failures of every text on its own. A text that this task has met under a smaller id is a copy; the others keep their text for the search."""
    known: dict[bytes, tuple[int, int]] = {}
    size = 0
    for batch in batches:
        raw, offsets = utf8_column(batch.column("text"))
        failed = np.zeros(len(batch), np.int32)
        is_open = np.zeros(len(batch), bool)
        for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            values = raw[offsets[i] : offsets[i + 1]]
            text = values.tobytes()
            least, mask = known.get(text, (None, None))
            if mask is None:
                mask = _failures(text, values)
            failed[i] = mask
            if doc_id is None:
                continue
            if least is not None and least < doc_id:
                failed[i] |= COPY
                continue
            is_open[i] = True
            if size > _KNOWN_BYTES:
                known, size = {}, 0
            size += len(text) if least is None else 0
            known[text] = doc_id, mask
        searched = pa.array(is_open)
        text = pa.compute.if_else(searched, batch.column("text"), pa.scalar(None, batch.column("text").type))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(failed), text], ["doc_id", "part", "failed", "text"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) of every document: its language and the filters that its text fails, as bits.

    Null texts are empty, null languages the empty string. A copy is a text
    that occurs under a smaller doc_id; rows without doc_id are never copies
    and make none. Repeated rows are judged each. Other columns are not read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    measured = stored(rows.mapInArrow(_measure, f"doc_id {kind}, part string, failed int, text string"), "measured-documents")
    searched = mark_copies(measured.where("text is not null").select("doc_id", "text", F.struct("part", "failed").alias("row")))
    found = searched.select("doc_id", "row.part", (F.col("row.failed") + F.when(F.col("is_copy"), COPY).otherwise(0)).alias("failed"))
    return measured.where("text is null").select("doc_id", "part", "failed").unionByName(found)


def filter_interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, per part of the corpus.

    `failed` is the result of `failed_filters`, `labels` has doc_id, quality
    and toxic; a document with several labels counts as good or toxic if one of
    them says so. An empty `failed` gives no rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    counts = failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    bit = f"shiftleft(1, ascii(substr(filter_order, {{}}, 1)) - {ord(FILTERS[0])})"
    steps = (
        counts.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("filter", F.expr(bit.format("step")))
        .withColumn("earlier", F.expr(f"aggregate(sequence(1, {len(FILTERS)}), 0, (m, i) -> if(i < step, m | {bit.format('i')}, m))"))
    )
    present = F.col("failed").bitwiseAND(F.col("earlier")) == 0
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0

    def total(condition: Column, number: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(number)).otherwise(0))

    report = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(present & ~fails).alias("kept"),
        total(present & fails).alias("removed"),
        total(~present & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(present & fails, "good").alias("good_lost"),
        total(present & fails, "toxic").alias("toxic_lost"),
    )
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
