"""Language identification with a bit-sliced Bloom filter of letter n-grams.

One filter serves all languages: each cell holds a bitmask with one bit per
language, and the AND of an n-gram's cells gives every language whose n-grams
include it. A text's n-grams are looked up at once, the bits are counted per
language, the counts are corrected for the filter's false positives, and the
language with the most evidence wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from skytally.llm.sampling import within_share
from skytally.llm.text_arrays import mix, row_blocks, utf8_column

UNDETERMINED = "und"
GRAM = 4
TRAINING_DOCS = 20_000
_BLOCK_BYTES = 1 << 20
_HASHES = 3
_MASK_BITS = 64
_UNLIKELY = 1e-3
_MOST_KNOWN = 0.9  # new texts bring new words, however well the filter covers the training

_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def letter_grams(raw: np.ndarray, offsets: np.ndarray, size: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram as a number, running count of n-grams per text) over `size` bytes, non-letters read as one space each.

    Each text stands between spaces, at least `size` bytes in all, so the shortest has an n-gram too.
    """
    length = np.diff(offsets)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(length + 2, size))])
    if len(length) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = np.full(bounds[-1], 32, np.uint64)
    data[np.arange(offsets[-1] - offsets[0]) + np.repeat(bounds[:-1] + 1 - (offsets[:-1] - offsets[0]), length)] = _LETTER[raw[offsets[0] : offsets[-1]]]
    grams = data[: len(data) - size + 1].copy()
    for k in range(1, size):
        grams |= data[k : len(data) - size + 1 + k] << np.uint64(8 * k)
    inside = np.ones(len(grams), bool)
    for k in range(1, size):
        crossing = bounds[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < len(grams))]] = False
    before = np.concatenate([[0], np.cumsum(inside)])
    return grams[inside], before[np.minimum(bounds, len(grams))]


@dataclass(frozen=True)
class LanguageModel:
    """Language names, the filter and each language's false-positive rate.

    The filter has a row of cells for every 64 languages, each cell a bitmask.
    `known` is the least share of a language's n-grams that the filter holds.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive: np.ndarray
    known: float = 0.0
    gram: int = GRAM

    def evidence(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Corrected share of each text's n-grams found in each language, one row per text, and each text's number of n-grams."""
        grams, upto = letter_grams(raw, offsets, self.gram)
        total = np.diff(upto)
        out = np.empty((len(offsets) - 1, len(self.languages)))
        places = list(_cells_of(grams, self.cells.shape[1]))
        for language, rate in enumerate(self.false_positive):
            bit = language % _MASK_BITS
            if bit == 0:
                masks = self.cells[language // _MASK_BITS]
                found = np.bitwise_and.reduce([masks[place] for place in places])
            hits = np.concatenate([[0], np.cumsum((found >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
            share = (hits[upto[1:]] - hits[upto[:-1]]) / np.maximum(total, 1)
            out[:, language] = np.maximum(share - rate, 0) / (1 - rate)
        return out, total

    def chance_of_none(self, grams: np.ndarray) -> np.ndarray:
        """How likely a text with so many n-grams in a known language holds none that the filter knows; overlapping ones count once."""
        return (1 - self.known) ** (grams / self.gram)


def _cells_of(grams: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    value = mix(grams + np.uint64(1))
    for k in range(_HASHES):
        yield ((value >> np.uint64(21 * k)) & np.uint64(cells - 1)).astype(np.int64)


def _gram_counts(batches: Iterator[pa.RecordBatch], gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = np.array(batch.column("lang").to_pylist(), object)
        for lang in np.unique(labels):
            rows = batch.filter(pa.array(labels == lang))
            raw, offsets = utf8_column(rows.column("text"))
            for a, b in row_blocks(offsets, _BLOCK_BYTES):
                value, count = np.unique(letter_grams(raw, offsets[a : b + 1], gram)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(value), pa.string()), pa.array(value.view(np.int64)), pa.array(count.astype(np.int64))], ["lang", "gram", "n"]
                )


def fit_language_model(labelled: DataFrame, training_docs: int = TRAINING_DOCS, gram: int = GRAM, least: int = 3, share: float = 0.5) -> LanguageModel:
    """Learns the filter from (text, lang) rows.

    About `training_docs` rows per language, chosen by a hash of the text, are
    read. A language keeps the n-grams seen at least `least` times in it whose
    frequency there is at least `share` of their highest frequency in any
    language, so foreign phrases in a text leave no mark. Rows with a null text
    or label are left out; no labelled rows give a model without languages.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((1, 1), np.uint64), np.zeros(0), gram=gram)
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen |= (F.col("lang") == lang) & within_share(F.xxhash64("text"), training_docs / n)
    counts = (
        labelled.where(chosen)
        .mapInArrow(lambda it: _gram_counts(it, gram), "lang string, gram long, n long")
        .groupBy("gram", "lang").agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy("lang")))
    ).where(F.col("n") >= least).toPandas()
    rate = counts["n"] / counts.groupby("lang")["n"].transform("sum")
    counts = counts[rate >= share * rate.groupby(counts["gram"]).transform("max")]
    width = 1 << max(10, int(np.ceil(np.log2(8 * max(1, counts["gram"].nunique())))))
    cells = np.zeros((-(-len(languages) // _MASK_BITS), width), np.uint64)
    value = counts["gram"].to_numpy(np.int64).view(np.uint64)
    row, bit = np.divmod(np.searchsorted(languages, counts["lang"].to_numpy(str)), _MASK_BITS)
    for cell in _cells_of(value, width):
        np.bitwise_or.at(cells, (row, cell), np.uint64(1) << bit.astype(np.uint64))
    fill = np.array([np.mean((cells[i // _MASK_BITS] >> np.uint64(i % _MASK_BITS)) & np.uint64(1)) for i in range(len(languages))])
    held = (counts["n"] / counts["total"]).groupby(counts["lang"]).sum()
    known = min(float(held.min()), _MOST_KNOWN) if len(held) == len(languages) else 0.0
    return LanguageModel(languages, cells, fill**_HASHES, known, gram)


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNDETERMINED], object)
    for batch in batches:
        raw, offsets = utf8_column(batch.column("text").fill_null(""))
        lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
        best = np.full(len(batch), len(names) - 1)
        score, chance = np.zeros(len(batch)), np.ones(len(batch))
        for a, b in row_blocks(offsets, _BLOCK_BYTES) if model.languages else ():
            evidence, grams = model.evidence(raw, offsets[a : b + 1])
            best[a:b] = evidence.argmax(axis=1)
            score[a:b] = evidence.max(axis=1) / np.maximum(evidence.sum(axis=1), 1e-12)
            chance[a:b] = model.chance_of_none(grams)
        best[~lettered], score[~lettered] = len(names) - 1, 0
        unknown = lettered & (score == 0) & (chance < _UNLIKELY)
        kept = range(batch.num_columns - 2)
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, kept), pa.array(names[best], pa.string()), pa.array(score), pa.array(unknown)],
            [*(batch.schema.names[i] for i in kept), "lang_pred", "score", "is_unknown"],
        )


def predict_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`keep` columns (not `text` itself) of every row with lang_pred, score and is_unknown.

    `score` is the winner's part of the evidence of all languages, 0 to 1; 0
    means that no known n-gram was found (lang_pred is then the first
    language). Such a text `is_unknown` if it has so many n-grams that one in a
    known language would hardly miss them all. Null texts and texts without a
    letter give `und` and 0.
    """
    rows = docs.select(*keep, "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    schema = StructType([*rows.schema.fields[: len(keep)], StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("is_unknown", BooleanType())])
    return rows.mapInArrow(lambda it: _predict(it, model), schema)
