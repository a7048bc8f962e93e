"""Toxicity by compression distance.

Two zstandard dictionaries of the same make are trained, one on toxic and one
on ordinary text. Each is made of the words that its texts hold more often than
the other's, after a common part of frequent words. A window of a few words
that the toxic dictionary compresses clearly better than the ordinary one is a
mark against the text. A logistic curve fitted to the training texts turns the
number and share of marked windows into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skytally.llm.sampling import within_share
from skytally.llm.storage import stored

WINDOW_WORDS = 6
TRAINING_DOCS = 4_000
LONGEST_TRAINING_TEXT = 50_000
SHARED_WORDS = 3_000
OWN_WORDS = 200
_MARK_BYTES = (2, 3, 4, 5, 7)
# A match may be as short as a word; small tables keep the start of each window cheap.
_SHORT_MATCHES = zstandard.ZstdCompressionParameters(
    window_log=15, hash_log=14, chain_log=14, search_log=4, min_match=4, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False
)


def windows(text: str, size: int = WINDOW_WORDS) -> list[bytes]:
    """Consecutive windows of `size` words, lower-cased and joined by spaces."""
    words = text.lower().split()
    return [(" " + " ".join(words[i : i + size]) + " ").encode("utf-8", "replace") for i in range(0, len(words), size)]


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the weights of the logistic curve."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def savings(self) -> _Savings:
        return _Savings(self.toxic, self.ordinary)

    def score(self, saved: np.ndarray) -> float:
        z = float(_features(saved) @ np.array(self.weights))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


class _Savings:
    """Bytes that the toxic dictionary saves over the ordinary one, per window of a text."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        def compressor(content: bytes):
            content = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=_SHORT_MATCHES)
            return zstandard.ZstdCompressor(dict_data=content, compression_params=_SHORT_MATCHES).compress

        self._toxic, self._ordinary = compressor(toxic), compressor(ordinary)

    def __call__(self, text: str) -> np.ndarray:
        parts = windows(text)
        return np.array([len(self._ordinary(w)) - len(self._toxic(w)) for w in parts], np.int64)


def _features(saved: np.ndarray) -> np.ndarray:
    """Number and share of the windows that save at least so many bytes, for each threshold."""
    marks = [int((saved >= n).sum()) for n in _MARK_BYTES]
    return np.array([1.0, *(math.log1p(m) for m in marks), *(math.sqrt(m / max(1, len(saved))) for m in marks)])


def _dictionary(shared: list[str], own: list[str]) -> bytes:
    """Words nearest to the end are the cheapest to refer to."""
    return (" " + " ".join([*reversed(own), *reversed(shared)]) + " ").encode("utf-8", "replace")


def _word_counts(texts: Iterable[str]) -> Counter:
    """In how many texts each word occurs, letters only."""
    out: Counter = Counter()
    for text in texts:
        out.update({w.strip(".,;:!?\"'()*%$&#|") for w in text.lower().split()})
    return out


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - y) + ridge * w)
    return w


def train(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Trains on two lists of texts; `toxic_share` is the part of toxic texts among all, for the calibration."""
    in_toxic, in_ordinary = _word_counts(toxic), _word_counts(ordinary)
    a, b = len(toxic) + 1, len(ordinary) + 1

    words = len(in_toxic | in_ordinary)

    def own(here: Counter, n: int, there: Counter, m: int) -> list[str]:
        # Likelihood-ratio statistic of "more often here"; the limit allows for the number of words tried.
        part, ratio = n / (n + m), {}
        for w, c in here.items():
            total = c + there[w]
            if len(w) > 2 and c > total * part:
                other = there[w] * math.log(there[w] / (total * (1 - part))) if there[w] else 0.0
                ratio[w] = 2 * (c * math.log(c / (total * part)) + other)
        return [w for w in sorted(ratio, key=lambda w: (-ratio[w], w))[:OWN_WORDS] if ratio[w] > 2 * math.log(words)]

    shared = [w for w, _ in sorted((in_toxic + in_ordinary).items(), key=lambda x: (-x[1], x[0]))[:SHARED_WORDS]]
    of_toxic, of_ordinary = own(in_toxic, a, in_ordinary, b), own(in_ordinary, b, in_toxic, a)
    taken = set(of_toxic) | set(of_ordinary)
    shared = [w for w in shared if w not in taken]
    contents = _dictionary(shared, of_toxic), _dictionary(shared, of_ordinary)
    savings = _Savings(*contents)
    saved = [savings(t) for t in (*toxic, *ordinary)]
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    shift = math.log(toxic_share / (1 - toxic_share)) - math.log(len(toxic) / len(ordinary))
    w = _logistic(np.array([_features(s) for s in saved]), y)
    return ToxicityModel(*contents, (float(w[0] + shift), *map(float, w[1:])))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS, longest: int = LONGEST_TRAINING_TEXT) -> ToxicityModel | None:
    """Learns from `docs` (doc_id, text) and `labels` (doc_id, toxic 0 or 1).

    About `training_docs` different texts of each label, of at most `longest`
    characters and chosen by a hash of the text, are read. Repeated texts count
    once. Rows with a null id, text or label are left out. None if either label
    is missing.
    """
    # Ids and digests alone are joined and counted; only the chosen texts travel.
    texts = docs.where(F.length("text") <= longest).select("doc_id", F.md5("text").alias("digest"), F.xxhash64("text").alias("hashed"))
    labelled = stored(texts.join(labels.select("doc_id", "toxic").where("toxic in (0, 1)"), "doc_id").groupBy("toxic", "digest", "hashed").agg(F.min("doc_id").alias("doc_id")), "labelled-texts")
    size = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return None
    chosen = labelled.where(F.lit(False))
    for toxic, n in size.items():
        chosen = chosen.unionByName(labelled.where((F.col("toxic") == toxic) & within_share(F.col("hashed"), training_docs / n)))
    fetched = docs.select("doc_id", "text", F.md5("text").alias("digest")).join(F.broadcast(chosen), ["doc_id", "digest"])
    rows = fetched.select("toxic", "text", "hashed").distinct().orderBy("hashed", "toxic").collect()
    samples = {k: [r["text"] for r in rows if r["toxic"] == k] for k in (0, 1)}
    if not samples[0] or not samples[1]:
        return None
    return train(samples[1], samples[0], size[1] / (size[0] + size[1]))


def _scored(batches: Iterator[pa.RecordBatch], model: ToxicityModel | None) -> Iterator[pa.RecordBatch]:
    savings = model and model.savings()
    for batch in batches:
        score = [model.score(savings(t.as_py() or "")) if model else 0.0 for t in batch.column("text")]
        kept = range(batch.num_columns - 1)
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(score, pa.float64())], [*(batch.schema.names[i] for i in kept), "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`keep` columns (not `text` itself) of every row with its score, 0 to 1.

    Null texts count as empty and get the score of a text without marks.
    Without a model every score is 0.
    """
    rows = docs.select(*keep, "text")
    return rows.mapInArrow(lambda it: _scored(it, model), StructType([*rows.schema.fields[:-1], StructField("score", DoubleType())]))
