"""How the vocabularies of a language's sources differ.

Terms are counted in NumPy: a term of up to 16 bytes becomes one or two 64-bit
words, which are radix-sorted and counted in runs; longer terms are sorted as
bytes in a bucket for each length. Spark adds up the runs, and the sources are
then compared term by term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.storage import stored
from skytally.llm.text_arrays import row_blocks, utf8_column

FEWEST_DOCS = 30
SCALE_STEPS = 3  # shares are counted in units of 1000 ** -3
SMOOTHING = 5
TOP_TERMS = 50

_BLOCK_BYTES = 4 << 20
_BLOCK_CELLS = 1 << 20
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_LETTER = ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of every term; terms end with their text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _LETTER[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    starts = inside[1:] & (~inside[:-1] | fresh)
    ends = inside[:-1] & (~inside[1:] | fresh)
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _packed(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Up to eight bytes of each range as one number that sorts like them; `data` goes on for eight bytes after every start."""
    words = np.ndarray(len(data) - 7, ">u8", data.tobytes(), strides=(1,))[start].astype(np.uint64)
    unused = (8 * (8 - length)).astype(np.uint64)
    return words >> unused << unused


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """A stable order by several numbers, the least significant first, 16 bits at a time."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in range(0, 64, 16):
            digit = ((word >> np.uint64(shift)) & np.uint64(0xFFFF)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(order: np.ndarray, keys: list[np.ndarray], doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first member, members, distinct documents) of every run of equal keys in `order`."""
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    begin = np.flatnonzero(fresh)
    fresh[1:] |= doc[order[1:]] != doc[order[:-1]]
    return order[begin], np.diff(np.append(begin, len(order))), np.add.reduceat(fresh, begin, dtype=np.int64)


def count_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(group, start, end, occurrences, documents) of every distinct term of every group of texts; the range is one occurrence."""
    start, end = _terms(data, offsets)
    doc = np.searchsorted(offsets, start, side="right") - 1
    group, length = group[doc].astype(np.uint64), end - start
    padded = np.append(data, np.zeros(16, np.uint8))
    found = []
    for low, high in ((1, 8), (9, 16)):
        at = np.flatnonzero((length >= low) & (length <= high))
        if len(at):
            words = [_packed(padded, start[at] + skipped, np.minimum(length[at] - skipped, 8)) for skipped in range(0, high, 8)]
            keys = [*reversed(words), group[at]]
            first, members, docs = _runs(_radix_order(keys), keys, doc[at])
            found.append((at[first], members, docs))
    for size in np.unique(length[length > 16]):
        at = np.flatnonzero(length == size)
        terms = np.lib.stride_tricks.sliding_window_view(data, size)[start[at]].view(f"S{size}")[:, 0]
        order = np.argsort(terms, kind="stable")
        order = order[np.argsort(group[at][order], kind="stable")]
        first, members, docs = _runs(order, [terms, group[at]], doc[at])
        found.append((at[first], members, docs))
    if not found:
        return (np.zeros(0, np.int64),) * 5
    at, members, docs = map(np.concatenate, zip(*found))
    return group[at].astype(np.int64), start[at], end[at], members, docs


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges as a string column."""
    bounds = np.concatenate([[0], np.cumsum(end - start)])
    at = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(data[at])).cast(pa.string())


def _long_text_terms(data: np.ndarray) -> tuple[list[bytes], list[int]]:
    """Terms and occurrences of one text, counted in parts cut between terms."""
    counts: Counter[bytes] = Counter()
    at = 0
    while at < len(data):
        end = min(at + _BLOCK_BYTES, len(data))
        while end < len(data) and _LETTER[data[end]]:
            end += 1
        part = data[at:end]
        _, first, last, members, _ = count_terms(part, np.array([0, len(part)]), np.zeros(1, np.int64))
        for a, b, n in zip(first.tolist(), last.tolist(), members.tolist()):
            counts[part[a:b].tobytes()] += n
        at = end
    return list(counts), list(counts.values())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts (lang, source, term, n, docs) of blocks of texts."""
    for batch in batches:
        langs, sources = (batch.column(n).dictionary_encode() for n in ("lang", "source"))
        code = langs.indices.to_numpy().astype(np.int64) * max(len(sources.dictionary), 1) + sources.indices.to_numpy()
        raw, offsets = utf8_column(batch.column("text"))
        for first, last in row_blocks(offsets, _BLOCK_BYTES):
            data = _LOWER[raw[offsets[first] : offsets[last]]]
            if last - first == 1 and len(data) > 2 * _BLOCK_BYTES:
                found, n = _long_text_terms(data)
                terms, docs = pa.array(found, pa.binary()).cast(pa.string()), np.ones(len(n), np.int64)
                members, row = np.array(n, np.int64), np.full(len(n), first)
            else:
                groups, sample, group = np.unique(code[first:last], return_index=True, return_inverse=True)
                of, start, end, members, docs = count_terms(data, offsets[first : last + 1] - offsets[first], group)
                terms, row = _strings(data, start, end), first + sample[of]
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(at), batch.column("source").take(at), terms, pa.array(members.astype(np.int64)), pa.array(docs)],
                ["lang", "source", "term", "n", "docs"],
            )


def shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(1000^3 * (count + 5) / (total + 5 * terms)), by long division so that no product leaves 64 bits."""
    rest, whole = count + SMOOTHING, total + SMOOTHING * terms
    found = np.zeros_like(rest)
    for _ in range(SCALE_STEPS):
        rest = rest * 1000
        found = found * 1000 + rest // whole
        rest = rest % whole
    return found + 1


def _compare(batches: Iterator[pa.RecordBatch], languages: dict[str, tuple[list[str], np.ndarray, int]], top: int) -> Iterator[pa.RecordBatch]:
    """Sums of differences between sources over a task's terms, and each block's most telling terms."""
    distances = {}

    def rows(lang, source, part, item, value) -> pa.RecordBatch:
        n = len(value)
        columns = [pa.array([lang] * n, pa.string()), pa.array(source, pa.string()), pa.array([part] * n, pa.string()), pa.array(item, pa.string()), pa.array(value, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value"])

    for batch in batches:
        of = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(of.tolist()):
            sources, totals, kept = languages[lang]
            place = {s: i for i, s in enumerate(sources)}
            at = np.flatnonzero(of == lang)
            step = max(1, _BLOCK_CELLS // len(sources))
            distance = distances.setdefault(lang, np.zeros((len(sources),) * 2, np.int64))
            for block in np.split(at, range(step, len(at), step)):
                part = batch.take(pa.array(block))
                part = part.take(pa.compute.sort_indices(part.column("term").cast(pa.binary())))
                terms, counts = part.column("term").to_pylist(), np.zeros((len(block), len(sources)), np.int64)
                for row, found in enumerate(part.column("sources").to_pylist()):
                    for entry in found:
                        counts[row, place[entry["source"]]] = entry["n"]
                p, q = shares(counts, totals, kept), shares(counts.sum(1), totals.sum(), kept)
                for i in range(len(sources)):
                    distance[i] += np.abs(p - p[:, i : i + 1]).sum(0)
                    telling = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
                    value = p[telling, i] - q[telling]
                    best = np.argsort(-value, kind="stable")[:top]  # equal values stay in the order of their terms
                    yield rows(lang, [sources[i]] * len(best), "term", [terms[k] for k in telling[best]], value[best])
    for lang, distance in distances.items():
        sources = languages[lang][0]
        for source, values in zip(sources, distance):
            others = [s for s in sources if s != source]
            yield rows(lang, [source] * len(others), "pair", others, [v for s, v in zip(sources, values) if s != source])


def source_divergence(docs: DataFrame, fewest_docs: int = FEWEST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How far apart the sources of each language are, and their most telling terms: (lang, source, part, item, value, rank).

    A term is a run of letters A to Z, in lower case, and characters beyond
    ASCII. Only terms in at least `fewest_docs` documents of the language count.
    Each source gives each of them a smoothed share in billionths. Part `pair`
    lists every other source with the sum of differences between the shares;
    part `term` lists up to `top` terms with more than the language's share.
    Null texts, languages and sources are empty strings. Repeated rows count
    each. An empty table, and a language with a single source and no telling
    terms, give no rows. Other columns are not read.
    """
    texts = docs.select(*(F.coalesce(n, F.lit("")).alias(n) for n in ("text", "lang", "source")))
    groups = texts.select("lang", "source").distinct()
    counted = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    per_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = stored(
        per_source.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= fewest_docs)
        .select("lang", "term", "sources"),
        "kept-terms",
    )
    # The result has a row for every two sources of a language, so a single row for each source is little beside it.
    found = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    vocabulary = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    totals = groups.join(found, ["lang", "source"], "left").fillna(0, "n")
    listed: dict[str, list[tuple[str, int]]] = {}
    for r in totals.collect():
        listed.setdefault(r["lang"], []).append((r["source"], r["n"]))
    languages = {
        lang: ([s for s, _ in sorted(rows)], np.array([n for _, n in sorted(rows)], np.int64), vocabulary.get(lang, 0)) for lang, rows in listed.items()
    }
    values = kept.mapInArrow(lambda it: _compare(it, languages, top), "lang string, source string, part string, item string, value long")
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")
    pairs = others.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = values.unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
