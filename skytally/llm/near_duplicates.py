"""Near-duplicate documents by ProbMinHash sketches, banding and verification.

Each text is a weighted set of word shingles (weight 1 + ln of the count).
Two texts are linked when their probability Jaccard similarity, the chance that
ProbMinHash picks the same shingle for both, is at least the threshold. Texts
joined by links, directly or through others, form a class.

A sketch register holds the shingle that arrives there first when every shingle
of the text sends arrivals at a rate equal to its weight. Once all registers
are taken, a shingle stops as soon as its next arrival is later than the latest
register, so the work per text is about its shingles plus m ln m, not their
product.

Texts that agree on a band of registers share a bucket. Every text in a bucket
is compared with one pivot, so work grows with the members of a bucket and not
with their pairs. The pivot is the text that meets the most others over all its
bands: the original of a group of edited copies is closer to each copy than the
copies are to each other, and it is the pivot of most buckets of the group, so
few pairs differ from band to band. A pair must agree on two bands before its
shingles are compared; at a similarity of 0.8 one pair in 18,000 fails that.

Buckets of more than two texts that still hold several classes are then searched
for every link. Similar texts share so much that one of the rarest shingles of
each must be common to both, so texts meet under their rarest shingles, in blocks
of bounded size, and every pair of different classes in a block is decided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.components import connected_components
from skytally.llm.storage import stored
from skytally.llm.text_arrays import mix, row_blocks, shingles, utf8_column, word_hashes

WORDS = 5
SIMILARITY = 0.8
BANDS = 24
ROWS_PER_BAND = 4
_BLOCK_BYTES = 1 << 20
_BLOCK_TEXTS = 1024
_BLOCK_SHINGLES = 4096
_MARGIN = 1e-4
_ELEMENT_BITS = np.uint64(40)
_ELEMENT = np.uint64((1 << 40) - 1)


def weighted_shingles(raw: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(element, count, text index) of the distinct shingles of each text, by text and element."""
    value, text = shingles(*word_hashes(raw, offsets), size)
    key = np.sort((text.astype(np.uint64) << _ELEMENT_BITS) | (value & _ELEMENT))
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(first)
    count = np.diff(np.append(at, len(key)))
    return key[at] & _ELEMENT, count, (key[at] >> _ELEMENT_BITS).astype(np.int64)


def prob_min_hash(element: np.ndarray, weight: np.ndarray, text: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """Sketches, one row per text; texts without elements keep zeros."""
    arrival = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time = np.zeros(len(element))
    turn = 0
    while len(element):
        turn += 1
        draw = mix(element + np.uint64(turn * 0xD1342543DE82EF95 % 2**64))
        time = time - np.log(((draw >> np.uint64(12)) + np.uint64(1)) * 2.0**-52) / weight
        slot = text * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(arrival, slot, time)
        first = time == arrival[slot]
        winner[slot[first]] = element[first]
        latest = arrival.reshape(texts, registers).max(axis=1)
        on = time < latest[text]
        element, weight, text, time = element[on], weight[on], text[on], time[on]
    return winner.reshape(texts, registers)


def _sketch(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, offsets = utf8_column(batch.column("text"))
        keys = np.zeros((len(batch), bands), np.uint64)
        worded = np.zeros(len(batch), bool)
        for a, b in row_blocks(offsets, _BLOCK_BYTES):
            element, count, text = weighted_shingles(raw, offsets[a : b + 1], size)
            sketch = prob_min_hash(element, 1 + np.log(count), text, b - a, bands * rows)
            value = np.zeros((b - a, bands), np.uint64)
            for k in range(rows):
                value = mix(value * np.uint64(31) + sketch[:, k::rows] + np.uint64(k + 1))
            keys[a:b] = value
            worded[a + np.unique(text)] = True
        flat = pa.array(keys.view(np.int64).reshape(-1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * bands), flat)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("copy"), pa.array(worded), lists], ["doc_id", "copy", "worded", "keys"]
        )


def _bags(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text and their counts, as bytes (sorted 4-byte hashes, then 4-byte counts)."""
    for batch in batches:
        raw, offsets = utf8_column(batch.column("text"))
        bags = []
        for a, b in row_blocks(offsets, _BLOCK_BYTES):
            element, count, text = weighted_shingles(raw, offsets[a : b + 1], size)
            cut = np.searchsorted(text, np.arange(b - a + 1))
            for i in range(b - a):
                e = (element[cut[i] : cut[i + 1]] >> np.uint64(8)).astype(np.uint32)
                bags.append(e.tobytes() + count[cut[i] : cut[i + 1]].astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("copy"), batch.column("keys"), pa.array(bags, pa.binary())], ["copy", "keys", "bag"])


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum over common elements i of 1 / sum_j max(a_j / a_i, b_j / b_i), for (sorted elements, weights).

    With r_i = b_i / a_i, the inner sum is (sum_j max(a_j, b_j / r_i)) / a_i; elements are sorted by r, so
    running sums give every inner sum at once.
    """
    common, ia, ib = np.intersect1d(a[0], b[0], return_indices=True)
    if len(common) == 0:
        return 0.0
    wa, wb = a[1][ia], b[1][ib]
    order = np.argsort(wb / wa, kind="stable")
    wa, wb = wa[order], wb[order]
    ratio = wb / wa
    # Elements j with b_j / a_j <= r_i count a_j, the others b_j / r_i.
    upto = np.searchsorted(ratio, ratio, side="right")
    sum_a, sum_b = np.concatenate([[0], np.cumsum(wa)]), np.concatenate([[0], np.cumsum(wb)])
    only_a, only_b = a[1].sum() - wa.sum(), b[1].sum() - wb.sum()
    inner = only_a + sum_a[upto] + (only_b + sum_b[-1] - sum_b[upto]) / ratio
    return float((wa / inner).sum())


def _bag(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    half = len(data) // 8
    values = np.frombuffer(data, np.uint32)
    return values[:half], 1 + np.log(values[half:])


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("bag").to_pylist(), batch.column("pivot_bag").to_pylist())
        near = [probability_jaccard(_bag(a), _bag(b)) >= similarity for a, b in pairs]
        yield pa.RecordBatch.from_arrays([batch.column("copy"), batch.column("pivot")], ["a", "b"]).filter(pa.array(near, pa.bool_()))


def _rows_of_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each text, with its share of the text's weight."""
    for batch in batches:
        for a in range(0, len(batch), 256):
            part = batch.slice(a, 256)
            bags = [_bag(data) for data in part.column("bag").to_pylist()]
            text = pa.array(np.repeat(np.arange(len(bags)), [len(e) for e, _ in bags]))
            element = np.concatenate([e for e, _ in bags]).view(np.int32)
            share = np.concatenate([w / w.sum() for _, w in bags])
            yield pa.RecordBatch.from_arrays(
                [part.column("copy").take(text), part.column("root").take(text), pa.array(element), pa.array(share)], ["copy", "root", "element", "share"]
            )


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each place, from batches sorted by place."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        place = batch.column("place").to_numpy()
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else []
        for a, b in zip(starts, [*starts[1:], len(place)]):
            if held and place[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = place[a]
    if held:
        yield pa.Table.from_batches(held)


def similarity_bounds(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """An upper bound of the probability Jaccard similarity of all pairs, exact where all weights are equal.

    With A and B the weights of two texts and a and b those of their common shingles, it is 1 / (A / a + B / b - 1).
    """
    text = np.repeat(np.arange(len(bags)), [len(e) for e, _ in bags])
    weight = np.concatenate([w for _, w in bags])
    _, column, count = np.unique(np.concatenate([e for e, _ in bags]), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    common = np.zeros((len(bags), len(bags)))
    place = np.full(len(count), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    for a in range(0, len(shared), _BLOCK_SHINGLES):
        here = (column >= a) & (column < a + _BLOCK_SHINGLES)
        weights = np.zeros((len(bags), min(_BLOCK_SHINGLES, len(shared) - a)), np.float32)
        weights[text[here], column[here] - a] = weight[here]
        common += weights @ (weights > 0).astype(np.float32).T
    with np.errstate(divide="ignore"):
        parts = np.array([w.sum() for _, w in bags])[:, None] / common
    return 1 / (parts + parts.T - 1)


def _link_places(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links that join all classes of a place that any link between its texts joins."""
    for texts in _places(batches):
        copy, side = texts.column("copy").to_pylist(), texts.column("side").to_numpy()
        label = np.unique(np.array([r.hex() for r in texts.column("root").to_pylist()]), return_inverse=True)[1]
        asks = texts.column("asks").to_numpy()
        open_pairs = np.triu((label[:, None] != label) & (asks[:, None] | asks), 1)
        if texts.column("split")[0].as_py():
            open_pairs &= side[:, None] != side
        if not open_pairs.any():
            continue
        bags = [_bag(data) for data in texts.column("bag").to_pylist()]
        if len(bags) > 2:
            open_pairs &= similarity_bounds(bags) >= similarity - _MARGIN
        links = []
        for i, j in zip(*np.nonzero(open_pairs)):
            if label[i] != label[j] and probability_jaccard(bags[i], bags[j]) >= similarity:
                links.append((copy[i], copy[j]))
                label[label == label[j]] = label[i]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*links)], ["a", "b"])


def _remaining_links(members: DataFrame, labels: DataFrame | None, bags: DataFrame, similarity: float) -> DataFrame:
    """(a, b): links that join what is similar among the texts of buckets that still hold several classes.

    The common shingles of two similar texts make up at least the share
    `similarity` of each text, and 2 s / (1 + s) of one of them. With the
    shingles of all texts in one order, rarest first, the first common one
    therefore comes before the last such share of both texts.
    """
    members = _labelled(members.where("n > 2"), labels)
    mixed = members.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("band", "key")
    texts = members.join(mixed, ["band", "key"]).select("copy", "root").distinct()
    rows = stored(
        bags.select("copy", "bag").join(texts, "copy").select("copy", "root", "bag")
        .mapInArrow(_rows_of_bags, "copy binary, root binary, element int, share double"),
        "near-duplicate-rare",
    )
    uses = rows.groupBy("element").agg(F.count("*").alias("uses"))
    onward = F.sum("share").over(Window.partitionBy("copy").orderBy(F.desc("uses"), "element"))
    rare = stored(
        rows.join(uses, "element").withColumn("onward", onward)
        .where((F.col("uses") > 1) & (F.col("onward") >= similarity - _MARGIN))
        .select("copy", "root", "element", (F.col("onward") >= 2 * similarity / (1 + similarity) - _MARGIN).alias("asks")),
        "near-duplicate-rarest",
    )
    meetings = (
        rare.groupBy("element").agg(F.count("*").alias("n"), F.max("asks").alias("asked"), F.min("root").alias("low"), F.max("root").alias("high"))
        .where("n > 1 and asked and low != high").select("element", F.ceil(F.col("n") / _BLOCK_TEXTS).cast("int").alias("blocks"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    block = F.pmod(F.xxhash64("copy"), F.col("blocks")).cast("int").alias("side")
    placed = rare.join(meetings, "element").select("copy", "root", "asks", "element", block, other).select(
        "copy", "root", "asks", "side", (F.col("side") != F.col("other")).alias("split"),
        F.expr("shiftleft(bigint(element), 32) + shiftleft(bigint(least(side, other)), 16) + greatest(side, other)").alias("place"),
    )
    return (
        placed.join(bags.select("copy", "bag"), "copy").repartition("place").sortWithinPartitions("place")
        .mapInArrow(lambda it: _link_places(it, similarity), "a binary, b binary")
    )


def near_duplicate_classes(
    docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, bands: int = BANDS, rows_per_band: int = ROWS_PER_BAND
) -> DataFrame:
    """(doc_id, copy, root, class_id): every document with the class of its near duplicates.

    `copy` is a digest of the text: rows with equal texts share it. `root` is
    the smallest digest of the class and names it even where doc_ids repeat;
    `class_id` is the smallest doc_id of the class. Null texts count as empty; texts
    without words are linked only to equal texts. Documents with a null doc_id
    are kept; a class of only such documents has a null class_id. Repeated rows
    stay repeated. Other columns of `docs` are not read.
    """
    texts = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).alias("text"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("copy"))
    kind = {f.name: f.dataType.simpleString() for f in texts.schema}
    sketches = stored(
        texts.mapInArrow(
            lambda it: _sketch(it, words, bands, rows_per_band),
            f"doc_id {kind['doc_id']}, copy binary, worded boolean, keys array<bigint>",
        ),
        "near-duplicate-sketches",
    )
    distinct = sketches.where("worded").groupBy("copy").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    members = distinct.select("copy", F.posexplode("keys").alias("band", "key"))
    buckets = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    met = F.sum("n").over(Window.partitionBy("copy"))  # one row per band
    members = stored(members.join(buckets, ["band", "key"]).withColumn("met", met), "near-duplicate-buckets")

    bags = stored(
        texts.join(distinct.join(members.select("copy").distinct(), "copy").select("copy", "keys"), "copy")
        .dropDuplicates(["copy"])
        .mapInArrow(lambda it: _bags(it, words), "copy binary, keys array<bigint>, bag binary"),
        "near-duplicate-shingles",
    )
    alike = (
        _candidates(members)
        .join(bags.select("copy", "keys"), "copy")
        .join(bags.select(F.col("copy").alias("pivot"), F.col("keys").alias("pivot_keys")), "pivot")
        .where(F.size(F.filter(F.zip_with("keys", "pivot_keys", lambda a, b: a == b), lambda same: same)) >= 2)
        .select("copy", "pivot")
    )
    links = stored(
        alike.join(bags.select("copy", "bag"), "copy")
        .join(bags.select(F.col("copy").alias("pivot"), F.col("bag").alias("pivot_bag")), "pivot")
        .select("copy", "pivot", "bag", "pivot_bag")
        .mapInArrow(lambda it: _verify(it, similarity), "a binary, b binary"),
        "near-duplicate-links",
    )
    labels = None if links.isEmpty() else connected_components(links)
    more = stored(_remaining_links(members, labels, bags, similarity), "near-duplicate-links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    copies = sketches.select("doc_id", "copy")
    if labels is None:
        grouped = copies.withColumn("root", F.col("copy"))
    else:
        grouped = copies.join(labels.select(F.col("node").alias("copy"), "root"), "copy", "left").withColumn("root", F.coalesce("root", "copy"))
    first = grouped.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return grouped.join(first, "root").select("doc_id", "copy", "root", "class_id")


def _labelled(members: DataFrame, labels: DataFrame | None) -> DataFrame:
    """`members` with the root of each text's class so far."""
    if labels is None:
        return members.withColumn("root", F.col("copy"))
    return members.join(labels.withColumnRenamed("node", "copy"), "copy", "left").withColumn("root", F.coalesce("root", "copy"))


def _candidates(members: DataFrame) -> DataFrame:
    """(copy, pivot) pairs: each bucket's texts with its pivot."""
    pivots = members.groupBy("band", "key").agg(F.max(F.struct("met", F.col("copy").alias("pivot"))).alias("first")).select("band", "key", "first.pivot")
    return members.join(pivots, ["band", "key"]).where("copy != pivot").select("copy", "pivot").distinct()


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each near-duplicate class: the one with the smallest doc_id (nulls last), then digest.

    Of rows that repeat doc_id and text, one stays. All columns are kept.
    """
    def row(doc_id: Column, copy: Column) -> Column:
        return F.unhex(F.md5(F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("null")), F.hex(copy))))

    first = near_duplicate_classes(docs).groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy")).alias("first"))
    kept = first.select(row(F.col("first.doc_id"), F.col("first.copy")).alias("row"))
    copy = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    rows = docs.select(row(F.col("doc_id"), copy).alias("row"), F.struct("*").alias("document"))
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
