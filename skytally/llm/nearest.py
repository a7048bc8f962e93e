"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-random rotation (three rounds of sign flips and a Hadamard
transform) turns a unit vector, and the nearest signed axis names its bucket.
Every table has its own rotation. A query looks under several axes of each
table. Vectors are stored under one axis per table, longer ones under more: an
inner product grows with the length, so a long vector is near to queries at
wider angles, too. Whatever shares a bucket is compared exactly, in double
precision.

A bucket is split into blocks of bounded size, so no task holds a whole bucket.
Of equal vectors only as many as a result can hold are compared. A query whose
buckets hold too few vectors for a whole result is compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.storage import stored

NEIGHBOURS = 20
TABLES = 16
PROBES = 6
BLOCK_VECTORS = 4096
_MARGIN = 1e-9
_ROUNDING = 1e-3  # vectors scaled to one length differ by less


def _hadamard(x: np.ndarray) -> np.ndarray:
    rows, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(rows, size // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(rows, size)
        step *= 2
    return x / np.sqrt(size)


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The `count` nearest signed axes of each vector after the rotation of `table`, nearest first."""
    size = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for sign in signs:
        x = _hadamard(x * sign)
    return np.argsort(-np.concatenate([x, -x], axis=1), axis=1, kind="stable")[:, :count]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _hashed(batches: Iterator[pa.RecordBatch], tables: int, probes: int, blocks: int, usual: float | None = None) -> Iterator[pa.RecordBatch]:
    """Each row once per table and axis; a query also once per block, a stored vector in the block of its id.

    `usual` is the usual length of stored vectors; one of n times that length has n times the axes. Queries have none.
    """
    for batch in batches:
        if not len(batch):
            continue
        vectors = _matrix(batch.column("vector"))
        own = batch.column("vec_id").to_numpy() % blocks
        times = np.ones(len(batch)) if usual is None else np.maximum(np.linalg.norm(vectors, axis=1) / usual, 1)
        count = np.ceil(np.minimum(probes * times, 4 * vectors.shape[1]) - _ROUNDING)
        for table in range(tables):
            axes = nearest_axes(vectors, table, int(count.max()))
            for k in range(axes.shape[1]):
                at = np.flatnonzero(count > k)
                rows = batch.take(pa.array(at))
                for block in range(blocks) if usual is None else (None,):
                    place = pa.array(own[at] if block is None else np.full(len(at), block), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), table, np.int32)), pa.array(axes[at, k].astype(np.int32)), place, rows.column("vec_id"), rows.column("vector")],
                        ["table", "axis", "block", "vec_id", "vector"],
                    )


def _closest(queries: pa.Table, stored_vectors: pa.Table, count: int) -> pa.Table:
    """Each query's best `count` of one block, with ties; scores are sums over the original components."""
    found = []
    if len(queries) and len(stored_vectors):
        q, v = (_matrix(t.column("vector").combine_chunks()).astype(np.float64) for t in (queries, stored_vectors))
        ids, of = stored_vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        for a in range(0, len(q), 256):
            rough = q[a : a + 256] @ v.T
            if rough.shape[1] > count:
                rough[rough < np.partition(rough, -count, axis=1)[:, -count][:, None] - _MARGIN] = -np.inf
            row, col = np.nonzero(rough > -np.inf)
            found.append((of[a + row], ids[col], (q[a + row] * v[col]).sum(axis=1)))
    query, vec, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.table({"query": pa.array(query), "vec_id": pa.array(vec), "score": pa.array(score)})


def _against_all(queries: DataFrame, vectors: DataFrame, asked: int, total: int, neighbours: int, block_vectors: int) -> DataFrame:
    """Candidates of `queries` among all vectors; both are cut into blocks, and every two blocks meet in one task."""
    parts, blocks = (-(-n // block_vectors) for n in (asked, total))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int):
        place = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        return rows.select("vec_id", "vector", place.alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)).groupBy("part", "block")

    pairs = dealt(queries, "part", parts, "block", blocks).cogroup(dealt(vectors, "block", blocks, "part", parts))
    return pairs.applyInArrow(lambda q, v: _closest(q, v, neighbours + 1), "query long, vec_id long, score double")


def nearest_vectors(
    vectors: DataFrame, is_query, neighbours: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows found for every row that `is_query` (a condition) selects.

    `vectors` has vec_id and embedding. Nearness is the inner product, ties go
    to the smaller vec_id, and a row is not its own neighbour. Rows without a
    vec_id, and vectors that are null, zero, hold a null or non-finite
    component, or differ in length from most, take no part. Repeated rows count
    once.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")).distinct()
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (length["length"] if length else 0))

    same = Window.partitionBy("vector").orderBy("vec_id")
    kept = stored(rows.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= neighbours + 1).select("vec_id", "vector"), "nearest-stored")
    asked = stored(rows.where("asks").groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector"), "nearest-asked")
    axes = 2 * (1 << max(0, ((length["length"] if length else 1) - 1).bit_length()))
    total = kept.count()
    blocks = max(1, -(-total // (axes * block_vectors)))
    schema = "table int, axis int, block long, vec_id long, vector array<double>"
    place = ["table", "axis", "block"]
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usual = kept.agg(F.percentile_approx(norm, 0.5)).first()[0] or 1.0
    index = kept.mapInArrow(lambda it: _hashed(it, tables, 1, blocks, usual), schema).groupBy(*place)
    probed = asked.mapInArrow(lambda it: _hashed(it, tables, probes, blocks), schema).groupBy(*place)
    found = probed.cogroup(index).applyInArrow(lambda q, v: _closest(q, v, neighbours + 1), "query long, vec_id long, score double")

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")

    def ranked(pairs: DataFrame) -> DataFrame:
        return pairs.distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= neighbours + 1)

    best = stored(ranked(found), "nearest-found")
    full = best.where(F.col("nth") == min(neighbours + 1, total)).select(F.col("query").alias("vec_id"))
    short = stored(asked.join(full, "vec_id", "left_anti"), "nearest-short")
    if waiting := short.count():
        everything = _against_all(short, kept, waiting, total, neighbours, block_vectors)
        best = best.join(short.select(F.col("vec_id").alias("query")), "query", "left_anti").unionByName(ranked(everything))
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("found"))
    askers = rows.where("asks").join(asked.select(F.col("vec_id").alias("query"), "vector"), "vector").select(F.col("vec_id").alias("query_id"), "query")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    return askers.join(lists, "query").select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score")
    )
