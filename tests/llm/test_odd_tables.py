"""Every operator and pipeline stage on empty tables, null rows, repeats and clashing column names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skytally.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = " ".join(f"word{i} and" for i in range(40))
ODD = [
    (1, WORDS, "en", "a", 5), (1, WORDS, "en", "a", 5), (1, "other text", None, None, None), (None, WORDS, "en", "a", 5),
    (None, None, None, None, None), (2, "", "en", "a", 0), (3, "...", "en", "a", 3), (4, "x " * 30_000, "en", "a", 60_000), (5, "é" * 5000, "fr", None, 5000),
]
# Names that the operators use for columns of their own.
CLASHING = ["score", "lang_pred", "secrets", "copy", "row", "root", "document", "clean", "class_id", "key", "start", "length", "held_out", "toxic", "hit_id"]
JOBS = [f for n, f in vars(jobs).items() if callable(f) and getattr(f, "__module__", "") == jobs.__name__ and n.startswith(("near", "document", "benchmark", "packed", "repeated", "source", "filter", "cut"))]


def write_tables(spark, folder, rows, clashing):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for name in clashing:
        docs = docs.withColumn(name, F.lit(7))
    tables = {
        "documents": docs,
        "benchmark": spark.createDataFrame([("i", "word3 and word4 and word5 and word6 and word7 and"), (None, None)][: len(rows)], "item_id string, text string"),
        "labels": spark.createDataFrame([(1, 1, 1), (2, 0, 0), (None, None, None)][: len(rows)], "doc_id long, quality int, toxic int"),
        "embeddings": spark.createDataFrame([(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (20, None, None), (1, [0.5, 1.0], 1)][: len(rows)], "vec_id long, embedding array<float>, label int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark):
    from skytally.sources import new_workspace

    folder = new_workspace(spark, f"test-{request.param}")
    write_tables(spark, folder, ODD if request.param == "odd" else [], CLASHING)
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_every_job_runs(spark, tables, job):
    found = job(spark, tables)
    rows = found.collect()
    per_document = job.__name__ not in ("nearest_embeddings", "document_licenses", "packed_documents", "source_divergence", "filter_interactions", "cut_sequences")
    if per_document:
        assert len(rows) == (len(ODD) if "test-odd" in tables else 0)


def test_pipeline_stages_keep_columns(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tables}/{name}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        if name != "packing":
            assert docs.columns == columns
            assert docs.count() <= kept
            kept = docs.count()
    if "test-odd" in tables:
        # The passage texts are contaminated, and others have no letters; "other text" is too short to rule out its language.
        assert {r["doc_id"] for r in docs.collect()} == {1, 4, 5}
