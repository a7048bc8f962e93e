"""Runnable jobs over a folder of corpus tables; each takes (session, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.contamination import find_contamination
from skytally.llm.filter_audit import failed_filters
from skytally.llm.filter_audit import filter_interactions as interactions
from skytally.llm.languages import fit_language_model, predict_languages
from skytally.llm.licenses import find_licenses
from skytally.llm.near_duplicates import near_duplicate_classes as near_duplicates
from skytally.llm.nearest import nearest_vectors
from skytally.llm.packing import pack_documents
from skytally.llm.repeated_passages import remove_repeated_passages
from skytally.llm.secrets import find_secrets
from skytally.llm.term_divergence import source_divergence as divergence
from skytally.llm.token_stream import cut_token_stream
from skytally.llm.toxicity import fit_toxicity_model, score_toxicity
from skytally.llm.word_pieces import count_word_pieces
from skytally.sources.tables import table_path

WORD_BPE = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of its near duplicates, named by its smallest doc_id."""
    return near_duplicates(_table(spark, tables_dir, "documents")).select("doc_id", "class_id")


def _fold(folds: int):
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of the training."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _fold(4) == 2)
    return predict_languages(docs, fit_language_model(docs.where("not held_out")), keep=("doc_id", "held_out")).drop("is_unknown")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file())


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per fixed pattern, a digest of their spans, and all spans."""
    found = find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third is held out of the training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", (_fold(3) == 1).alias("held_out"))
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").where("doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    scored = score_toxicity(docs, fit_toxicity_model(docs.where("not held_out"), labels), keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents, with their similarity to the known notice."""
    return find_licenses(_table(spark, tables_dir, "documents"))


def document_word_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_word_pieces(_table(spark, tables_dir, "documents"), tokenizer_file())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents")).drop("kept")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every source of every language: its distance from each other source, and its most telling terms."""
    return divergence(_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes, per language, at every step of every order."""
    return interactions(failed_filters(_table(spark, tables_dir, "documents")), _table(spark, tables_dir, "labels"))


def cut_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 4096 tokens, cut from all documents laid end to end."""
    pieces = cut_token_stream(_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
