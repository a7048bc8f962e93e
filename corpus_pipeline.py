"""Prepares `documents` for language-model training, stage by stage.

Language identification, near-duplicate removal, benchmark decontamination,
removal of secrets, and packing into training sequences. Every stage works on
what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.contamination import without_contaminated
from skytally.llm.jobs import tokenizer_file
from skytally.llm.languages import UNDETERMINED, fit_language_model, predict_languages
from skytally.llm.near_duplicates import without_near_duplicates
from skytally.llm.packing import pack_documents
from skytally.llm.secrets import without_secrets
from skytally.llm.storage import stored
from skytally.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters, null texts among them, and those with no trace of a known language; short texts that may well lack one stay."""
    rows = docs.select("text", F.struct("*").alias("document"))
    found = predict_languages(rows, fit_language_model(docs), keep=("document",))
    return found.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("is_unknown")).select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return without_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark."""
    return without_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", decontaminated),
    ("secrets", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to `documents`; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
