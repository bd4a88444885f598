"""Jobs over the text tables of a data folder, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.llm import bpe, exact_copies, language, mixing, near_copies, neighbours, passages, token_counts, toxicity, urls, vector_copies
from airstate.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the training mix takes, and when."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with others, changed words included."""
    return passages.shared_passages(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, judged by their URLs."""
    return urls.url_report(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language.language_report(_table(spark, folder, "documents"))


def field_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document's training record, by field."""
    return token_counts.field_report(_table(spark, folder, "documents"), token_counts.load_ranks())


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_copies.copy_report(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of ids and decoded text."""
    return bpe.token_report(_table(spark, folder, "documents"), bpe.load_tokenizer())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def vector_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each vector belongs to."""
    return vector_copies.vector_copies(_table(spark, folder, "embeddings"))
