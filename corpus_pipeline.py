"""From raw documents to token ids for training, in stages.

Each stage takes (spark, documents, data folder) and returns the documents that
go on, written as Parquet before the next one reads them; the last one adds
their token ids and the text that these decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstate.llm.bpe import encode, load_tokenizer
from airstate.llm.exact_copies import drop_copies
from airstate.llm.mixing import mix
from airstate.llm.near_copies import drop_near_copies
from airstate.llm.staging import written
from airstate.llm.toxicity import drop_toxic
from airstate.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return drop_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in order of training, as often as the mix takes them."""
    return mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the token ids of their texts, and the text that these ids
    decode to."""
    return encode(docs, load_tokenizer(), decoded=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
