"""The corpus pipeline: from stored documents to packed training sequences.

Each stage takes ``(spark, docs, tables)`` and returns what the next one
reads; all but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursefold.llm import language_id, ngram_join, packing, queries, secret_scan, toxicity
from coursefold.session import scratch_location


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, tables))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is clear."""
    return language_id.keep_identified(docs, queries.language_dictionaries(spark, tables))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    return secret_scan.mask_texts(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result, which the next one reads."""
    docs = queries.read(spark, tables, "documents")
    for name, stage in STAGES:
        location = scratch_location(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
