"""The corpus operators applied to whole stored tables, with production parameters.

Every function takes the session and the folder of the tables and returns its
complete result as numbers and digests that are small to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from coursefold.llm import (
    chat_format, collocations, fertility_rules, hard_negatives, interpolated_lm, language_id,
    main_text, ngram_join, packing, pivot_search, secret_scan, toxicity, word_bpe)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its key written as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, by a model that fold 2 of 4 had no part in."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    model = toxicity_model(spark, tables)
    return toxicity.score_texts(docs, model).select(
        "doc_id", F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score", "predicted")


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.FactorizationMachine:
    """Learned from labelled documents outside fold 2 of 4."""
    labels = read(spark, tables, "labels").filter(fold_of("doc_id", 4) != 2)
    return toxicity.fit(toxicity.training_rows(read(spark, tables, "documents"), labels, "toxic"))


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secret_scan.scan_texts(read(spark, tables, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(kind):
        return F.filter("secrets", lambda s: s["kind"] == kind)

    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")
                    for kind in ("assign", "access", "hex")),
        F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by dictionaries that fold 0 of 5 had no part in."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    return language_id.identify(docs, language_dictionaries(spark, tables)).select(
        "doc_id", F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "lang_pred", "score", "rejected")


def language_dictionaries(spark: SparkSession, tables: str) -> dict[str, bytes]:
    """Learned from documents with a language outside fold 0 of 5."""
    return language_id.learn_dictionaries(
        read(spark, tables, "documents").filter(fold_of("doc_id", 5) != 0))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's word-level tokens and of the text they decode to."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    return word_bpe.digest_round_trip(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return pivot_search.search(read(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Plain counts, vocabulary measures and the verdict for every document."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
               "base_failed", "kept", "chars_per_token", "byte_share", "token_entropy", "script"]
    return fertility_rules.judge_texts(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", *columns)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's class of near copies and its number of links to other documents."""
    return ngram_join.similar_classes(read(spark, tables, "documents")).select(
        "doc_id", "class_id", F.col("links").alias("n_links"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, tables, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"),
        F.char_length("main_text").cast("long").alias("n_chars"))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document, by a model of those outside fold 2 of 7."""
    docs = read(spark, tables, "documents").select(
        "doc_id", "text", F.coalesce(fold_of("doc_id", 7) == 2, F.lit(False)).alias("held_out"))
    return interpolated_lm.score_documents(docs, "held_out")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation gives when it is read back, as counts and digests."""
    made = chat_format.format_conversations(turns).withColumn(
        "turns", chat_format.read_turns(F.col("formatted"))).withColumn(
        "trained", chat_format.trained_text(F.col("formatted"), F.col("loss")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The most cohesive phrases of each language of the documents."""
    return collocations.mine(read(spark, tables, "documents"))


def embedding_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, for each of its five best positives."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)
